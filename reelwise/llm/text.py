"""Column expressions on whole texts that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
OTHER_SPACES = "\t\n\x0b\x0c\r"
#: Bits in the bitmap of keys that goes with a scan; a multiple of 32,768.
KEY_BITS = 1 << 23


def words(text: Column) -> Column:
    """Words between ASCII white space, in order; a null or blank text has none."""
    for ch in OTHER_SPACES:
        text = F.replace(text, F.lit(ch), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def utf8_size(text: Column) -> Column:
    """Bytes of the text in UTF-8; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def lookup_table(values, kind: str) -> Column:
    """An array literal for ``F.get``.  It is written as one string, which the optimiser folds into an
    array once; a literal for every value would swell the plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def compute_once(df: DataFrame, made: dict[str, Column]) -> DataFrame:
    """``df`` with costly columns that later filters can use as they are.

    The optimiser moves a filter below the projection that makes its columns, and repeats their whole
    expressions there.  It doesn't move one below a generator, so the values pass through a one-row one.
    """
    boxed = df.withColumn("_made", F.explode_outer(F.array(F.struct(*[c.alias(name) for name, c in made.items()]))))
    return boxed.withColumns({name: F.col("_made")[name] for name in made}).drop("_made")


def maybe_among(ids: DataFrame, key: Column) -> Column:
    """False only for keys that aren't in ``ids`` (column ``_id``): looks them up in a bitmap of ``KEY_BITS``,
    which has one size however many ids there are."""
    bit = lambda value: F.pmod(F.xxhash64(value), F.lit(KEY_BITS)) + 1
    parts = ids.select(bit(F.col("_id")).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("bits"))
    bitmap = parts.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits")))).scalar()
    at = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring(F.element_at(bitmap, F.bitmap_bucket_number(bit(key))), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return key.isNotNull() & F.coalesce(F.floor(byte.cast("int") / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))
