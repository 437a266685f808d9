"""Orderings: a consecutive global position for fully sorted outputs and top-n per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelwise.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position",
                         partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add 1-based consecutive positions in ``order`` without funnelling rows into one task.

    The rows are range-partitioned and sorted on ``order``; each row takes its partition's row
    number, and a per-partition offset (one row per partition, so small and bounded) is added
    through a broadcast join.  The sorted rows are checkpointed once so both passes see the same
    partitions.  ``order`` should be total (ties only between identical rows).  ``kind`` is the type of
    the positions; outputs of over two billion rows need ``long``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright("_rid", _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = (sorted_rows.withColumn("_part", part)
           .join(F.broadcast(offsets), "_part")
           .withColumn(name, (F.col("_offset") + local + 1).cast(kind)))
    return out.drop("_rid", "_part", "_offset")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column | str], n: int | None = 1,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (exactly ``n`` even on ties), ranked 1..n.

    Spark plans this as a partial group limit before the shuffle, so a hot group sends at most
    ``n`` rows per input partition to the final window.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(name) <= n)


def top_n(df: DataFrame, order: list[Column | str], n: int, name: str = "rank") -> DataFrame:
    """Global top ``n`` with a rank column; plans as a per-partition limit, then one small merge."""
    return top_n_per_group(df, [], order, n, name)
