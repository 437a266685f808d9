"""String expressions: cleaning, splitting, tokenising, hashing and date parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters U+0000..U+0020 (controls, tabs, line breaks and space) removed from both ends.
_OUTER_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A token is a maximal run of Unicode letters and decimal digits.
_WORD_RUN = r"[\p{L}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, null_as_empty: bool = True) -> Column:
    """Strip outer U+0000..U+0020; ``trim`` only removes spaces, so a regex is used."""
    out = F.regexp_replace(_col(c), _OUTER_CONTROL, "")
    return F.coalesce(out, F.lit("")) if null_as_empty else out


def literal_regex(sep: str) -> str:
    """Java-regex pattern matching ``sep`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def split_keep_inner(c, sep: str) -> Column:
    """Split on a literal separator the way line-oriented jobs do: trailing empty tokens are
    dropped, inner empty tokens stay, and a wholly empty value gives one empty token."""
    pat = literal_regex(sep)
    value = _col(c)
    stripped = F.regexp_replace(value, rf"(?:{pat})+\z", "")
    return (F.when(value == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pat, -1)))


def word_tokens(c) -> Column:
    """Lower-cased maximal runs of letters and digits."""
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(_WORD_RUN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def java_string_hash(c) -> Column:
    """32-bit string hash over UTF-16 code units: sum of c_i * 31^(L-1-i) modulo 2^32, signed."""
    units_hex = F.hex(F.encode(_col(c), "UTF-16BE"))
    n_units = F.length(units_hex) / 4
    units = F.transform(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        lambda i: F.conv(F.substring(units_hex, i * 4 + 1, 4), 16, 10).cast("long"),
    )
    units = F.when(n_units > 0, units).otherwise(F.array().cast("array<long>"))
    unsigned = F.aggregate(units, F.lit(0).cast("long"),
                           lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)))
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned).cast("long")


# English release dates such as "September 21, 2004": month name, day, four-digit year.
_LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"


def parse_long_date(c) -> Column:
    """Parse 'MMMM d, yyyy' (month name in any case); anything else or an impossible date is null."""
    text = clean_text(c)
    return F.when(text.rlike(_LONG_DATE_SHAPE),
                  F.try_to_date(F.initcap(text), "MMMM d, yyyy"))
