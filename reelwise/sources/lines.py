"""Positional parsing of delimited text lines (traffic logs, review lines, friend lists).

Each parser returns ``(valid, rejected)``: typed rows, and the raw lines set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelwise.functions.text import literal_regex
from reelwise.functions.times import YEAR_9999, YEAR_ONE

_INTEGER = r"^[0-9]+\z"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def split_fields(df: DataFrame, col: str = "line", sep: str = "\t") -> Column:
    """All fields of the line, trailing empty ones kept."""
    return F.split(F.col(col), literal_regex(sep), -1)


def pick_fields(lines: DataFrame, sep: str, fields: dict[int, tuple[str, str]], col: str = "line") -> DataFrame:
    """``lines`` with typed fields picked by 0-based position; missing or bad fields are null."""
    parts = split_fields(lines, col, sep)
    return lines.select("*", *[F.get(parts, pos).try_cast(typ).alias(name) for pos, (name, typ) in sorted(fields.items())])


def read_fields(spark: SparkSession, path: str, sep: str, fields: dict[int, tuple[str, str]]) -> DataFrame:
    """The same from text files, without the lines themselves."""
    return pick_fields(spark.read.text(path), sep, fields, "value").drop("value")


#: Fields of a traffic record; the numbers must be whole.
TRAFFIC_NUMBERS = {0: "at", 6: "up_packets", 7: "down_packets", 8: "up_bytes", 9: "down_bytes"}
TRAFFIC_TEXTS = {1: "phone", 2: "mac", 3: "ip", 4: "host", 5: "category", 10: "status"}


def traffic_records(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Whole traffic records with typed fields, and the lines that aren't any, unchanged.

    A record has its first ten fields, and plain 64-bit integers where numbers belong.  Times outside the
    years 1 to 9999 are null.
    """
    read = pick_fields(lines.select(col), "\t", {i: (n, "string") for i, n in (TRAFFIC_NUMBERS | TRAFFIC_TEXTS).items()}, col)
    numbers = {n: F.when(F.col(n).rlike(r"^-?[0-9]+\z"), F.col(n).try_cast("long")) for n in TRAFFIC_NUMBERS.values()}
    typed = read.withColumns(numbers)
    good = F.lit(True)
    for n in numbers:
        good = good & F.col(n).isNotNull()
    at = F.timestamp_millis(F.when(F.col("at").between(YEAR_ONE * 1000, YEAR_9999 * 1000 + 999), F.col("at")))
    order = ["at", "phone", "mac", "ip", "host", "category", "up_packets", "down_packets", "up_bytes", "down_bytes", "status"]
    return typed.where(good).withColumn("at", at).select(*order), typed.where(~good).select(col)


def parse_traffic(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Traffic records: field 1 phone, fields 6..9 packet and byte counters as 64-bit integers."""
    f = F.split(F.col(col), "\t", -1)
    counters = {"up_packets": 6, "down_packets": 7, "up_bytes": 8, "down_bytes": 9}
    parsed = lines.select(
        F.col(col).alias("line"),
        F.get(f, 1).alias("phone"),
        *[F.when(F.get(f, i).rlike(_INTEGER), F.get(f, i).try_cast("long")).alias(n)
          for n, i in counters.items()],
        (F.size(f) >= 10).alias("_long_enough"),
    )
    ok = F.col("_long_enough")
    for n in counters:
        ok = ok & F.col(n).isNotNull()
    valid = parsed.where(ok).select("phone", *counters)
    rejected = parsed.where(~ok).select(
        "line", F.when(~F.col("_long_enough"), "short").otherwise("not numeric").alias("reason"))
    return valid, rejected


def int_field(line: Column, pos: int, sep: str = "\t") -> Column:
    """Field ``pos`` as an integer, null when missing or not a decimal integer."""
    raw = F.get(F.split(line, literal_regex(sep), -1), pos)
    return F.when(raw.rlike(_SIGNED_INTEGER), raw.try_cast("int"))


def parse_friend_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``user:f1,f2`` lines to distinct (user, friend) edges; lines without ':' are set aside.
    Friends are trimmed of outer spaces, empty ones dropped; a user's several lines are pooled."""
    has_colon = F.instr(F.col(col), ":") > 0
    user = F.substring_index(F.col(col), ":", 1)
    rest = F.expr(f"substr({col}, instr({col}, ':') + 1)")
    edges = (lines.where(has_colon)
             .select(user.alias("user"), F.explode(F.split(rest, ",", -1)).alias("friend"))
             .select("user", F.trim("friend").alias("friend"))
             .where(F.col("friend") != "")
             .distinct())
    rejected = lines.where(~has_colon).select(F.col(col).alias("line"), F.lit("no ':'").alias("reason"))
    return edges, rejected
