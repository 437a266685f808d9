"""Loaders for the raw text exports of the catalogue, rating history and tags.

Movies are '^'-separated with ten fields; ratings and tags are comma-separated without a header.
Quotes are plain characters.  Text fields lose outer U+0000..U+0020 and empty fields become ''.
By default a malformed row fails the load; with ``reject=True`` such rows are returned apart.  For jobs that use
both, ``keep=True`` parses each line once: a third table holds all lines on the executors' disks until it is unpersisted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, SparkSession, functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

from reelwise.functions.text import clean_text, literal_regex

MOVIE_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]
MOVIE_SCHEMA = StructType([StructField("mid", LongType())] + [StructField(c, StringType()) for c in MOVIE_FIELDS])
RATING_SCHEMA = StructType([StructField("uid", LongType()), StructField("mid", LongType()),
                            StructField("score", DoubleType()), StructField("timestamp", LongType())])
TAG_SCHEMA = StructType([StructField("uid", LongType()), StructField("mid", LongType()),
                         StructField("tag", StringType()), StructField("timestamp", LongType())])


_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _typed(raw: Column, kind: DataType) -> Column:
    """The field's value, null where it is not of its type; text is never null."""
    if isinstance(kind, StringType):
        return clean_text(raw)
    if isinstance(kind, LongType):
        return F.when(raw.rlike(_INTEGER), raw.try_cast("long"))
    number = F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def _read(spark: SparkSession, path: str, sep: str, schema: StructType, reject: bool, keep: bool = False):
    """Typed rows of a text export, and the malformed lines if ``reject``.  Only a line feed ends a line."""
    fields = F.split("value", literal_regex(sep), -1)
    parsed = spark.read.option("lineSep", "\n").text(path).select(
        "value", (F.size(fields) == len(schema)).alias("_whole"), *[_typed(F.get(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema)])
    good = F.col("_whole")
    for f in schema:
        good = good & F.col(f.name).isNotNull()
    if not reject:
        good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), "value")).cast("boolean"))
        return parsed.where(good).select(*schema.names)
    parsed = parsed.select(*schema.names, F.when(~good, F.col("value")).alias("line"))
    parts = parsed.where("line IS NULL").select(*schema.names), parsed.where("line IS NOT NULL").select("line")
    return (*parts, parsed.persist(StorageLevel.DISK_ONLY)) if keep else parts


def load_movies(spark: SparkSession, path: str, reject: bool = False, keep: bool = False):
    return _read(spark, path, "^", MOVIE_SCHEMA, reject, keep)


def load_ratings(spark: SparkSession, path: str, reject: bool = False, keep: bool = False):
    return _read(spark, path, ",", RATING_SCHEMA, reject, keep)


def load_tags(spark: SparkSession, path: str, reject: bool = False, keep: bool = False):
    return _read(spark, path, ",", TAG_SCHEMA, reject, keep)
