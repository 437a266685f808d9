"""Typed scans of stored tables (Parquet by default, any Spark format by name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               schema: StructType | None = None, **options) -> DataFrame:
    """Read ``{base}/{name}.{fmt}``; filters and projections applied later reach the scan."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{base.rstrip('/')}/{name}.{fmt}")
