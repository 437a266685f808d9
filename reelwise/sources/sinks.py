"""Sinks: delimited text, clustered tables, one folder per part, and keyed publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def delimited_line(df: DataFrame, sep: str = "\t", cols: list[str] | None = None):
    """One text line per row; nulls become empty fields so positions never shift."""
    cols = cols or df.columns
    return F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), sep, "").alias("value")


def write_delimited(df: DataFrame, out: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write rows as ``sep``-separated text, replacing the output folder."""
    df.select(delimited_line(df, sep)).write.mode(mode).text(out)


def write_table(df: DataFrame, location: str, cluster_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite", partitions: int | None = None) -> None:
    """Replace a stored table; rows are range-clustered and sorted by ``cluster_by`` so that
    Parquet min/max statistics let lookups by those keys skip most row groups."""
    if cluster_by:
        n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        df = df.repartitionByRange(int(n), *cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode(mode).format(fmt).save(location)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fill_missing_parts(spark: SparkSession, out: str, part_col: str, values, schema: StructType,
                       fmt: str = "parquet") -> None:
    """Give every expected part value its own (possibly empty) output folder."""
    for v in values:
        target = f"{out.rstrip('/')}/{part_col}={v}"
        if not path_exists(spark, target):
            spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(target)


def write_parts(df: DataFrame, part_col: str, out: str, fmt: str = "parquet",
                sort_by: list[str] | None = None, all_parts=None, text_sep: str = "\t") -> None:
    """One output folder per value of ``part_col``; with ``sort_by`` the rows of each part are
    stored in that order across its files (range-partitioned, then sorted within files)."""
    spark = df.sparkSession
    if sort_by:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, part_col, *sort_by).sortWithinPartitions(part_col, *sort_by)
    if fmt == "text":
        body = [c for c in df.columns if c != part_col]
        df = df.select(part_col, delimited_line(df, text_sep, body))
    df.write.mode("overwrite").partitionBy(part_col).format(fmt).save(out)
    if all_parts is not None:
        schema = df.drop(part_col).schema
        fill_missing_parts(spark, out, part_col, all_parts, schema, fmt)


def publish_keyed(df: DataFrame, key: str, order: list, location: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``location`` with one document per key: the first row by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    one = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    one.write.mode("overwrite").format(fmt).save(location)
    return df.sparkSession.read.format(fmt).load(location)
