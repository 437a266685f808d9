"""Whole-file records: read a folder as (name, bytes) rows, pack it into one store, and scan a
folder whose file names say which layout each file has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# Bytes per packed output file; small files are merged until a file reaches about this size.
PACK_TARGET_BYTES = 128 * 1024 * 1024


def read_whole_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One unsplit record per non-empty file: base name (with extension) and its exact bytes."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(folder))
    return (raw.where(F.col("length") > 0)
            .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content", "length"))


def pack_small_files(spark: SparkSession, folder: str, out: str, fmt: str = "parquet",
                     target_bytes: int = PACK_TARGET_BYTES) -> DataFrame:
    """Merge a folder of small files into a name-to-bytes store of few large files.

    The number of output files follows the total size, so each holds about ``target_bytes``;
    ``fmt='sequence'`` writes a Hadoop SequenceFile of Text to BytesWritable instead.
    """
    files = read_whole_files(spark, folder)
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    n_out = max(1, -(-int(total) // target_bytes))
    packed = files.select("name", "content").repartitionByRange(n_out, "name").sortWithinPartitions("name")
    if fmt == "sequence":
        packed.rdd.map(lambda r: (r["name"], bytearray(r["content"]))).saveAsSequenceFile(out)
    else:
        packed.write.mode("overwrite").format(fmt).save(out)
    return read_packed_store(spark, out, fmt)


def read_packed_store(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """Read a store written by ``pack_small_files`` back as (name, content)."""
    if fmt == "sequence":
        rows = spark.sparkContext.sequenceFile(store).map(lambda kv: (kv[0], bytes(kv[1])))
        return spark.createDataFrame(rows, "name string, content binary")
    return spark.read.format(fmt).load(store).select("name", "content")


def read_by_source(spark: SparkSession, folder: str, layouts: dict[str, StructType],
                   fmt: str = "csv", **options) -> dict[str, DataFrame]:
    """Scan one folder once per layout; a file belongs to the layout whose name prefix it has.

    Returns one DataFrame per layout, typed by its schema, plus the source file name column
    ``_source`` so rows can be traced back.
    """
    out = {}
    for prefix, schema in layouts.items():
        df = (spark.read.format(fmt).schema(schema).options(**options)
              .option("pathGlobFilter", f"{prefix}*").load(folder))
        out[prefix] = df.withColumn("_source", F.col("_metadata.file_name"))
    return out
