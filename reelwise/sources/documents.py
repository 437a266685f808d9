"""JSON documents for the faceted reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, StringType, StructField, StructType,
)

ORDER_DOCUMENT_SCHEMA = StructType([
    StructField("order_no", StringType()),
    StructField("zone_id", StringType()),
    StructField("expires_in", LongType()),
    StructField("total_fee", LongType()),
    StructField("paid_at", LongType()),
    StructField("debug_mode", BooleanType()),
    StructField("gender", StringType()),
    StructField("labels", ArrayType(StringType())),
])

_CORRUPT = "_corrupt_record"


def load_documents(spark: SparkSession, path: str, schema: StructType = ORDER_DOCUMENT_SCHEMA
                   ) -> tuple[DataFrame, DataFrame]:
    """Read one JSON object per line with a fixed schema.

    Returns ``(documents, rejected)``: lines that are not JSON objects, blank ones included, are set
    aside with their text instead of failing the job; values that do not fit the schema are null.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    keys = F.coalesce(F.json_object_keys("value"), F.array())
    parsed = text.select(
        "value",
        F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("doc"),
        F.btrim("value", F.lit(" \t\r\n")).startswith("{").alias("_is_object"),
        # The strict parser also refuses objects that repeat a key, which are objects all the same.
        (F.try_parse_json("value").isNotNull() | (F.size(keys) > F.size(F.array_distinct(keys)))).alias("_parses"),
    )
    ok = F.col("_is_object") & F.col("_parses") & F.col("doc").isNotNull()
    docs = parsed.where(ok).select("doc.*")
    rejected = parsed.where(~ok).select(F.col("value").alias("line"))
    return docs, rejected
