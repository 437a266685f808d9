"""Web-archive captures as clean records with their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def clean_headers(headers: Column) -> Column:
    """Headers in the order sent: names in lower case, outer spaces and tabs gone, nameless ones left out and
    missing values empty.  A null list becomes an empty one."""
    text = lambda c: F.btrim(c, F.lit(" \t"))
    kept = F.filter(F.transform(headers, lambda h: F.struct(
        text(F.translate(h["name"], UPPER, LOWER)).alias("name"), text(F.coalesce(h["value"], F.lit(""))).alias("value"))),
        lambda h: h["name"].isNotNull() & (h["name"] != ""))
    return F.coalesce(kept, F.array().cast("array<struct<name:string,value:string>>"))


def header(headers: Column, name: str) -> Column:
    """The first non-empty value under ``name``, or null."""
    return F.get(F.filter(headers, lambda h: (h["name"] == name) & (h["value"] != "")), F.lit(0))["value"]


def capture_records(captures: DataFrame) -> DataFrame:
    """One record a ``capture_id``, responses and revisits alike, with clean headers and those that tie a
    revisit to the page it repeats.  A capture that was delivered twice is one record."""
    once = captures.dropDuplicates(["capture_id"]).withColumn("headers", clean_headers(F.col("headers")))
    named = {n.replace("-", "_"): header(F.col("headers"), n) for n in ("etag", "last-modified", "content-type")}
    return once.withColumns(named).select("capture_id", "captured_at", "url", "kind", "status", "headers", *named, "body")
