"""Not-modified revisits in web archives: find the response that each one stands for.

A revisit record says that a page had not changed since an earlier capture, and holds no page.  It is
resolved by an as-of join: the latest earlier full response of the same canonical URL.  If both carry
an entity tag, or else a modification date, these must agree.  The resolved capture has the response's
headers, updated by those of the revisit that a not-modified answer may change.

Time is cut into blocks.  A revisit looks for a response in its own block first and then at the last
response of all earlier blocks, of which there is one row a URL and block.  So the captures of a URL
that makes up much of an archive are spread over many tasks.  Records without a URL or a time can't be
resolved, and are spread by their ids.

Defined results: a revisit without an earlier response has status ``missing``, and one whose validators
disagree ``mismatch``; both keep their own headers.  Records at the same instant don't count as earlier;
among responses at one instant the largest id is the latest.  Null URLs share no page, so their revisits
are ``missing``; null times too.  Null headers count as none.  Repeated records are resolved alike.  An
empty table gives an empty result.  Only the named columns are read, so other columns can't clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: An hour, so that ten years of captures of one URL are spread over some 90,000 blocks.
BLOCK_SECONDS = 3600
#: Groups over which captures without a time are spread.
TIMELESS = 4096
#: Query parameters that don't change a page: campaign tags and session ids.
IDLE_PARAMETERS = r"^(utm_[a-z]+|gclid|fbclid|msclkid|phpsessid|jsessionid|sid|sessionid)(=.*)?$"
#: Headers of a not-modified answer that say nothing about the stored page.
NOT_MERGED = ["content-length", "content-encoding", "content-range", "content-type", "transfer-encoding", "connection",
              "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "upgrade", "set-cookie"]


def canonical_url(url: Column) -> Column:
    """The same for addresses of one page: no scheme, ``www``, default port, fragment or idle
    parameters; host in lower case; parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*$", ""), r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www[0-9]*\.|:(80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(IDLE_PARAMETERS)))
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, where those that the fresh answer repeats and may change are replaced."""
    news = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(NOT_MERGED))
    names = F.transform(news, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), news)


def resolve_revisits(records: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row for each revisit in ``records`` (``record_id, url, captured_at, kind, headers``, where
    ``kind`` is ``response`` or ``revisit`` and ``headers`` an array of name and value):
    ``record_id, canonical_url, captured_at, status, response_id, response_at, headers``."""
    none = F.array().cast("array<struct<name:string,value:string>>")
    time = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = records.where("kind IN ('response', 'revisit')").select(
        "record_id", "captured_at", "kind", F.coalesce("headers", none).alias("headers"), time.alias("time"),
        canonical_url(F.col("url")).alias("canonical_url"),
        F.coalesce(F.floor(time / (block_seconds * 1_000_000)), F.pmod(F.xxhash64("record_id"), F.lit(TIMELESS))).alias("block"))
    rows = rows.withColumn("page", F.coalesce("canonical_url", F.concat(F.lit("?"), F.xxhash64("record_id"))))
    response = F.when((F.col("kind") == "response") & F.col("time").isNotNull() & F.col("canonical_url").isNotNull(),
                      F.struct("time", F.col("record_id").alias("id"), "captured_at", F.struct("headers").alias("with")))
    rows = rows.withColumn("own", response)
    key = ["page", "block"]
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rangeBetween(Window.unboundedPreceding, -1)
    # A block with revisits only needs a row too, to carry what came before it.
    blocks = rows.where("canonical_url IS NOT NULL AND time IS NOT NULL").groupBy(*key).agg(F.max("own").alias("last"))
    before = blocks.select(*key, F.max("last").over(earlier("page", "block")).alias("before"))
    within = rows.withColumn("within", F.max("own").over(earlier(*key, "time"))).where("kind = 'revisit'")
    found = within.join(before, key, "left").withColumn("found", F.when(F.col("time").isNotNull(), F.coalesce("within", "before")))
    stored = F.col("found.with.headers")
    tag = lambda h: F.regexp_replace(F.trim(header(h, "etag")), "^W/", "")
    same_date = header(stored, "last-modified") == header(F.col("headers"), "last-modified")
    # With nothing to compare, the latest response stands.
    agree = F.coalesce(tag(stored) == tag(F.col("headers")), same_date, F.lit(True))
    status = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("mismatch")
    return found.withColumn("status", status).select(
        "record_id", "canonical_url", "captured_at", "status", F.when(F.col("status") == "resolved", F.col("found.id")).alias("response_id"),
        F.when(F.col("status") == "resolved", F.col("found.captured_at")).alias("response_at"),
        F.when(F.col("status") == "resolved", merged_headers(stored, F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
