"""Revisits of made-up captures against a plain search through all earlier responses."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelwise.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers array<struct<name:string,value:string>>, status int"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("block_seconds", [60, 86_400])
def test_latest_earlier_response_with_agreeing_validators(spark, block_seconds):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        tag = rng.choice(["a", "a", "a", "b", None])
        date = rng.choice(["Mon", "Mon", "Tue", None])
        headers = [("X-Id", str(i)), ("Content-Length", "5")] + [("ETag", f'"{tag}"')] * bool(tag) + [("last-modified", date)] * bool(date)
        rows.append((i, f"http://h.example/{rng.choice('ppppppqr')}", START + timedelta(seconds=rng.randrange(900)),
                     rng.choice(["response", "revisit", "revisit"]), rng.choice([headers] * 9 + [None]), 0))
    odd = [(1000, None, START, "revisit", None, 0), (1001, "http://h.example/p", None, "revisit", None, 0), (1002, None, START, "response", None, 0),
           (1003, "", START, "metadata", None, 0), (1004, "http://h.example/p", None, "response", None, 0)]
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows + odd, SCHEMA), block_seconds).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"} | {1000, 1001}
    assert got[1000]["status"] == got[1001]["status"] == "missing"
    for i, url, at, kind, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and r[1] == url and r[2] < at]
        if not earlier:
            assert got[i]["status"] == "missing"
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        old, new = ({k.lower(): v for k, v in h or []} for h in (best[4], headers))
        known = [k for k in ("etag", "last-modified") if k in old and k in new]
        if known and old[known[0]] != new[known[0]]:
            assert (got[i]["status"], got[i]["response_id"]) == ("mismatch", None)
        else:
            assert (got[i]["status"], got[i]["response_id"]) == ("resolved", best[0])
            want = old | {k: v for k, v in new.items() if k != "content-length"}
            assert {h["name"].lower(): h["value"] for h in got[i]["headers"]} == want


def test_canonical_urls_and_empty_table(spark):
    same = ["http://www.Ex.com:80?b=1&a=2#x", "https://ex.com/?a=2&b=1", "https://EX.com/?a=2&utm_source=f&b=1&PHPSESSID=9"]
    urls = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_url(F.col("url"))).collect()
    assert {r[0] for r in urls} == {"ex.com/?a=2&b=1"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_records_are_resolved_alike_and_records_without_url_are_missing(spark):
    rows = [(1, "http://h.example/", START, "response", [("a", "b")], 0), (2, "http://h.example/", START + timedelta(days=3), "revisit", None, 0)] * 2
    rows += [(i, None, START + timedelta(seconds=i % 7), ("response", "revisit")[i % 2], None, 0) for i in range(10, 310)]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["status"], r["response_id"]) for r in got if r["record_id"] == 2] == [("resolved", 1)] * 2
    assert sorted(r["record_id"] for r in got if r["status"] == "missing") == list(range(11, 310, 2))
