"""Typed logs, captures, friend suggestions and exact ranks against SQL and plain loops."""

import pytest
from pyspark.sql import functions as F

from reelwise.operators import facets
from reelwise.plans import batch_jobs, log_jobs
from reelwise.sources.lines import traffic_records
from reelwise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(log_jobs.load_traffic_log(spark, base), duck(base, log_jobs.LOAD_TRAFFIC_LOG_SQL))
    assert_same_rows(batch_jobs.friend_suggestions(spark, base), duck(base, batch_jobs.FRIEND_SUGGESTIONS_SQL))


def test_suggestions_of_a_small_graph(spark):
    edges = spark.createDataFrame([("A", "B"), ("A", "C"), ("D", "B"), ("D", "C"), ("E", "C")], "user string, friend string")
    rows = [tuple(r) for r in sorted(batch_jobs.graph.friend_suggestions(edges).collect())]
    assert rows == [("A", 1, "D", 2), ("A", 2, "E", 1), ("D", 1, "A", 2), ("D", 2, "E", 1), ("E", 1, "A", 1), ("E", 2, "D", 1)]


def test_good_and_quarantined_lines_are_all_lines(spark):
    fields = ["0", "135", "mac", "ip", "", "a\nb", "1", "-2", "3", "4"]
    texts = ["\t".join(x) for x in (fields, [*fields, "ok", "more"], fields[:9], ["9" * 18, *fields[1:]], [" 1", *fields[1:]], ["9" * 20, *fields[1:]])] + [""]
    good, malformed = traffic_records(spark.createDataFrame([(t,) for t in texts], "line string"))
    assert sorted((r.at is None, r.category, r.down_packets, r.status or "") for r in good.collect()) == [
        (False, "a\nb", -2, ""), (False, "a\nb", -2, "ok"), (True, "a\nb", -2, "")]
    assert sorted(r.line for r in malformed.collect()) == sorted([texts[2], texts[4], texts[5], ""])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_captures_equal_a_plain_loop(spark, request, which):
    captures = read_table(spark, request.getfixturevalue(which), "web_captures")
    want = {}
    for r in captures.collect():
        headers = [(h.name.translate({c: c + 32 for c in range(65, 91)}).strip(" \t"), (h.value or "").strip(" \t"))
                   for h in r.headers or [] if h is not None and h.name is not None]
        headers = [h for h in headers if h[0]]
        named = [next((v for n, v in headers if n == name and v), None) for name in ("etag", "last-modified", "content-type")]
        want[r.capture_id] = (r.capture_id, r.captured_at, r.url, r.kind, r.status, headers, *named, r.body)
    got = log_jobs.captures.capture_records(captures).collect()
    assert len(got) == len(want)
    for r in got:
        assert (*r[:5], [tuple(h) for h in r.headers], *r[6:]) == want[r.capture_id]


def test_exact_percentiles_over_many_ranges(spark):
    rows = [(g, v) for g, values in {"a": [*range(500), *[7] * 900], "b": [3], "c": [1, 2], None: [5, None, 9], "d": [None]}.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = facets.percentiles(df, "v", ["g"], [0, 12.5, 50, 99, 100])
    want = df.where("v IS NOT NULL").groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, [0.0, 0.125, 0.5, 0.99, 1.0]))).alias("p"))
    assert {(r.g, r.percent): pytest.approx(r.value) for r in got.collect()} == {
        (r.g, p): v for r in want.collect() for p, v in zip([0.0, 12.5, 50.0, 99.0, 100.0], r.p)}
