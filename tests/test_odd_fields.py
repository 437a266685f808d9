"""Line feeds within fields and timestamps beyond the calendar, which the usual tables don't hold."""

import pytest

from reelwise.operators import catalog
from reelwise.plans import batch_jobs
from reelwise.sources.documents import load_documents


@pytest.fixture()
def lines(spark, tmp_path):
    review = lambda likes, grade, text: "\t".join(["r1", "ann", "p1", "2024-01-01", "head", likes, "web", "city", text, grade])
    traffic = "\t".join(["1700000000000", "135\n1", "mac", "10.0.0.1", "host", "cat", "1", "2", "3", "4", "200"])
    for name, rows in {"review_lines": [review("16", "0", "two\nlines"), review("16", "0", "two\nlines"), review("2", "2", "\n")], "traffic_log": [traffic] * 2}.items():
        spark.createDataFrame([(r,) for r in rows], "line string").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_line_feeds_within_fields_do_not_split_rows(spark, lines):
    assert [tuple(r) for r in batch_jobs.flow_totals(spark, lines).collect()] == [("135\n1", 2, 4, 6, 8)]
    routes = batch_jobs.route_reviews(spark, lines)
    assert routes.columns == ["route", "line"] and sorted(r.route for r in routes.collect()) == ["bad", "good", "good"]
    parts = batch_jobs.threshold_partition(spark, lines)
    assert parts.columns == ["part", "line"] and sorted(r.part for r in parts.collect()) == [0, 1]


def test_ratings_beyond_the_calendar_have_no_month(spark):
    ratings = spark.createDataFrame([(1, 7, 4.0, 10**15), (2, 7, 4.0, -10**15), (3, 7, 4.0, 1706745599)], "uid long, mid long, score double, timestamp long")
    got = {(r.yearmonth, r["count"]) for r in catalog.monthly_rating_counts(ratings).collect()}
    assert got == {(None, 2), (202401, 1)}


def test_white_space_before_a_document_is_allowed(spark, tmp_path):
    (tmp_path / "orders.json").write_text('\t{"order_no": "1"}\n \t[1]\n')
    documents, rejected = load_documents(spark, str(tmp_path / "orders.json"))
    assert [r.order_no for r in documents.collect()] == ["1"] and [r.line for r in rejected.collect()] == [" \t[1]"]
