"""Round trips through the sources and sinks, small worked cases, and the shape of key plans."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from reelwise.functions.text import clean_text, parse_long_date
from reelwise.operators import catalog, facets
from reelwise.operators.joins import map_side_join
from reelwise.plans import batch_jobs, facet_reports, popularity
from reelwise.sources import raw
from reelwise.sources.sinks import write_delimited
from reelwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_map_side_join_broadcasts_products(spark, sf001):
    plan = _plan(batch_jobs.map_side_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_top_line_per_order_has_group_limit(spark, sf001):
    plan = _plan(batch_jobs.dearest_line_per_order(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filter_reaches_scan(spark, sf001):
    plan = _plan(facet_reports.filter_project(spark, sf001))
    assert "PushedFilters: [IsNotNull(total_fee), IsNotNull(debug_mode)" in plan or "GreaterThan(total_fee,10000)" in plan
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<order_no:string,zone_id:string,total_fee:bigint,debug_mode:boolean>" in scan


def test_genre_membership_is_a_narrow_pass(spark, sf001):
    plan = _plan(popularity.genre_membership(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_clean_text_strips_controls(spark):
    df = spark.createDataFrame([("\t Café \n",), (None,), ("a b",)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["Café", "", "a b"]


def test_newest_movies_parsing(spark):
    rows = [(1, "x", "September 1, 1999"), (2, "y", "April 2, 2010"), (3, "z", ""), (4, "w", "february 30, 2001"),
            (5, "v", "2022-02-22"), (6, "u", " march 3, 2003\t"), (6, "u", " march 3, 2003\t")]
    movies = spark.createDataFrame(rows, "mid long, name string, issue string")
    got = [(r["mid"], r["issue_date"]) for r in catalog.newest_movies(movies, 20).orderBy("rank").collect()]
    assert got == [(2, datetime.date(2010, 4, 2)), (6, datetime.date(2003, 3, 3)), (1, datetime.date(1999, 9, 1)),
                   (3, None), (4, None), (5, None)]


def test_raw_movie_loader_round_trip(spark, sf001, tmp_path):
    movies = read_table(spark, sf001, "movies").where(~F.col("descri").contains("^") | F.col("descri").isNull())
    cols = ["mid"] + raw.MOVIE_FIELDS
    text = movies.select(F.array_join(F.array(*[F.regexp_replace(F.col(c).cast("string"), "\n", " ") for c in cols]), "^", "").alias("value"))
    text.write.text(str(tmp_path / "movies"))
    back = raw.load_movies(spark, str(tmp_path / "movies"))
    expect = movies.select("mid", *[clean_text(F.regexp_replace(c, "\n", " ")).alias(c) for c in raw.MOVIE_FIELDS])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expect.collect()))


def test_raw_loaders_set_bad_rows_aside(spark, tmp_path):
    p = tmp_path / "ratings.csv"
    p.write_text("1,2,4.5,100\n3,x,1.0,5\n4,5,2.0,7\n")
    good, bad = raw.load_ratings(spark, str(p), reject=True)
    assert sorted(map(tuple, good.collect())) == [(1, 2, 4.5, 100), (4, 5, 2.0, 7)]
    assert [r[0] for r in bad.collect()] == ["3,x,1.0,5"]


def test_delimited_sink_keeps_positions(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    write_delimited(df, str(tmp_path / "out"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "out")).collect()] == ["a\t\t3"]


def test_facet_worked_examples(spark):
    df = spark.createDataFrame([("z", 25), ("z", 30)], "zone_id string, total_fee long")
    r = facets.extended_stats(df, "total_fee", ["zone_id"]).first()
    assert (r["sum"], r["min"], r["max"], r["avg"]) == (55, 25, 30, 27.5)
    assert (r["sum_of_squares"], r["variance"], r["upper"], r["lower"]) == (1525.0, 6.25, 32.5, 22.5)


def test_gather_kinds(spark):
    df = spark.createDataFrame([("a", "k2", 2), ("a", "k1", 1), ("a", "k3", 2), ("b", "k1", None)],
                               "g string, k string, v int")
    out = lambda into, **kw: {r[0]: r[1] for r in facets.gather(df, ["g"], "v", into, **kw).collect()}
    assert out("list") == {"a": [1, 2, 2]}
    assert out("set") == {"a": [1, 2]}
    assert out("map", key_col="k") == {"a": {"k1": 1, "k2": 2, "k3": 2}}
    assert out("string", sep=";", prefix="[", suffix="]") == {"a": "[1;2;2]"}


def test_lookup_rows_literal_and_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "mid long, tag string")
    keys = spark.createDataFrame([(2,), (2,), (None,)], "mid long")
    assert sorted(r["tag"] for r in catalog.lookup_rows(df, "mid", [2, 3]).collect()) == ["b", "c", "d"]
    assert sorted(r["tag"] for r in catalog.lookup_rows(df, "mid", keys).collect()) == ["b", "c"]


def test_publish_keyed_keeps_one_document_per_key(spark, tmp_path):
    from reelwise.sources.sinks import publish_keyed
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "only", 5)], "mid long, name string, v int")
    out = publish_keyed(df, "mid", [F.desc("v")], str(tmp_path / "docs"))
    assert sorted(map(tuple, out.select("mid", "name").collect())) == [(1, "new"), (2, "only")]


def test_read_fields_picks_typed_positions(spark, tmp_path):
    from reelwise.sources.lines import read_fields
    p = tmp_path / "log.txt"
    # made-up tab-separated log lines, one short and one with a non-numeric counter
    p.write_text("a\t135\tx\t7\nb\t136\ty\t-\nc\t137\n")
    df = read_fields(spark, str(p), "\t", {1: ("phone", "string"), 3: ("packets", "long")})
    assert sorted(map(tuple, df.collect())) == [("135", 7), ("136", None), ("137", None)]


def test_read_by_source_tells_files_apart(spark, tmp_path):
    from reelwise.sources.files import read_by_source
    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed" / "products-0.json").write_text('{"pid": "p1", "name": "A"}\n')
    (tmp_path / "mixed" / "purchases-0.json").write_text('{"order_id": "o1", "pid": "p1"}\n{"order_id": "o2", "pid": "p9"}\n')
    sides = read_by_source(spark, str(tmp_path / "mixed"), {"products": "pid string, name string",
                                                            "purchases": "order_id string, pid string"}, fmt="json")
    assert [tuple(r) for r in sides["products"].select("pid", "name").collect()] == [("p1", "A")]
    assert sorted(r["order_id"] for r in sides["purchases"].collect()) == ["o1", "o2"]
    assert {r["_source"] for r in sides["purchases"].collect()} == {"purchases-0.json"}


def test_salted_self_join_has_no_nested_loops(spark, sf001):
    from reelwise.operators import graph
    from reelwise.sources.lines import parse_friend_lines
    edges, _ = parse_friend_lines(read_table(spark, sf001, "friend_lists"))
    plan = _plan(graph.common_friends(edges))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_collect_values_dedupes_before_gathering(spark, sf001):
    plan = _plan(facet_reports.collect_values(spark, sf001))
    # the (zone, label) pairs are aggregated before the per-zone gather
    assert plan.count("HashAggregate") >= 4
