"""Plain-text log files, live film statistics and raw exports."""

import pytest

from reelwise.plans import popularity, stream_jobs as S
from reelwise.sources import raw
from tests.conftest import assert_same_rows, duck


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_film_statistics_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(S.live_film_statistics(spark, base), duck(base, S.LIVE_FILM_STATISTICS_SQL))


def test_exports_are_loaded_and_bad_lines_set_aside(spark, tmp_path):
    # Made-up exports: a carriage return inside a title, a missing score, an infinite one and a comma in a tag.
    (tmp_path / "movies").write_bytes(b"1^ A\rB ^^^^^^^^\n2^too^short\n")
    (tmp_path / "ratings").write_bytes(b"1,1,4.5,7\n1,1,,7\n1,1,1e999,7\n")
    (tmp_path / "tags").write_bytes(b"1,1, fun ,7\n1,1,so,so,7\n")
    got = popularity.load_raw_exports(spark, *[str(tmp_path / n) for n in ("movies", "ratings", "tags")], str(tmp_path / "out"))
    assert sorted((r["source"], r["uid"], r["mid"], r["score"], r["timestamp"], r["texts"]) for r in got.collect()) == [
        ("movies", None, 1, None, None, ["A\rB"] + [""] * 8), ("ratings", 1, 1, 4.5, 7, []), ("tags", 1, 1, None, 7, ["fun"])]
    bad = {n: spark.read.parquet(f"{tmp_path}/out/{n}_quarantine").count() for n in ("movies", "ratings", "tags")}
    assert bad == {"movies": 1, "ratings": 2, "tags": 1}


def test_export_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    # Made-up exports: a line that comes twice, good and malformed, and an export without lines.
    (tmp_path / "movies").write_bytes(b"")
    (tmp_path / "ratings").write_bytes(b"1,1,4.5,7\n1,1,4.5,7\n,1,4.5,7\n,1,4.5,7\n\n")
    (tmp_path / "tags").write_bytes(b"1,1,,7\n")
    plans, write = [], popularity.write_table
    monkeypatch.setattr(popularity, "write_table", lambda df, *a, **k: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *a, **k)))
    held = lambda: {*spark.sparkContext._jsc.getPersistentRDDs()}
    before = held()
    got = popularity.load_raw_exports(spark, *[str(tmp_path / n) for n in ("movies", "ratings", "tags")], str(tmp_path / "out"))
    assert sorted((r["source"], r["score"], r["texts"]) for r in got.collect()) == [("ratings", 4.5, []), ("ratings", 4.5, []), ("tags", None, [""])]
    assert _rows(spark.read.parquet(f"{tmp_path}/out/ratings_quarantine")) == [("",), (",1,4.5,7",), (",1,4.5,7",)]
    assert len(plans) == 6 and all("InMemoryTableScan" in p for p in plans)
    assert held() <= before


def test_malformed_line_fails_a_strict_load(spark, tmp_path):
    (tmp_path / "tags").write_text("1,1,fun\n")
    with pytest.raises(Exception, match="malformed line"):
        raw.load_tags(spark, str(tmp_path / "tags")).collect()
