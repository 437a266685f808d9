"""Streams must equal the batch result however the log is cut into batches and across a
restart that resumes from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwise.plans import stream_jobs as S
from reelwise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


def _split_log(base: str, parts: int) -> tuple[str, list[str]]:
    """Copy the rating log into ``parts`` files in arrival order; returns (folder, file names)."""
    table = pq.read_table(os.path.join(base, "rating_log.parquet"))
    src = tempfile.mkdtemp(prefix="reelwise-log-src-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"log-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(src, name))
        names.append(name)
    return src, names


def _staged_run(base, parts, run):
    """Run a stream over the first half of the files, stop, add the rest and resume."""
    src, names = _split_log(base, parts)
    live = tempfile.mkdtemp(prefix="reelwise-log-live-")
    out = tempfile.mkdtemp(prefix="reelwise-stream-out-")
    half = len(names) // 2
    for n in names[:half]:
        os.link(os.path.join(src, n), os.path.join(live, n))
    run(live, out)
    for n in names[half:]:
        os.link(os.path.join(src, n), os.path.join(live, n))
    return run(live, out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_resumes(spark, request, which):
    base = request.getfixturevalue(which)
    path = _staged_run(base, 4, lambda live, out: S.extract_stream(spark, live, "*.parquet", out, files_per_batch=1))
    assert_same_rows(spark.read.parquet(path), duck(base, S.RATING_LOG_EXTRACT_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_resumes(spark, request, which):
    base = request.getfixturevalue(which)
    path = _staged_run(base, 4, lambda live, out: S.parse_stream(spark, live, "*.parquet", out, files_per_batch=1))
    got = spark.read.parquet(path).drop("batch_id")
    assert_same_rows(got, duck(base, S.RATING_STREAM_PARSE_SQL))


@pytest.mark.parametrize("state", ["table", "pandas"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recent_state_resumes(spark, request, which, state):
    base = request.getfixturevalue(which)
    path = _staged_run(base, 5, lambda live, out: S.recent_stream(spark, live, "*.parquet", out, files_per_batch=1,
                                                                  state=state, compact_every=2))
    assert_same_rows(S.read_recent(spark, path), duck(base, S.STREAM_RECENT_RATINGS_SQL))


@pytest.mark.parametrize("state", ["table", "pandas"])
def test_recent_state_late_event(spark, tmp_path, state):
    # One user, timestamps 1..21 in order, then a late event at 0: the state keeps 21 down to 2.
    lines = [(i, f"x USER_RATING_LOG_PREFIX7|{100 + i}|4.0|{i}") for i in range(1, 22)] + [(22, "USER_RATING_LOG_PREFIX7|99|1.0|0")]
    folder = tmp_path / "log"
    folder.mkdir()
    for i, (off, line) in enumerate(lines):
        spark.createDataFrame([(off, None, line)], "log_offset long, logged_at timestamp, line string") \
            .coalesce(1).write.parquet(str(folder / f"b{i:03d}"))
        for f in (folder / f"b{i:03d}").glob("*.parquet"):
            f.rename(folder / f"part-{i:03d}.parquet")
    path = S.recent_stream(spark, str(folder), "part-*.parquet", str(tmp_path / "out"), files_per_batch=3, state=state)
    got = sorted((r["rank"], r["timestamp"]) for r in S.read_recent(spark, path).collect())
    assert got == [(r, 22 - r) for r in range(1, 21)]


def test_compacted_state_equals_uncompacted(spark, sf001):
    from reelwise.streaming.state_table import RecentStateTable
    path = _staged_run(sf001, 6, lambda live, out: S.recent_stream(spark, live, "*.parquet", out, files_per_batch=1,
                                                                   compact_every=2))
    table = RecentStateTable(spark, path, 20)
    cols = ["uid", "rank", "mid", "score", "timestamp"]
    assert sorted(map(tuple, table.current().select(*cols).collect())) == \
        sorted(map(tuple, S.read_recent(spark, path).select(*cols).collect()))
    assert table._latest_snapshot(10**9) is not None


def test_extract_with_watermark_dedup(spark, sf001):
    out = tempfile.mkdtemp(prefix="reelwise-stream-out-")
    path = S.extract_stream(spark, sf001, "rating_log.parquet", out, dedup_within="30 days")
    got = spark.read.parquet(path)
    assert_same_rows(got.select("log_offset", "key", "payload"), duck(sf001, S.RATING_LOG_EXTRACT_SQL))
