"""Snapshots of the live job's lists: equal rows however the log is cut and folded, and safe when a
folding is interrupted."""

import shutil

import pytest

from reelwise.plans import stream_jobs as S
from reelwise.sources.tables import read_table
from reelwise.streaming.snapshots import ListSnapshots
from tests.conftest import assert_same_rows, duck
from tests.test_streaming import _staged_run


def test_folded_between_batches_and_again(spark, odd):
    ratings, sims = read_table(spark, odd, "ratings"), S._sims(spark, odd, S.SIM_THRESHOLD)

    def run(live, out):
        S.live_recommendations(spark, live, "*.parquet", ratings, sims, out, files_per_batch=1, fold_every=2)
        ListSnapshots(spark, out).fold()
        return out

    stored = ListSnapshots(spark, _staged_run(odd, 3, run))
    assert stored.fold() == stored.fold() == 2
    assert_same_rows(stored.table.current()[1].select("uid", "recs", "seen"), duck(odd, S.STORED_LIST_COMPACTION_SQL))


def _batch(spark, out, n, lists, seen):
    spark.createDataFrame(lists, "uid long, recs string").write.mode("overwrite").parquet(f"{out}/recs/batch_id={n}")
    (spark.createDataFrame(seen, "uid long, mid long").withColumn("ubucket", S.user_bucket())
     .write.mode("overwrite").partitionBy("ubucket").parquet(f"{out}/seen/source=batch-{n:010d}"))


def _rows(df):
    return {r.uid: ([tuple(x) for x in r.recs], r.seen) for r in df.collect()}
