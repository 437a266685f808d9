"""The replayed live lists against SQL and against a plain loop over a small log."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import backtest
from reelwise.plans import recommend
from tests.conftest import assert_same_rows, duck

EVENTS = "log_offset long, uid long, mid long, score double, timestamp long, logged_at timestamp"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(recommend.live_recs_backtest(spark, base), duck(base, recommend.LIVE_RECS_BACKTEST_SQL))


def _loop(log, ratings, sim, k, threshold):
    """``log_offset: (with_list, rank)`` from the log in order of its offsets."""
    known, out = {}, {}
    for o, uid, mid, score, t in sorted(log):
        before = known.setdefault(uid, [])
        if before:
            m = before[-1][1]
            seen = {e[1] for e in before} | {r[1] for r in ratings if r[0] == uid and r[2] < t}
            cands = sorted((-sim[m][c], c) for c in sim if c != m and sim[m][c] > threshold and c not in seen)[:k]
            recent = sorted(before, key=lambda e: (e[3], e[0]))[-k:]
            ranked = []
            for _, c in cands:
                used = [(sim[c][e[1]], e[2]) for e in recent if sim[c][e[1]] > threshold]
                if used:
                    up = sum(s > 3 for _, s in used)
                    ranked.append((-(sum(a * b for a, b in used) / len(used) + math.log2(max(1, up)) - math.log2(max(1, len(used) - up))), c))
            films = [c for _, c in sorted(ranked)]
            out[o] = bool(films), films.index(mid) + 1 if mid in films else None
        before.append((o, mid, score, t))
    return out


def test_only_neighbours_that_a_user_can_need_are_joined(spark, monkeypatch):
    joined, join = [], backtest.salted_join
    monkeypatch.setattr(backtest, "salted_join", lambda left, right, *a, **k: joined.append(right) or join(left, right, *a, **k))
    # Film 1 has 50 neighbours, two of them twice.  User 7 knows two films and user 8 three, so with lists of two, five are enough.
    pairs = [(1, m, 1 - m / 100) for m in (*range(2, 52), 2, 3)]
    sims = spark.createDataFrame(pairs + [(b, a, s) for a, b, s in pairs], "mid long, sim_mid long, sim double")
    log = spark.createDataFrame([(o, u, m, 4.0, o, None) for o, u, m in ((1, 7, 1), (2, 7, 4), (3, 8, 1), (4, 8, 2))], EVENTS)
    ratings = spark.createDataFrame([(8, 3, 0)], "uid long, mid long, timestamp long")
    got = backtest.live_list_hits(log, ratings, sims, 0.2, k=2).collect()
    assert sorted((r.log_offset, r.with_list, r["rank"]) for r in got) == [(2, True, None), (4, True, 1)]
    (near,) = joined
    assert near.columns == ["mid", "sim_mid", "nth"] and near.where("mid = 1").count() == 5 and near.where("mid <> 1").count() == 0


def test_log_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def parse(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    log = spark.createDataFrame([(o, 1, o, 4.0, o, None) for o in range(1, 9)], EVENTS).mapInPandas(parse, EVENTS)
    sims = spark.createDataFrame([(1, 2, 0.9), (2, 1, 0.9)], "mid long, sim_mid long, sim double")
    found = backtest.live_list_hits(log, spark.createDataFrame([], "uid long, mid long, timestamp long"), sims, 0.2)
    assert found.count() == 7 and parsed.value == 8


def test_empty_log(spark):
    empty = spark.createDataFrame([], EVENTS)
    sims = spark.createDataFrame([], "mid long, sim_mid long, sim double")
    found = backtest.live_list_hits(empty, spark.createDataFrame([], "uid long, mid long, timestamp long"), sims, 0.2)
    assert backtest.hit_rates(found, F.trunc("logged_at", "month")).collect() == []
