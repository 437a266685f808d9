"""Hard negatives against a plain loop over all rows, with small blocks so that bounds choose among many."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def _brute_force(rows, every, positives=5, negatives=3):
    able = {(i, label, tuple(int(np.floor(256.0 * float(np.float32(x)))) for x in v)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in able:
        if a[0] % every:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(a[2], b[2])), b[0], b[1]) for b in able if b is not a and len(b[2]) == len(a[2])))
        for ps, pid, _ in [s for s in scored if s[2] == a[1]][:positives]:
            fit = [s for s in scored if s[2] != a[1] and -50 * ps <= -100 * s[0] <= -95 * ps][:negatives]
            out += [(a[0], pid, rank, nid, -ps, -ns) for rank, (ns, nid, _) in enumerate(fit, 1)]
    return sorted(out)


def _mined(spark, rows, every, **options):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % every == 0, **options).collect()))


@pytest.fixture()
def small_limits(monkeypatch):
    for name, value in {"STORED": 100, "CHUNK": 7, "PAGE": 3, "STRIPE": 2}.items():
        monkeypatch.setattr(hard_negatives, name, value)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_rows_equal_those_of_a_plain_loop(spark, small_limits, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 6))
    rows = [(i, i % 4, (middles[i % 12] + spread * rng.normal(size=6)).astype(np.float32).tolist()) for i in range(700)]
    want = _brute_force(rows, 20)
    assert len(want) > 100 and _mined(spark, rows, 20) == want


def test_odd_rows(spark, small_limits):
    one = [1.0, 0.5, 0.25]
    rows = [(0, 0, one), (0, 0, one), (0, 1, one), (1, 0, [1.0, 0.5, 0.0]), (2, 1, [0.8, 0.4, 0.0]), (3, 1, [0.8, 0.4, 0.0]), (4, None, one), (None, 1, one),
            (5, 1, None), (6, 1, []), (7, 1, [None, 1.0, 1.0]), (8, 1, [float("nan"), 1.0, 1.0]), (9, 1, [float("inf"), 1.0, 1.0]), (10, 0, [1.0, 1.0]),
            (20, 1, [1.0, 0.9]), (30, 0, [-1.0, -1.0, -1.0]), (40, 2, [0.0, 0.0, 0.0])]
    assert _mined(spark, rows, 10) == _brute_force(rows, 10)
    assert _mined(spark, [], 10) == [] and _mined(spark, rows[6:7], 10) == []


def test_only_blocks_within_reach_are_chosen():
    anchors = pd.DataFrame({"chunk": [0, 0], "anchor": [1, 2], "vec": [np.array([2, -1])] * 2, "lows": [[5.0], [5.0, 90.0]], "highs": [[9.0], [9.0, 95.0]]})
    zones = pd.DataFrame({"block": [7, 8, 9], "dims": 2, "lo": [[0, 0], [4, 0], [40, -20]], "hi": [[2, 3], [5, 1], [41, -10]]})
    chosen = hard_negatives._choose(anchors, zones)
    # Scores lie within -3..4, 7..10 and 90..102.
    assert {b: list(who) for b, who in zip(chosen["block"], chosen["who"])} == {8: [1, 2], 9: [2]}


def test_the_curve_visits_every_cell_by_single_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.lexsort(hard_negatives.hilbert_keys(points, 3).T[::-1])
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()

