"""Near-duplicate vectors against all pairs, with small limits so that large buckets are split."""

import numpy as np
import pytest

from reelwise.llm import vector_duplicates

SCHEMA = "vec_id long, label int, embedding array<float>"


def _brute_force(rows, threshold):
    def unit(v):
        if v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, dtype=np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [None if r[1] is None else unit(r[2]) for r in rows]
    near = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and rows[i][1] == rows[j][1]
             and len(a) == len(b) and a @ b >= threshold] for i, a in enumerate(units)]
    low = [r[0] for r in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in js)]) for i, js in enumerate(near)]
    return sorted((r[0], len(near[i]), low[i], r[0] == low[i]) for i, r in enumerate(rows))


def _clusters(seed, sizes, noise, dims=64):
    rng = np.random.default_rng(seed)
    rows = []
    for k, size in enumerate(sizes):
        middle = rng.normal(size=dims)
        for _ in range(size):
            rows.append((len(rows), k % 3, (middle + noise * rng.normal(size=dims)).astype(np.float32).tolist()))
    return rows


@pytest.mark.parametrize("slice_", [8, 2048])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, slice_):
    monkeypatch.setattr(vector_duplicates, "SLICE", slice_)
    rows = _clusters(1, [1] * 150 + [2] * 20 + [5] * 6 + [70], 0.1)
    rows += [(len(rows) + i, r[1], r[2]) for i, r in enumerate(rows[-40:-10])]  # exact copies
    got = vector_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 0.93)


def test_links_near_the_threshold_are_mostly_found(spark):
    rows = _clusters(2, [12] * 40, 0.27)
    want = {r[0]: r[1] for r in _brute_force(rows, 0.93)}
    got = {r[0]: r[1] for r in vector_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] <= want[i] for i in want)
    assert sum(want.values()) > 1000 and sum(got.values()) >= 0.98 * sum(want.values())


def test_odd_vectors(spark):
    one = [1.0, 2.0, 0.0]
    rows = [(1, 0, None), (2, 0, []), (3, 0, [0.0, 0.0, 0.0]), (4, 0, [None, 1.0, 1.0]), (5, 0, [float("nan"), 1.0, 1.0]),
            (6, 0, [float("inf"), 1.0, 1.0]), (7, None, one), (8, 1, one), (9, 0, one), (10, 0, one), (10, 0, one), (11, 0, [2e-30, 4e-30, 0.0]),
            (12, 0, [1.0, 2.0]), (13, 0, [-1.0, -2.0, 0.0])]
    got = vector_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 0.93)
    assert vector_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    nameless = vector_duplicates.near_duplicates(spark.createDataFrame([(None, 0, one), (None, 0, one)], SCHEMA))
    assert [tuple(r) for r in nameless.collect()] == [(None, 1, None, True)] * 2
