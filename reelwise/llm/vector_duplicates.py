"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, so a cosine above the threshold is a Euclidean distance below a limit.  A table's
key is made of several random projections, each cut into steps of ``WIDTH``: close vectors mostly get the
same steps, distant ones rarely do.  The number of projections a key follows from the number of vectors,
so that a bucket holds few distant ones at any size; the number of tables follows from the share of links
at the very threshold that may be missed (closer pairs are missed far less).

Equal vectors become one row with a count first.  Then only keys travel: a bucket of one vector is dropped
before any vector is sent.  What shares a bucket is compared exactly, many small buckets in one task; a
bucket of more than ``SLICE`` vectors is cut into slices, and each task compares two of them.  A pair
counts in the first table that holds it, and leaves a task only as part of a sum and of a spanning link.

Defined results: vectors that are null, empty or zero, or hold null or non-finite components, link with
nothing, nor do rows without a label or vectors of different lengths.  Every row gives a row; repeated rows
are equal vectors, which link with each other.  A group whose ids are all null has no ``component_id``.  An
empty table gives an empty result.  Only the id, label and vector are read, so other columns can't clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelwise.llm.components import connected_components
from reelwise.session import ensure_checkpoint_dir

#: Length of a step on a projection; unrelated vectors are about 1.4 apart.
WIDTH = 2.0
#: Distant vectors that share a bucket with a vector, on average.
STRANGERS = 0.25
#: Most vectors of one bucket that a task compares with as many others.
SLICE = 2048
#: Vectors and pairs that one step of a task handles, about.
ROWS, PAIRS = 16_384, 4_194_304
#: Unit vectors and projections are rounded to this, which makes their products exact in any order.
_GRID = float(1 << 20)


def same_step(distance: float) -> float:
    """Chance that two vectors ``distance`` apart fall into the same step of a random projection."""
    r = WIDTH / distance
    return erf(r / sqrt(2)) - sqrt(2 / pi) / r * (1 - exp(-r * r / 2))


def plan_tables(vectors: int, threshold: float, miss: float) -> tuple[int, int]:
    """Projections a key, and tables."""
    size = max(4, ceil(log(max(vectors, 2) / STRANGERS) / -log(same_step(sqrt(2)))))
    shared = same_step(sqrt(max(2 - 2 * threshold, 1e-6))) ** size
    return size, ceil(log(miss) / log(1 - shared))


@lru_cache(maxsize=8)
def _projections(dims: int, size: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([dims, size, tables])
    lines = np.rint(rng.normal(size=(dims, tables * size)) * _GRID)
    return lines, rng.uniform(0, WIDTH, tables * size), rng.integers(-2**63, 2**63 - 1, (tables, size + 2)) | 1


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def bucket_keys(units: np.ndarray, labels: np.ndarray, size: int, tables: int) -> np.ndarray:
    """A row of ``tables`` keys for each unit vector; the label is part of every key."""
    lines, shift, mix = _projections(units.shape[1], size, tables)
    steps = np.floor((np.rint(units * _GRID) @ lines / _GRID**2 + shift) / WIDTH).astype(np.int64)
    keys = np.einsum("rts,ts->rt", steps.reshape(-1, tables, size), mix[:, :size])
    return keys + labels[:, None] * mix[:, size] + np.arange(tables) * mix[:, size + 1]


def _compare(rows: pd.DataFrame, threshold: float, size: int, tables: int) -> pd.DataFrame:
    """Links of the vectors in each ``cell`` of ``rows``: for each vector the rows it links with, and the
    first vector that links lead to.  Sides 1 and 2 of a cell are compared with each other, side 0 with itself."""
    cell = rows.groupby(["cell", "label", "dims"], sort=False).ngroup().to_numpy()
    order = np.lexsort((rows["side"].to_numpy(), cell))
    rows, cell = rows.iloc[order].reset_index(drop=True), cell[order]
    side, table, n = (rows[c].to_numpy() for c in ("side", "table", "n"))
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    right = np.add.reduceat(side == 2, first)
    left = np.diff(first, append=len(rows)) - right
    right = np.where(side[first] == 0, left, right)
    links, low = np.zeros(len(rows), np.int64), np.arange(len(rows))
    shapes, shape = np.unique(np.stack((left, right, side[first] == 0, rows["dims"].to_numpy()[first])), axis=1, return_inverse=True)
    for k, (m, w, whole, _) in enumerate(shapes.T.tolist()):
        if m * w == 0 or whole and m == 1:
            continue
        alike, step = first[shape.ravel() == k], max(1, min(PAIRS // (m * w), ROWS // (m + w)))
        for at in (alike[i:i + step] for i in range(0, len(alike), step)):
            a = at[:, None] + np.arange(m)
            b = a if whole else at[:, None] + m + np.arange(w)
            units = unit_rows(rows["vec"].iloc[np.concatenate((a, b), axis=1).ravel()]).reshape(len(at), m + w, -1)
            near = units[:, :m] @ units[:, m:].transpose(0, 2, 1) >= threshold
            if whole:
                near &= ~np.eye(m, dtype=bool)
            some = near.any(axis=(1, 2))
            at, a, b, near, units = at[some], a[some], b[some], near[some], units[some]
            if not len(at):
                continue
            keys = bucket_keys(units.reshape(-1, units.shape[2]), np.repeat(rows["label"].to_numpy()[at], m + w), size, tables).reshape(len(at), m + w, tables)
            for t in range(int(table[at].max())):
                later = np.flatnonzero(table[at] > t)
                near[later] &= keys[later, :m, None, t] != keys[later, None, m:, t]
            links[a] += np.einsum("cmw,cw->cm", near, n[b])
            if not whole:
                links[b] += np.einsum("cmw,cm->cw", near, n[a])
            la, lb = low[a], low[b]
            while True:
                down = np.minimum(la, np.where(near, lb[:, None, :], len(rows)).min(axis=2))
                lb = np.minimum(lb, np.where(near, down[:, :, None], len(rows)).min(axis=1))
                if np.array_equal(down, la):
                    break
                la = down
            low[b] = lb
            low[a] = la
    found = np.flatnonzero(links)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node[found], "links": links[found], "to": node[low[found]]})


def link_vectors(distinct: DataFrame, threshold: float, miss: float = 0.01) -> DataFrame:
    """``node, links, to``: parts of the number of rows that each vector of ``distinct`` (``node, label, n,
    vec``) links with, and links that span every group."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    size, tables = plan_tables(largest, threshold, miss)

    @pandas_udf("array<long>")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, labels in batches:
            out = pd.Series([None] * len(vectors), dtype=object)
            for _, same in vectors.groupby(vectors.map(len)):
                out[same.index] = list(bucket_keys(unit_rows(same), labels[same.index].to_numpy(), size, tables))
            yield out

    entries = distinct.select("node", F.posexplode(keys("vec", "label")).alias("table", "bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    groups = max(2 * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), tables * distinct.count() // ROWS)
    slices = F.ceil(F.col("held") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("node"), slices).cast("int")
    # A slice meets itself, those before it on their right side, and those after it on their left.
    cells = F.transform(F.sequence(F.lit(0), slices - 1), lambda other: F.struct(
        F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("cell"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side")))
    placed = (entries.join(shared, "bucket").select("node", "table", F.explode(cells).alias("_c"))
              .select("node", "table", "_c.*").join(distinct, "node")
              .select("node", "table", "cell", "side", "label", "n", F.size("vec").alias("dims"), "vec",
                      F.pmod("cell", F.lit(groups)).alias("group")))
    return placed.groupBy("group").applyInPandas(lambda rows: _compare(rows, threshold, size, tables),
                                                 "node long, links long, to long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, miss: float = 0.01, key: str = "vec_id",
                    label: str = "label", vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Rows of one label link if their cosine is at least ``threshold``; ``component_id`` is the smallest id
    that links lead to, and rows that bear it are kept.  ``miss`` is the share of links at the threshold that
    may be missed.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    v = F.col(vector)
    usable = F.col(label).isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Two hashes of 64 bits tell vectors apart at any size.
    same = [F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(F.lit(i), F.col(label), v)) for i in (0, 1)]
    rows = vectors.select(F.col(key).alias("vec_id"), same[0].alias("h0"), same[1].alias("h1"),
                          F.xxhash64(label).alias("label"), v.alias("vec"))
    distinct = (rows.where("h0 IS NOT NULL").groupBy("h0", "h1")
                .agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("low"), F.first("label").alias("label"), F.first("vec").alias("vec"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    found = link_vectors(distinct.select("node", "label", "n", "vec"), threshold, miss).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "node", "to")
    named = (distinct.select("h0", "h1", "node", "n", "low").join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    # Written first, so that the join below can split a group with very many vectors.
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id")).checkpoint()
    groups = named.join(lowest, "root").select("h0", "h1", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    linked = rows.where("h0 IS NOT NULL").select("vec_id", "h0", "h1").join(groups, ["h0", "h1"]).select(
        "vec_id", F.col("links").alias("n_links"), "component_id")
    alone = rows.where("h0 IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
