"""Near-duplicates by SimHash: fingerprints linked through BK-trees, and their connected groups.

A fingerprint has one bit for each bit position of its shingles' hashes: set if more than half of
them have it set.  Two documents are linked if their fingerprints differ in at most ``radius`` bits;
a group is everything reachable through links.

Comparing every fingerprint with every other one would not scale, so the 64 bits are cut into
``radius + 1`` blocks.  Fingerprints within the radius agree on at least one whole block, and so all
links are found between fingerprints that share a block's value.  Each such bucket is a BK-tree:
children hang under their parent by their Hamming distance to it, and a search follows only edges
within the radius.  Many buckets make one shard, which one task builds and searches; a bucket with
more than ``TREE_NODES`` fingerprints is spread over several trees, and all its fingerprints search
each of them.  Trees travel with the buckets of their shard, since together they are as large as
the corpus' fingerprints and have no bound that would allow broadcasting them.

Defined results: a null or blank text has fingerprint zero and is linked like any other; repeated
rows share a fingerprint and a group; an empty corpus gives an empty result; only the id and the text
are read, so other columns can't clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelwise.llm.components import connected_components
from reelwise.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Most fingerprints in one tree, and about as many bucket entries in one shard.
TREE_NODES = 131_072
#: Pairs of a fingerprint and a tree node that one step of a search looks at, at most.
FRONTIER = 2_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned fingerprint of one whole text; A-Z count as a-z."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(found) - shingle, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(found)) - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in spans), dtype=">u8", count=last + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_hash, fp`` of every row; ``fp`` is the fingerprint as a signed 64-bit number."""

    @pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), simhash(text).alias("fp"))


class Forest:
    """BK-trees over the fingerprints of many buckets, searched together in numpy.

    ``nodes`` are positions in ``fps`` that stand in the tree of their bucket; all positions search.
    """

    def __init__(self, fps: np.ndarray, buckets: np.ndarray, nodes: np.ndarray):
        self.fps, self.buckets = fps, buckets
        self.root = np.full(int(buckets.max()) + 1, -1, dtype=np.int64)
        tops, first = np.unique(buckets[nodes], return_index=True)
        self.root[tops] = nodes[first]
        waiting = np.delete(nodes, first)
        at = self.root[buckets[waiting]]
        edges, self.layers = [], []
        while len(waiting):
            edge = at * (BITS + 1) + np.bitwise_count(fps[waiting] ^ fps[at])
            new, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(np.stack((new, waiting[first])))
            self.layers.append((at[first], waiting[first]))
            down = waiting[first][which]
            stay = np.ones(len(waiting), dtype=bool)
            stay[first] = False
            waiting, at = waiting[stay], down[stay]
        edge, child = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), dtype=np.int64)
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def groups(self, radius: int) -> np.ndarray:
        """For each position, the smallest position it reaches through links within the trees."""
        label = np.arange(len(self.fps))
        size = np.bincount(self.buckets)[self.buckets]
        turn = np.cumsum(size) // FRONTIER
        for queries in np.split(np.arange(len(label)), np.flatnonzero(np.diff(turn)) + 1):
            low, high = label.copy(), label.copy()
            for parent, child in reversed(self.layers):
                np.minimum.at(low, parent, low[child])
                np.maximum.at(high, parent, high[child])
            node = self.root[self.buckets[queries]]
            queries, node = queries[node >= 0], node[node >= 0]
            found = []
            while len(queries):
                apart = np.bitwise_count(self.fps[queries] ^ self.fps[node]).astype(np.int64)
                near = apart <= radius
                found.append((queries[near], node[near]))
                base = node * (BITS + 1)
                start = np.searchsorted(self.edge, base + np.maximum(apart - radius, 0))
                count = np.searchsorted(self.edge, base + np.minimum(apart + radius, BITS), side="right") - start
                queries = np.repeat(queries, count)
                node = self.child[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
                # A subtree that is wholly in the query's group can't add anything to it.
                open_ = (low[node] != label[queries]) | (high[node] != label[queries])
                queries, node = queries[open_], node[open_]
            if found:
                label = _merge(label, *(np.concatenate(x) for x in zip(*found, strict=True)))
        return label


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a group's label is its smallest position."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        to = np.arange(len(label))
        np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(to, to[to]):
            to = to[to]
        label = to[label]


def links(distinct: DataFrame, radius: int, tree_nodes: int = TREE_NODES) -> DataFrame:
    """``a, b``: links that connect all fingerprints of ``distinct`` (column ``fp``) that lie within
    ``radius`` bits of each other, at most one a fingerprint and bucket."""
    n_blocks = radius + 1
    cuts = [round(i * BITS / n_blocks) for i in range(n_blocks + 1)]
    blocks = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)).alias("value"))
              for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
    entries = distinct.select("fp", F.explode(F.array(*blocks)).alias("_b")).select("fp", "_b.*")
    # At most n_blocks / tree_nodes of the fingerprints' number are such buckets.
    large = (entries.groupBy("block", "value").count().where(F.col("count") > tree_nodes)
             .select("block", "value", F.ceil(F.col("count") / tree_nodes).cast("int").alias("trees")))
    shards = max(1, -(-distinct.count() * n_blocks // tree_nodes), int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = (entries.join(large, ["block", "value"], "left")
              .withColumn("trees", F.coalesce("trees", F.lit(1)))
              .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
              .select("fp", F.xxhash64("block", "value", "tree").alias("bucket"),
                      (F.pmod(F.xxhash64("fp"), F.col("trees")) == F.col("tree")).alias("node"))
              .withColumn("shard", F.pmod("bucket", F.lit(shards))))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        _, bucket, size = np.unique(rows["bucket"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows[size[bucket] > 1]
        if rows.empty:
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        rows = rows.sort_values("fp", kind="stable")
        fps = rows["fp"].to_numpy()
        bucket = np.unique(rows["bucket"].to_numpy(), return_inverse=True)[1]
        label = Forest(fps.view(np.uint64), bucket, np.flatnonzero(rows["node"].to_numpy())).groups(radius)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": fps[linked], "b": fps[label[linked]]})

    return placed.groupBy("shard").applyInPandas(connect, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, text_hash, fp, root, component_id`` of every row.

    ``root`` names the group by a fingerprint, ``component_id`` by its smallest ``doc_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("low"))
    roots = connected_components(links(distinct.select("fp"), radius))
    named = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
             .withColumn("root", F.coalesce("root", "fp")))
    # Written first, so that the join below can split a group with very many fingerprints.
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id")).checkpoint()
    groups = named.select("fp", "root").join(lowest, "root")
    return rows.join(groups, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of every group, the one with the smallest id (null ids last,
    ties by a hash of the text; of identical rows, one)."""
    found = near_duplicates(docs, shingle, radius, key, text)
    best = found.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("_best")).select(
        F.col("_best.doc_id").alias("_id"), F.col("_best.text_hash").alias("_text_hash"))
    hashed = docs.withColumn("_hash", F.xxhash64(F.col(text)))
    kept = hashed.join(best, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash")), "left_semi")
    return kept.dropDuplicates([key, "_hash"]).drop("_hash")
