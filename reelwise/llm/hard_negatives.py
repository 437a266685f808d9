"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels
whose score lies in a window below that positive's.

Vectors become whole numbers, so every score is exact.  All rows are stored as Parquet blocks in the order
of a Hilbert curve through the vectors' space, which keeps close ones together.  Each block has a zone
map: its least and greatest value in every dimension.  By interval arithmetic that bounds the score of an
anchor with anything in the block, and only blocks whose bounds reach into a window of the anchor are read
for it.  Positives are searched first; how well an anchor's own block does sets the bound to beat.

Anchors are the stated queries, and meet the blocks in chunks: a task compares one chunk with at most
``STRIPE`` blocks and sends on only the best rows of each window.

Defined results: rows with a null id, label or vector, with null or non-finite components, or with values
of ``2**23`` and more after scaling take no part; vectors of different lengths have no score.  Exact
repeats of a row count once, and rows that only share an id are different rows.  Without positives or rows
in a window an anchor gives no rows, and so does an empty table.  Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelwise.operators.ranking import top_n_per_group
from reelwise.session import ensure_checkpoint_dir, run_dir

#: Rows in a block, and blocks that a task compares with one chunk of anchors.
BLOCK, STRIPE = 2048, 32
#: Rows stored by one task, and anchors in a chunk, about.
STORED, CHUNK = 65_536, 8192
#: Zone maps that a task checks for one chunk.
PAGE = 4096
#: Scores that are held at once.
SCORES = 4_194_304
#: Values below this have exact scores in floating point.
LIMIT = 1 << 23

BLOCKS = "block long, chunk long, dims int, lo array<int>, hi array<int>, ids array<long>, labels array<long>, asked array<boolean>, vecs binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row on the Hilbert curve, most significant byte first.

    Coordinates are whole numbers below ``2**bits``.  Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = points.T.astype(np.int64)
    for at in range(bits - 1, 0, -1):
        below = (1 << at) - 1
        for i in range(len(x)):
            swap = np.where(x[i] >> at & 1, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] >> at & 1, below, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for at in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> at & 1, (1 << at) - 1, 0)
    x ^= turn
    in_order = np.stack([x >> at & 1 for at in range(bits - 1, -1, -1)]).reshape(-1, x.shape[1]).T
    return np.packbits(in_order.astype(np.uint8), axis=1)


def store_blocks(rows: DataFrame, out: str, bits: int = 3) -> DataFrame:
    """Write ``id, label, asked, vec`` (whole numbers) as blocks in curve order, with their zone maps."""
    n, least, most = rows.agg(F.count(F.lit(1)), F.min(F.array_min("vec")), F.max(F.array_max("vec"))).first()
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // STORED))
    chunks = max(1, -(-rows.where("asked").count() // CHUNK))

    @pandas_udf("binary")
    def curve(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            keys = pd.Series([b""] * len(vectors), dtype=object)
            for _, same in vectors.groupby(vectors.map(len)):
                cells = ((np.stack(same.to_numpy()).astype(np.int64) - least) << bits) // (most - least + 1)
                keys[same.index] = [k.tobytes() for k in hilbert_keys(cells, bits)]
            yield keys

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for dims, same in batch.groupby("dims"):
                for at in range(0, len(same), BLOCK):
                    block = same.iloc[at:at + BLOCK]
                    vecs = np.stack(block["vec"].to_numpy()).astype(np.int32)
                    yield pd.DataFrame([((part << 24) + made, part * chunks // parts, dims, vecs.min(axis=0), vecs.max(axis=0), block["id"].to_numpy(),
                                         block["label"].to_numpy(), block["asked"].to_numpy(), vecs.tobytes())], columns=[c.split()[0] for c in BLOCKS.split(", ")])
                    made += 1

    keyed = rows.select(F.size("vec").alias("dims"), curve("vec").alias("curve"), "id", "label", "asked", "vec")
    placed = keyed.repartitionByRange(parts, "dims", "curve", "id").dropDuplicates().sortWithinPartitions("dims", "curve", "id")
    placed.mapInPandas(pack, BLOCKS).write.parquet(out)
    return rows.sparkSession.read.parquet(out)


def _vectors(block) -> np.ndarray:
    return np.frombuffer(block.vecs, dtype=np.int32).reshape(-1, block.dims).astype(np.float64)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest allowed scores of each row; the first column wins ties."""
    left, every = np.where(allowed, scores, -np.inf), np.arange(len(scores))
    found = []
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(axis=1)
        top = left[every, at]
        some = top > -np.inf
        found.append((every[some], at[some], top[some]))
        left[every, at] = -np.inf
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _anchors(blocks: DataFrame, k: int) -> DataFrame:
    """``chunk, anchor, id, label, vec, lows, highs`` of every row that was asked for.  Its only window starts
    at the ``k``-th best score with a row of its label in its own block."""

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                vecs, asked = _vectors(b), np.flatnonzero(b.asked)
                if not len(asked):
                    continue
                allowed = b.labels[asked][:, None] == b.labels
                allowed[np.arange(len(asked)), asked] = False
                row, _, score = _best(vecs[asked] @ vecs.T, allowed, k)
                worst = np.full(len(asked), np.inf)
                np.minimum.at(worst, row, score)
                low = np.where(np.bincount(row, minlength=len(asked)) == k, worst, -np.inf)
                yield pd.DataFrame({"chunk": b.chunk, "anchor": b.block * BLOCK + asked, "id": b.ids[asked], "label": b.labels[asked],
                                    "vec": list(vecs[asked].astype(np.int32)), "lows": low[:, None].tolist(), "highs": [[np.inf]] * len(asked)})

    schema = "chunk long, anchor long, id long, label long, vec array<int>, lows array<double>, highs array<double>"
    return blocks.where(F.exists("asked", lambda x: x)).mapInPandas(within, schema)


def _choose(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """For each block, the anchors with a window that scores in the block can reach."""
    found = []
    for dims, zone in zones.groupby("dims"):
        here = anchors[anchors["vec"].map(len) == dims]
        if here.empty:
            continue
        a = np.stack(here["vec"].to_numpy()).astype(np.float64)
        up, down = np.maximum(a, 0), np.minimum(a, 0)
        lo, hi = (np.stack(zone[c].to_numpy()).astype(np.float64).T for c in ("lo", "hi"))
        most, least = up @ hi + down @ lo, up @ lo + down @ hi
        reached = np.zeros(most.shape, dtype=bool)
        lows, highs = (pd.DataFrame(here[c].tolist()).to_numpy(np.float64) for c in ("lows", "highs"))
        for w in range(lows.shape[1]):  # anchors with fewer windows have NaN there, which nothing reaches
            reached |= (most >= lows[:, w, None]) & (least <= highs[:, w, None])
        uid = here["anchor"].to_numpy()
        found += [(here["chunk"].iloc[0], block, uid[reached[:, j]]) for j, block in enumerate(zone["block"]) if reached[:, j].any()]
    return pd.DataFrame(found, columns=["chunk", "block", "who"])


def _search(anchors: pd.DataFrame, blocks: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The ``k`` best rows of these blocks for each window of each anchor."""
    if anchors.empty or blocks.empty:
        return pd.DataFrame({c: [] for c in ("anchor", "window", "id", "score")})
    anchors, found = anchors.sort_values("anchor", ignore_index=True), []
    uid, label = anchors["anchor"].to_numpy(), anchors["label"].to_numpy()
    lows, highs = (pd.DataFrame(anchors[c].tolist()).to_numpy(np.float64) for c in ("lows", "highs"))
    for b in blocks.itertuples():
        by_id = np.argsort(b.ids, kind="stable")
        vecs, labels, rows = _vectors(b)[by_id].T, b.labels[by_id], b.block * BLOCK + by_id
        who = np.searchsorted(uid, np.sort(b.who))
        for at in np.array_split(who, -(-len(who) * len(rows) // SCORES)):
            scores = np.stack(anchors["vec"].iloc[at].to_numpy()).astype(np.float64) @ vecs
            partner = ((label[at][:, None] == labels) == same) & (uid[at][:, None] != rows)
            for w in range(lows.shape[1]):
                row, col, score = _best(scores, partner & (scores >= lows[at, w, None]) & (scores <= highs[at, w, None]), k)
                found.append(pd.DataFrame({"anchor": uid[at][row], "window": w, "id": b.ids[by_id][col], "score": score.astype(np.int64)}))
    ordered = pd.concat(found).sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True])
    return ordered.groupby(["anchor", "window"]).head(k)


def _best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same: bool) -> DataFrame:
    """``anchor, window, id, score, rank``: the ``k`` best rows of the same or of other labels in every window."""
    n = blocks.count()
    chunks = (anchors.agg(F.max("chunk")).first()[0] or 0) + 1
    spread = lambda of, parts: F.pmod(F.xxhash64(of), F.lit(parts))
    all_of = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    pages = -(-n // PAGE) or 1
    zones = blocks.select("block", "dims", "lo", "hi", spread("block", pages).alias("page"), all_of(chunks).alias("chunk"))
    wanted = (anchors.withColumn("page", all_of(pages)).groupBy("chunk", "page").cogroup(zones.groupBy("chunk", "page"))
              .applyInPandas(_choose, "chunk long, block long, who array<long>"))
    stripes = max(-(-n // STRIPE), min(n, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 1)
    read = (wanted.join(blocks.select("block", "dims", "ids", "labels", "vecs"), "block")
            .withColumn("stripe", spread("block", stripes)))
    found = (anchors.withColumn("stripe", all_of(stripes)).groupBy("chunk", "stripe").cogroup(read.groupBy("chunk", "stripe"))
             .applyInPandas(lambda a, b: _search(a, b, k, same), "anchor long, window int, id long, score long"))
    return top_n_per_group(found, ["anchor", "window"], [F.desc("score"), F.asc("id")], k)


def hard_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: float = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows for which ``asked`` is true.  Each is paired with its ``positives`` best rows of the
    same label, and each pair with the ``negatives`` best rows of other labels whose score is within
    ``window``, in percent of the positive's score.  Equal scores come in order of the id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(F.floor(x.cast("double") * scale)) < LIMIT))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & fine)
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.coalesce(asked, F.lit(False)).alias("asked"), whole.cast("array<int>").alias("vec")))
    blocks = store_blocks(rows, run_dir(spark, "hard_negatives"))
    anchors = _anchors(blocks, positives).checkpoint()
    near = _best_in_windows(anchors, blocks, positives, same=True).checkpoint()
    # Windows of each anchor, one for each positive, in the order of the positives.
    low, high = (F.col("score") * F.lit(p) / 100 for p in window)
    windows = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("_w")).select(
        "anchor", F.col("_w.low").alias("lows"), F.col("_w.high").alias("highs"))
    found = _best_in_windows(anchors.drop("lows", "highs").join(windows, "anchor").checkpoint(), blocks, negatives, same=False)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(pairs, ["anchor", "window"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
