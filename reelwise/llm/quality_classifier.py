"""Quality classifier: random-indexing word vectors, pooled, under a small calibrated network.

Each token gets a fixed sparse random index vector.  A token's word vector is the sum of the index
vectors of its neighbours over the whole corpus, so tokens used alike get similar vectors, without
any matrix of word pairs.  A document is the weighted mean and spread of its tokens' vectors.  A
network of two layers learns the labels from those, and a temperature fitted on documents that it
hasn't seen turns its output into probabilities.

Tokens are hashed into a fixed number of bins, so the vectors have the same size for any corpus and
may be sent to all tasks.  All documents are counted and scored; only the network is fitted on a
bounded sample.

Defined results: null, blank and token-free texts pool to zeros and get the network's score for that;
repeated rows score alike; without labels of both kinds every score is the share of label 1 (0.5
without labels); an empty table gives an empty result; output columns replace input columns of the
same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

BINS, DIMENSIONS, REACH = 16_384, 32, 2
FEATURES = 2 * DIMENSIONS + 4
#: The network is fitted on at most so many labelled documents, taken in hash order of their ids.
SAMPLE = 20_000
HIDDEN, EPOCHS, SEED = 32, 60, 7
#: Tokens in one step of counting; bounds memory on long texts.
STEP = 1 << 20
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


class _Bins(dict):
    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = found = 1 + crc32(token.encode("utf-8", "surrogatepass")) % (BINS - 1)
        return found


def token_bins(text: str | None, bins: _Bins) -> np.ndarray:
    """Bins of a text's tokens: runs of letters, of digits, and of other signs; case matters."""
    return np.fromiter(map(bins.__getitem__, _TOKEN.findall(text or "")), dtype=np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs for each bin's index vector; bin 0 stands between texts and has none."""
    rng = np.random.default_rng(SEED)
    signs = rng.choice([-1.0, 1.0], size=(2, BINS))
    signs[:, 0] = 0
    return rng.integers(0, DIMENSIONS, size=(2, BINS)), signs


def add_contexts(total: np.ndarray, tokens: np.ndarray) -> None:
    """Add to each token's row the index vectors of its neighbours; the last column counts tokens."""
    places, signs = index_vectors()
    size = BINS * (DIMENSIONS + 1)
    flat = total.reshape(-1)
    flat += np.bincount(tokens * (DIMENSIONS + 1) + DIMENSIONS, minlength=size)
    for gap in range(1, REACH + 1):
        for word, near in ((tokens[:-gap], tokens[gap:]), (tokens[gap:], tokens[:-gap])):
            for place, sign in zip(places, signs, strict=True):
                flat += np.bincount(word * (DIMENSIONS + 1) + place[near], weights=sign[near], minlength=size)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A unit vector for each bin, scaled down for frequent tokens, from all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, total = _Bins(), np.zeros((BINS, DIMENSIONS + 1))
        waiting, size = [], 0
        for batch in batches:
            for t in batch["text"]:
                waiting += [np.zeros(REACH, dtype=np.int64), token_bins(t, bins)]
                size += len(waiting[-1])
                if size > STEP:
                    add_contexts(total, np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            add_contexts(total, np.concatenate(waiting))
        used = np.flatnonzero(total[:, -1])
        yield pd.DataFrame({"part": used % 64, "bin": used, "sums": pd.Series(list(total[used]), dtype=object)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        bins, which = np.unique(rows["bin"].to_numpy(), return_inverse=True)
        total = np.zeros((len(bins), DIMENSIONS + 1))
        np.add.at(total, which, np.stack(rows["sums"].to_numpy()))
        return pd.DataFrame({"bin": bins, "sums": pd.Series(list(total), dtype=object)})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "part long, bin long, sums array<double>")
    total = np.zeros((BINS, DIMENSIONS + 1))
    # One row a bin at most, however large the corpus.
    summed = parts.groupBy("part").applyInPandas(add, "bin long, sums array<double>").toPandas()
    if len(summed):
        total[summed["bin"]] = np.stack(summed["sums"])
    seen, sums = total[:, -1:], total[:, :-1]
    often = seen / max(seen[1:].sum(), 1)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9) * (1e-2 / (1e-2 + often))
    vectors[0] = 0
    return vectors.astype(np.float32)


def pool(tokens: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of a text's tokens, how varied they are and how often a token
    is that of one or two places before, and the length."""
    if not len(tokens):
        return np.zeros(FEATURES, dtype=np.float32)
    used, n = np.unique(tokens, return_counts=True)
    share = (n / len(tokens)).astype(np.float32)
    own = vectors[used]
    mean = share @ own
    spread = np.sqrt(np.maximum(share @ own**2 - mean**2, 0))
    again = [(tokens[gap:] == tokens[:-gap]).sum() / len(tokens) for gap in (1, 2)]
    return np.concatenate((mean, spread, [np.sqrt(share @ share), *again, np.log1p(len(tokens)) / 10])).astype(np.float32)


class Network:
    """Two layers over standardised features, trained by Adam, with a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.layers = None
        if len(set(labels.tolist())) < 2:
            return
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        rng = np.random.default_rng(SEED)
        order = rng.permutation(len(labels))
        unseen, order = order[: len(order) // 5], order[len(order) // 5:]
        x, y = (features - self.centre) / self.scale, labels.astype(float)
        width = x.shape[1]
        self.layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers], 0
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(order), max(1, len(order) // 128)):
                inner = np.maximum(x[batch] @ self.layers[0] + self.layers[1], 0)
                error = (_sigmoid(inner @ self.layers[2] + self.layers[3]) - y[batch]) / max(len(batch), 1)
                back = np.outer(error, self.layers[2]) * (inner > 0)
                slopes = [x[batch].T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
                step += 1
                for i, slope in enumerate(slopes):
                    slope = slope + 1e-4 * self.layers[i]
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    self.layers[i] = self.layers[i] - 3e-3 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        raw = self.raw(features[unseen])
        loss = lambda t: -np.log(np.clip(np.where(y[unseen] > 0, _sigmoid(raw / t), _sigmoid(-raw / t)), 1e-12, 1)).mean()
        self.temperature = min(np.geomspace(0.5, 20, 60), key=loss) if len(unseen) else 1.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum((features - self.centre) / self.scale @ self.layers[0] + self.layers[1], 0)
        return inner @ self.layers[2] + self.layers[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.prior) if self.layers is None else _sigmoid(self.raw(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; all of ``labels`` may be learned from."""
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs, text))
    bins = _Bins()

    def pooled(texts: pd.Series) -> np.ndarray:
        return np.stack([pool(token_bins(t, bins), vectors.value) for t in texts]) if len(texts) else np.zeros((0, FEATURES))

    @pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(texts)), dtype=object)

    sample = (labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
              .groupBy("_id").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE))
    # The sample's size is fixed, so it may be broadcast, and its features fit the driver.
    known = (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
             .select("_id", "_label", features("_text").alias("x")).dropDuplicates(["_id"]).toPandas().sort_values("_id"))
    x = np.stack(known["x"].to_numpy()) if len(known) else np.zeros((0, FEATURES))
    network = spark.sparkContext.broadcast(Network(x, known["_label"].to_numpy()))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.value.score(pooled(texts)), dtype=float)

    return docs.withColumn("score", score(F.col(text)))
