"""Importance resampling: draw the documents whose words are most like a target's.

Runs of words are hashed into a fixed number of buckets, which are counted over the whole corpus and
over the target texts.  The gain of a bucket is the log ratio of its two smoothed shares, in whole
thousandths.  A document weighs the sum of the gains of its features; with Gumbel noise added, which a
hash of its id decides, taking the highest scores is sampling without replacement by weight.

Only numbers are ever sorted.  A quantile sketch gives a bracket of scores around the cut-off, and
exact counts of the scores above and inside it tell whether the cut-off really lies there; if not, the
bracket is widened.  Then the bracket alone is sorted to find the last document drawn.

Defined results: a null or blank text has no features and weighs 0; a null id is hashed as an empty one
and comes last among equal scores; rows equal in id and score are interchangeable; an empty corpus gives
an empty result, and an empty target makes all buckets of a frequency alike.  Only the id and the text
are read, so other columns can't clash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelwise.operators.ranking import with_global_position
from reelwise.session import ensure_checkpoint_dir

#: Relative accuracy of the quantile sketch: ranks are right to one in so many.
ACCURACY = 10_000
#: A-Z become a-z; other ASCII characters than letters and digits end a word.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: str | None, shortest: int = 1, longest: int = 1) -> list[bytes]:
    """All runs of ``shortest`` to ``longest`` consecutive words of a whole text, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    found = words if shortest == 1 else []
    for n in range(max(shortest, 2), longest + 1):
        found = found + [b" ".join(run) for run in zip(*(words[i:] for i in range(n)), strict=False)]
    return found


class _PerFeature(dict):
    """Remembers what ``make`` gives for a feature's bucket, for as long as one batch of texts lasts."""

    def __init__(self, buckets: int, make: Callable[[int], int]):
        self.buckets, self.make = buckets, make

    def __missing__(self, feature: bytes) -> int:
        value = self[feature] = self.make(crc32(feature) % self.buckets)
        return value


def bucket_counts(docs: DataFrame, buckets: int = 10_000, ngrams: tuple[int, int] = (1, 1), text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket.  Every task sends one number a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            seen = Counter()
            for t in batch["text"]:
                seen.update(features(t, *ngrams))
            at = np.fromiter((crc32(f) % buckets for f in seen), dtype=np.int64, count=len(seen))
            np.add.at(total, at, np.fromiter(seen.values(), dtype=np.int64, count=len(seen)))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    sums = (docs.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in sums:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's to the corpus' share of each bucket, in whole thousandths."""
    s, t, n = corpus.astype(float), target.astype(float), float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, decided by the seed and the row's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def score(docs: DataFrame, gains: np.ndarray, ngrams: tuple[int, int] = (1, 1), seed: int = 2024,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""
    table = gains.tolist()

    @pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            gain = _PerFeature(len(table), table.__getitem__)
            rows = []
            for t in texts:
                found = features(t, *ngrams)
                n_words = len(found) if ngrams == (1, 1) else len(features(t))
                rows.append((n_words, len(found), sum(map(gain.__getitem__, found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(key).alias("doc_id"), weigh(F.col(text).cast("string")).alias("_w")).select("doc_id", "_w.*")
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))


def cutoff(scores: DataFrame, draw: int, accuracy: int = ACCURACY) -> tuple | None:
    """``score, doc_id`` of the ``draw``-th highest score, ties by id; None if nothing is drawn.

    The bracket starts at twice the sketch's error on either side and doubles until it holds the cut-off.
    """
    n = scores.count()
    if min(draw, n) <= 0:
        return None
    if draw > n:
        raise ValueError(f"{draw} rows can't be drawn from {n}")
    at, margin = 1 - draw / n, 2 / accuracy
    while True:
        ends = F.percentile_approx("score", [max(at - margin, 0.0), min(at + margin, 1.0)], accuracy)
        low, high = scores.agg(ends).first()[0]
        low, high = (low if at > margin else None), (high if at + margin < 1 else None)
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above & (F.lit(True) if low is None else F.col("score") >= low)
        over, held = scores.agg(F.count_if(above), F.count_if(inside)).first()
        if over < draw <= over + held:
            break
        margin *= 2
    placed = with_global_position(scores.where(inside).select("score", "doc_id"),
                                  [F.desc("score"), F.asc_nulls_last("doc_id")], kind="long")
    return tuple(placed.where(F.col("position") == draw - over).select("score", "doc_id").first())


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             ngrams: tuple[int, int] = (1, 1), seed: int = 2024, key: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the rows with at least ``min_words`` words are drawn and ranked from 1 by descending
    score; the others have no rank.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, ngrams, text), bucket_counts(target, buckets, ngrams, target_text))
    scored = score(docs, gains, ngrams, seed, key, text).checkpoint()
    long_enough = scored.where(F.col("n_words") >= min_words)
    draw = percent * long_enough.count() // 100
    last = cutoff(long_enough, draw)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, last_id = last
    by_id = F.lit(True) if last_id is None else F.coalesce(F.col("doc_id") <= last_id, F.lit(False))
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > low) | ((F.col("score") == low) & by_id))
    ranked = with_global_position(scored.where(drawn).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")],
                                  name="rank", kind="long")
    # Rows equal in score and id may straddle the cut-off; only so many of them are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
