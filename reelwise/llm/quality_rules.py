"""Quality rules: repetition limits and a hashed n-gram likelihood ratio against trusted text.

Word unigrams and bigrams of every document are hashed into a fixed number of bins.  Two
multinomials over the bins are counted, one from trusted documents and one from the whole corpus.
A document's score is the mean log ratio of the two over its n-grams, so it does not depend on
length: text like the trusted documents scores near or above zero, and symbol soup, shouting and
table debris fall clearly below.

Defined results: a null or blank text has no words, scores 0 and fails the word minimum; repeated
rows are judged alike; an empty corpus gives an empty result; columns of the input whose names
clash with an output column are replaced by it.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from reelwise.llm.text import bind, compute_once, lookup_table, maybe_among, words

#: Bins of the hashed n-gram multinomials; the only thing the driver ever holds is one number a bin.
BINS = 16_384
#: N-grams added to every bin of both multinomials, at the size of the trusted text; rare ones say little.
SMOOTHING = 10
#: Lowest mean log ratio (nats an n-gram) of a kept document.
MIN_SCORE = -0.07
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in the windows that count as repeated passages.
WINDOW = 8


def _pairs(hashes: Column, gap: int, size: Column) -> Column:
    """Each hash joined with the one ``gap`` places on; past the end it joins with nothing."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(gap + 1), size), lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice in ``windows``, first ones included."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bind(placed, lambda s: F.array_sort(F.filter(
        F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
        lambda i: i.isNotNull())))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, zero, lambda a, i: F.struct(
        (i + WINDOW).alias("end"), (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n")),
        lambda a: a["n"])


def hashed_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_w`` (words), ``_h`` (their hashes) and ``_h2`` (hashes of word pairs; the
    last word pairs with the end of the text)."""
    return (docs.withColumn("_w", words(F.col(text)))
            .withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w)))
            .withColumn("_h2", _pairs(F.col("_h"), 1, F.size("_h"))))


def _bin(h: Column) -> Column:
    return F.pmod(h, F.lit(BINS)).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of trusted to corpus frequency of each bin, both smoothed alike.

    All documents count for the corpus and all trusted ones for the target.  Only documents that the
    bitmap lets through are joined with the ids; the others are counted as they are read.
    """
    ids = trusted_ids.select(F.col(key).cast(docs.schema[key].dataType).alias("_id")).where("_id is not null").distinct()
    read = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    maybe = maybe_among(ids, F.col("_id"))
    marked = (read.where(maybe).join(ids.withColumn("_trusted", F.lit(1)), "_id", "left").select("_text", "_trusted")
              .unionByName(read.where(~maybe).select("_text", F.lit(None).cast("int").alias("_trusted"))))
    grams = hashed_words(marked, "_text").select("_trusted", F.explode(F.concat("_h", "_h2")).alias("h"))
    counts = grams.groupBy(_bin(F.col("h")).alias("bin")).agg(
        F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted"))
    known = {r["bin"]: (r["corpus"], r["trusted"]) for r in counts.collect()}
    corpus, trusted = (sum(v[i] for v in known.values()) for i in (0, 1))
    scale = trusted / max(corpus, 1)
    pairs = (known.get(b, (0, 0)) for b in range(BINS))
    return [log((t + SMOOTHING) / (c * scale + SMOOTHING)) for c, t in pairs]


def judge(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with the measures of every whole text, ``base_failed``, ``score`` and ``kept``."""
    table = lookup_table(ratios, "double")
    add = lambda total, h: total + F.get(table, _bin(h))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_w")
    hashed = hashed_words(docs, text).withColumn("_h4", _pairs(F.col("_h2"), 2, n))
    fours = F.slice("_h4", F.lit(1), F.greatest(n - 3, F.lit(0)))
    eights = F.slice(_pairs(F.col("_h4"), 4, n), F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0)))
    # Eight words can only repeat where four do, which spares most texts the longer windows.
    repeats = F.when(bind(fours, lambda f: F.size(F.array_distinct(f)) < F.size(f)), repeated_words(eights)).otherwise(0)
    measured = compute_once(hashed, {
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_w", "")).cast("long"),
        "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeats.cast("long"),
        "score": F.when(n == 0, 0.0).otherwise(
            F.aggregate("_h2", F.aggregate("_h", F.lit(0.0), add), add) / (2 * n)),
    }).drop("_w", "_h", "_h2", "_h4")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= MIN_SCORE))
