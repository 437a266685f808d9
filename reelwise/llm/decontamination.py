"""Benchmark decontamination by question templates.

Numbers, units and names are replaced by typed placeholders, so that a question asked again with
other values keeps its template.  Windows of template words are hashed and joined with those of the
benchmark; then the values under the placeholders are compared: every value of the benchmark item
must stand for one value of the document throughout, or the windows that disagree don't count.  A
document leaks an item if it holds at least ``MIN_SHARE`` of the item's windows, or ``MIN_RUN`` of them
in a row while fewer than ``WINDOW`` others have disagreeing values: one value that changes within the
question spoils that many, and makes it another question.

A fixed-size bitmap of the benchmark's window hashes travels with the document scan, so only windows
that can match are shuffled, whatever the size of benchmark or corpus.

Defined results: null, blank and very short texts leak nothing; items shorter than a window, or made
of placeholders only, match nothing; repeated rows are judged alike; an empty benchmark or corpus
gives no leaks; only the named columns are read, so other columns can't clash.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from reelwise.session import ensure_checkpoint_dir

#: Template words in a window.
WINDOW = 5
#: Words of a benchmark window that must be plain words, not placeholders.
MIN_PLAIN = 3
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.7
#: Or so many of them in a row, which are 13 words, whatever share of the item that is.
MIN_RUN = 9
#: Bits of the bitmap over window hashes.
BITMAP_BITS = 1 << 22
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hour hours minute minutes second seconds day days "
    "week weeks month months year years meter meters metre metres kilometer kilometers kilometre kilometres mile "
    "miles inch inches foot feet gram grams kilogram kilograms pound pounds liter liters litre litres percent "
    "dollar dollars euro euros cent cents degree degrees mph kmh".split())
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = string.punctuation + "“”‘’«»…–—"

#: What a word can stand for, kept in the low bits of its 64-bit code.
NUMBER, UNIT, TITLE, STOP = 1, 2, 4, 8
_LOW = np.uint64(15)


class _Codes(dict):
    """64-bit code of each word: a hash of its lower-case form without outer punctuation, and flags."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core = word.strip(_EDGES) or word
        flags = (NUMBER if _NUMBER.fullmatch(core) else 0) | (UNIT if core.lower() in UNITS else 0)
        flags |= (TITLE if len(core) > 1 and core.istitle() else 0) | (STOP if word[-1] in ".!?:;" else 0)
        code = self[word] = xxhash.xxh64_intdigest(core.lower().encode("utf-8", "surrogatepass")) & ~15 | flags
        return code


def template_windows(text: str | None, codes: _Codes) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str]]:
    """The hash of each window and which words are placeholders, in two readings, and the words.

    A capitalised word that starts a sentence is a plain word in the first reading and a name in the
    second: which it is can't be told from one text alike in another.
    """
    words = (text or "").split()
    if len(words) < WINDOW:
        return [], words
    code = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    flag = (code & _LOW).astype(np.uint8)
    before = np.concatenate(([STOP], flag[:-1]))
    number = flag & NUMBER > 0
    unit = (flag & UNIT > 0) & (before & NUMBER > 0)
    title = (flag & TITLE > 0) & ~unit
    readings = []
    for name in (title & (before & STOP == 0), title):
        token = np.select([number, unit, name], [np.uint64(1), np.uint64(2), np.uint64(3)], code & ~_LOW)
        hashes = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
        for k in range(WINDOW):
            hashes = (hashes ^ token[k:k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        readings.append((hashes, number | unit | name))
    return readings, words


def _values(words: list[str], slot: np.ndarray, at: int) -> list[str]:
    return [words[i].strip(_EDGES).lower() for i in range(at, at + WINDOW) if slot[i]]


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, reading, place, n_places, hash, item_values``: the windows of each item that hold
    enough plain words to tell something.  The first reading has the most, so its number counts for both."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            rows = []
            for key, words in zip(batch["item_id"], batch["text"], strict=True):
                readings, words = template_windows(words, codes)
                n_places = 0
                for reading, (hashes, slot) in enumerate(readings):
                    places = [i for i in range(len(hashes)) if WINDOW - slot[i:i + WINDOW].sum() >= MIN_PLAIN]
                    n_places = n_places or len(places)
                    rows += [(key, reading, k, n_places, int(hashes[i].view(np.int64)), _values(words, slot, i)) for k, i in enumerate(places)]
            yield pd.DataFrame(rows, columns=["item_id", "reading", "place", "n_places", "hash", "item_values"])

    kind = benchmark.schema[item].dataType.simpleString()
    return benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item_id"), F.col(text).alias("text")).mapInPandas(
        cut, f"item_id {kind}, reading int, place int, n_places int, hash long, item_values array<string>")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each remainder of a hash; at most ``BITMAP_BITS`` whatever the benchmark holds."""
    bit = F.pmod("hash", F.lit(BITMAP_BITS)) + 1
    parts = (hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bits = np.zeros((BITMAP_BITS // 32_768, 4096), dtype=np.uint8)
    for p in parts:
        bits[p["part"] - 1] = np.frombuffer(bytes(p["bits"]), dtype=np.uint8)
    return np.unpackbits(bits.ravel(), bitorder="little").astype(bool)


def _has_run(places: Column) -> Column:
    """Whether ``MIN_RUN`` of the different places follow each other."""
    placed = F.array_sort(places)
    return F.size(F.filter(placed, lambda p, i: F.get(placed, i + MIN_RUN - 1) - p == MIN_RUN - 1)) > 0


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
          min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, text_hash, item_id, share`` for every document and benchmark item it leaks."""
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark_windows(benchmark)
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(items))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            rows = []
            for doc, text_hash, words in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                readings, words = template_windows(words, codes)
                for hashes, slot in readings:
                    met = known.value[(hashes.view(np.int64) % BITMAP_BITS)]
                    if hashes is not readings[0][0]:
                        met &= hashes != readings[0][0]
                    rows += [(doc, text_hash, int(hashes[i].view(np.int64)), _values(words, slot, i)) for i in np.flatnonzero(met)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "hash", "doc_values"])

    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(F.col(key).cast("string").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    found = read.mapInPandas(scan, "doc_id string, text_hash long, hash long, doc_values array<string>")
    pair = ["doc_id", "text_hash", "item_id", "reading"]
    # The few rows that match are kept, so that the documents are scanned once.
    met = found.distinct().join(items, "hash").checkpoint()
    share = F.size("places") / F.col("n_places")
    leaked = (share >= min_share) | _has_run(F.col("places"))
    # Documents that hold too few windows drop out before their values are compared.
    likely = (met.groupBy(*pair).agg(F.collect_set("place").alias("places"), F.first("n_places").alias("n_places"))
              .where(leaked).select(*pair))
    met = met.join(likely.withColumnsRenamed({c: f"_{c}" for c in pair}), F.expr(
        " AND ".join(f"{c} <=> _{c}" for c in pair)), "left_semi")
    by_value = (met.select(*pair, F.explode(F.arrays_zip("item_values", "doc_values")).alias("v"))
                .groupBy(*pair, F.col("v.item_values").alias("asked"), F.col("v.doc_values").alias("given")).count()
                .groupBy(*pair, "asked").agg(F.max_by("given", F.struct("count", "given")).alias("given")))
    stands = by_value.groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct("asked", "given"))).alias("stands"))
    agrees = F.forall(F.arrays_zip("item_values", "doc_values"), lambda v: F.col("stands")[v["item_values"]] == v["doc_values"])
    checked = (met.join(stands.withColumnsRenamed({c: f"_{c}" for c in pair}), F.expr(
        " AND ".join(f"{c} <=> _{c}" for c in pair)), "left").groupBy(*pair).agg(
            F.collect_set(F.when(agrees, F.col("place"))).alias("places"), F.first("n_places").alias("n_places"),
            F.count_distinct("place").alias("n_met")))
    same_question = F.col("n_met") - F.size("places") < WINDOW
    return (checked.where((share >= min_share) | (_has_run(F.col("places")) & same_question)).withColumn("share", share)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("share").alias("share"))
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, as they are."""
    bad = leaks(docs, benchmark, key, text).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(bad, F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(text)) == F.col("_hash")), "left_anti")
