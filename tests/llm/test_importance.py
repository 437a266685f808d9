"""Importance resampling against a plain loop, and the search for the cut-off by itself."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from reelwise.llm import importance
from reelwise.sources.tables import read_table


def _plain(docs, target, percent=10, min_words=20, ngrams=(1, 1)):
    def found(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in range(ngrams[0], ngrams[1] + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(found(text)[1])
    for text in target:
        t.update(found(text)[1])
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        n, hit = found(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in hit)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(hit), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    rank = {id(r): k for k, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted(((r[0], *r[2:], rank.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("ngrams", [(1, 1), (1, 2), (2, 3)])
def test_every_document_as_a_plain_loop_has_it(spark, sf001, ngrams):
    docs, target = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    got = importance.resample(docs, target, ngrams=ngrams)
    plain = _plain([tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.collect()], ngrams=ngrams)
    assert sorted(map(tuple, got.collect()), key=repr) == plain


def test_odd_rows(spark):
    # Made-up rows: null, blank and accented texts, a repeated row and a null id.
    long_text = "one Two three, four " * 6
    rows = [(1, None), (2, " \t"), (3, "Été ÉTÉ x-ray 3.5"), (4, long_text), (4, long_text), (None, long_text), (5, "word " * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(None,), ("one two",)], "text string")
    for percent in (0, 50, 75, 100):
        got = importance.resample(docs, target, percent=percent)
        assert sorted(map(tuple, got.collect()), key=repr) == _plain(rows, [None, "one two"], percent=percent)


@pytest.mark.parametrize("accuracy", [2, 10_000])
def test_the_cut_off_is_exact_even_when_the_sketch_is_poor(spark, accuracy):
    rng = np.random.default_rng(3)
    rows = [(i, int(v)) for i, v in enumerate(rng.choice([-5, 0, 0, 0, 7, 90_000], 500))]
    scores = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    ordered = sorted(((s, i) for i, s in rows), key=lambda x: (-x[0], x[1]))
    for draw in (1, 60, 61, 250, 499, 500):
        assert importance.cutoff(scores, draw, accuracy) == ordered[draw - 1]
    assert importance.cutoff(scores, 0) is None
