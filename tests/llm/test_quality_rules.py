"""Repetition measures against plain loops, and the likelihood ratio on made-up good and junk text."""

import math
import random
import re
from collections import Counter

import pytest

from reelwise.llm import quality_rules, text

COMMON = ["the", "of", "and", "to", "in", "is", "that", "it"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def made_texts():
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(COMMON) if rng.random() < 0.5 else f"wo{rng.randrange(100)}" for _ in range(n))
    good = [prose(rng.randint(30, 200)) for _ in range(150)]
    junk = [" ".join(w + "%%%" for w in prose(rng.randint(30, 200)).split()) for _ in range(40)]
    passage = prose(9)
    odd = [None, "", " \n\t", "one", "a " * 3000, f"{passage} x {passage} y\n{passage}", "a b c d e f g h a b c d e f g h",
           "line one\nline one\n\n\nline two\r\nline two", "é ü | <b> 你好 " * 3, "a b c d " * 4 + passage]
    return good, junk, odd


@pytest.fixture(scope="module")
def judged(spark):
    good, junk, odd = made_texts()
    texts = good + junk + odd
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i,) for i in range(0, len(good), 2)] + [(None,), (10**9,)], "doc_id long")
    rows = quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted)).collect()
    return texts, {r["doc_id"]: r for r in rows}


def test_measures_equal_plain_loops(judged):
    texts, rows = judged
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(t), t
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_junk_is_rejected_and_prose_kept(judged):
    good, junk, _ = made_texts()
    _, rows = judged
    assert all(rows[i]["kept"] for i in range(len(good)))
    assert not any(rows[len(good) + i]["kept"] for i in range(len(junk)))


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ratios = quality_rules.log_ratios(docs, docs)
    assert set(ratios) == {0.0}
    assert quality_rules.judge(docs, ratios).collect() == []


def test_every_trusted_document_counts(spark):
    docs = spark.range(50_100).selectExpr("id AS doc_id", "concat('word', id % 7) AS text")
    assert set(quality_rules.log_ratios(docs, docs)) == {0.0}


@pytest.mark.parametrize("bits", [32_768, 1 << 23])
def test_trusted_shares_equal_a_plain_count(spark, monkeypatch, bits):
    # With few bits, most other documents pass the bitmap as well.
    monkeypatch.setattr(text, "KEY_BITS", bits)
    docs = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'good', 'other') AS text")
    trusted = docs.where("doc_id % 3 = 0 AND doc_id % 2 = 0").unionByName(spark.createDataFrame([(None, "x"), (-1, "x")], "doc_id long, text string"))
    high, *_, low = sorted(set(quality_rules.log_ratios(docs, trusted)), reverse=True)
    # Every text is one word and its pair with the end: 20,000 of either in 10,000 trusted texts.
    scale = 20_000 / 120_000
    assert high == pytest.approx(math.log((10_000 + 10) / (20_000 * scale + 10)))
    assert low == pytest.approx(math.log(10 / (40_000 * scale + 10)))
