"""Held-out accuracy on made-up prose and junk."""

import random

from reelwise.llm.quality_classifier import score_quality


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "a"]) if rng.random() < 0.5 else f"{rng.choice('abcdefgh')}{rng.choice('xyzuvw')}o" for _ in range(80))
    junk = lambda: prose().replace(" ", "%% ") if rng.random() < 0.5 else prose().upper()
    texts = [(i, prose() if i % 2 else junk(), "old") for i in range(400)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, " \n", ""), (1003, "a " * 200_000, ""), (1, "twice", "")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (7, None), (8, 5), (9, 1)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 405 and all(0 <= r["score"] <= 1 for r in rows)
    right = [(r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in rows if 300 <= r["doc_id"] < 400]
    assert sum(right) >= 95
    assert len({r["score"] for r in rows if r["doc_id"] in (1000, 1001, 1002)}) == 1


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(docs, labels).collect()] == [0.5]
    assert score_quality(docs.limit(0), labels).collect() == []
