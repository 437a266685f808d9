"""Leaked questions, plain and with other values, among made-up documents."""

import pytest

from reelwise.llm import decontamination

QUESTION = ("A train leaves the old station with 40 passengers and drives 120 km to reach Berlin before noon. "
            "How many of the 40 passengers stay until Berlin if half of them get off early?")
OTHER = "Every morning the baker counts his warm loaves and writes their number on a small board near the door"
FILLER = " ".join(f"filler{i} text" for i in range(60)) + ". "


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, None), (4, "too short"), (None, OTHER), (5, "1 2 3 4 5 6 7 8")],
                                 "item_id long, text string")


def leaked(spark, benchmark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, share int")
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    pairs = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()}
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in pairs}
    return pairs


def test_same_and_other_values_leak_and_mixed_up_values_do_not(spark, benchmark):
    asked_again = QUESTION.replace("40", "75").replace("120", "300").replace("Berlin", "Madrid")
    mixed_up = QUESTION.replace("40", "75", 1).replace("Berlin", "Madrid", 1)
    texts = [FILLER + QUESTION + " " + FILLER, FILLER + asked_again, FILLER * 300 + OTHER, OTHER.upper(), FILLER,
             None, "", " \n", "5 6 7 8 9 10 11 12 13", " ".join(OTHER.split()[:9]), " ".join(reversed(QUESTION.split())), mixed_up]
    assert leaked(spark, benchmark, texts) == {(0, 1), (1, 1), (2, 2), (3, 2)}


def test_empty_tables(spark, benchmark):
    assert leaked(spark, benchmark.limit(0), [QUESTION]) == set()
    assert leaked(spark, benchmark, []) == set()


def test_repeated_rows_and_null_ids_are_judged_alike(spark, benchmark):
    docs = spark.createDataFrame([(None, OTHER), (None, OTHER), (7, OTHER), (7, FILLER)], "doc_id long, text string")
    assert [(r["doc_id"], r["text"]) for r in decontamination.without_leaks(docs, benchmark).collect()] == [(7, FILLER)]


def test_names_that_start_sentences_are_placeholders(spark):
    asked = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    assert leaked(spark, items, [FILLER + asked.replace("Tom", "Anna"), asked.lower(), asked.replace("Tom", "Anna", 1).replace("Tom", "Eve", 1), FILLER]) == {
        (0, 1), (1, 1)}


def test_a_long_part_of_a_question_leaks_and_a_short_one_does_not(spark, benchmark):
    words, other = QUESTION.split(), QUESTION.replace("40", "75").split()
    parts = [" ".join(words[:16]), " ".join(other[:16]), " ".join(words[-14:]), " ".join(words[:8])]
    assert leaked(spark, benchmark, [FILLER + p + " " + FILLER for p in parts]) == {(0, 1), (1, 1), (2, 1)}
