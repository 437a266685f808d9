"""License labels of made-up notices, and base phrases against a plain search over words."""

import random
import re
import time

from pyspark.sql import functions as F

from reelwise.llm import licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "GNU General Public License, version 2 or (at your option) any later version": {"gpl-2.0-or-later"},
    "the GNU Lesser\nGeneral Public License v2.1 only": {"lgpl-2.1-only"},
    "GPLv3": {"gpl-3.0"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Released under the MIT License.": {"mit"},
    "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3.0"},
    "(c) 2019 X. All rights reserved.": {"all-rights-reserved"},
    "a mit b license": set(),
}


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    return [r for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_notices_get_their_most_exact_label(spark):
    for (text, want), row in zip(NOTICES.items(), scan(spark, NOTICES), strict=True):
        got = {d["label"] for d in row["detections"]}
        assert want <= got and got - want <= {"other-license"}, (text, got)
        assert 0 <= row["score"] <= 1


def test_base_phrases_equal_plain_search(spark):
    rng = random.Random(8)
    bits = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all", "rights", "reserved", "é", "x,y", "all rights\n\nreserved"]
    texts = [" ".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", " ;", "cc by " * 400, "word " * 20_000 + "cc by", "ſcc by ccby ccé by"]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(places), min(at, default=None), max(at, default=None)), text
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(","))


def test_suppression_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        found = set()
        for _ in range(rng.randint(0, 25)):
            start = rng.randint(0, 12)
            found.add((rng.choice("ab"), rng.randint(1, 9), start, start + rng.randint(1, 6)))
        texts.append(sorted(found))
    kind = "i long, found array<struct<label:string,priority:int,start:int,end:int>>"
    rows = spark.createDataFrame([(i, t + t[:3]) for i, t in enumerate(texts)], kind)
    got = rows.select("i", licenses.unsuppressed(F.col("found")).alias("kept")).orderBy("i").collect()

    def stands(d, others):
        return not any(e[2] <= d[2] and e[3] >= d[3] and (e[1] > d[1] or e[1] == d[1] and e[3] - e[2] > d[3] - d[2]) for e in others)

    for found, row in zip(texts, got, strict=True):
        assert sorted(map(tuple, row["kept"])) == [d for d in found if stands(d, found)]


def test_empty_table(spark):
    assert scan(spark, []) == []


def test_long_repetitive_text_takes_linear_time(spark):
    scan(spark, ["cc by"])
    times = []
    for n in (20_000, 200_000):
        began = time.monotonic()
        row, = scan(spark, ["cc by " * n])
        times.append(time.monotonic() - began)
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (2 * n, n, 0, 2 * n - 2)
        assert [d["start"] for d in row["detections"]] == list(range(0, 2 * n, 2))
        assert row["labels"] == "cc-by"
    assert times[1] < 30 * max(times[0], 1), times
