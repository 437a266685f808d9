"""Targets against plain water-filling, samples against their targets, and bounded loads on the ring."""

import random
from collections import Counter, defaultdict

import pytest

from reelwise.llm import mixing, sharding


def plain_targets(sizes, weights, budget, most):
    """Share by weight, fix whatever is above its limit, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, budget * sum(sizes.values()), set(order)
    while free:
        by = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / by >= most * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / by for s in free}
            break
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "é", "Z", None, ""]), 1) for i in range(3000)]
    rows += [(3000, None, "a", 1), (3001, "", "b", 1), (3002, "long " * 3000, "b", 1), (None, "no id", "a", 1), (5, "x y", "only", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


def test_targets_and_samples(spark, docs):
    rows = mixing.mix(docs, [3, 1, 2]).collect()
    assert len(rows) == docs.count()
    size = lambda r: len((r["text"] or "").split())
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += size(r)
        taken[r["source"]] += size(r) * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], size(r))
        assert 0 <= r["copies"] <= 2
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for s, t in want.items():
        assert abs(taken[s] - t) <= largest[s]
    again = mixing.mix(docs.repartition(7), [3, 1, 2]).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))
    copies = mixing.mixed_rows(docs, [3, 1, 2])
    assert copies.columns == docs.columns and copies.count() == sum(r["copies"] for r in rows)


def test_sample_is_fair(spark):
    """Over many seeds, every document of a source comes about equally often."""
    rows = spark.createDataFrame([(i, "a b c", "s" if i < 20 else "t") for i in range(40)], "doc_id long, text string, source string")
    seen = Counter()
    for seed in range(12):
        seen.update(r["doc_id"] for r in mixing.mix(rows, [1, 1], budget=0.5, seed=seed).collect() if r["copies"])
    assert sum(seen.values()) == 12 * 20 and len(seen) >= 38 and max(seen.values()) <= 11


def test_empty_mix_and_shards(spark, docs):
    assert mixing.mix(docs.limit(0), [1]).collect() == []
    assert sharding.assign_shards(docs.limit(0), 8).collect() == []


def test_shards_are_near_equal_gapless_and_keep_equal_texts(spark):
    rng = random.Random(6)
    # One text is too large for a shard, and one takes up most of a shard.
    rows = [(i, "x" * rng.randint(0, 400), 9) for i in range(6000)] + [(i, "hot " * 100, 9) for i in range(6000, 9000)]
    rows += [(i, "warm " * 60, 9) for i in range(9000, 9700)]
    rows += [(1, None, 9), (1, None, 9), (None, "é", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.assign_shards(docs, 8).collect()
    assert len(got) == len(rows)
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        load[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert max(load.values()) - min(load.values()) < 0.05 * sum(load.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, h in homes.items() if len(h) > 1} == {"hot " * 100}


def test_one_more_shard_moves_few_places():
    rng = random.Random(1)
    sizes = {p: rng.randint(50, 150) for p in range(0, 16_384, 3)}
    old, new = (sharding.fill_ring(sizes, n, 16_384) for n in (8, 9))
    moved = sum(sizes[p] for p in sizes if old[p] != new[p]) / sum(sizes.values())
    assert moved < 0.4  # placing afresh would move eight ninths


def test_every_document_comes_at_its_own_chance(spark):
    """Over many seeds, documents are taken as often as their length calls for, and longer ones more often."""
    length = [3, 3, 3, 3, 6, 6, 12, 12, 25, 50] * 60
    rows = spark.createDataFrame([(i, " ".join(["w"] * n), "s") for i, n in enumerate(length)], "doc_id long, text string, source string")
    taken, seeds = Counter(), 4
    for seed in range(seeds):
        for r in mixing.mix(rows, [1], budget=0.6, seed=seed).collect():
            taken[length[r["doc_id"]]] += r["copies"]
    gain = {n: mixing.LENGTH_GAIN ** len(f"{n:b}") for n in set(length)}
    level = 0.6 * sum(length) / sum(n * gain[n] for n in length)
    for n in set(length):
        tries = seeds * length.count(n)
        want = level * gain[n]
        assert want < 1 and abs(taken[n] / tries - want) < 4 * (want * (1 - want) / tries) ** 0.5 + 0.02, n


@pytest.mark.parametrize("target", [0.0, 30.0, 190.0, 300.0, 380.0, 399.0, 400.0])
def test_expected_copies_add_up_to_the_target(spark, target):
    classes = spark.createDataFrame([("s", 1, 10, target), ("s", 4, 90, target), ("s", 9, 100, target)],
                                    "source string, length_class int, words long, target double")
    rows = sorted(tuple(r) for r in mixing.expected_copies(classes, 2.0).select("length_class", "copies", "words").collect())
    assert sum(c * w for _, c, w in rows) == pytest.approx(target)
    assert [c for _, c, _ in rows] == sorted(c for _, c, _ in rows) and rows[-1][1] <= 2
