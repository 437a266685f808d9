"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from reelwise.llm import simhash
from reelwise.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, shingle):
    ws = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    ws = [w for w in ws.replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(ws[i:i + shingle]) for i in range(len(ws) - shingle + 1)] or ([" ".join(ws)] if ws else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, radius):
    """Smallest position reachable, by testing every pair."""
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i in range(len(fps)):
            for j in range(i):
                if (fps[i] ^ fps[j]).bit_count() <= radius and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def made_texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(60, 300))) for _ in range(40)]
    texts = list(base)
    for t in base[:15]:
        ws = t.split()
        ws[rng.randrange(len(ws))] = "Changed"
        texts.append(" ".join(ws))
    return [*texts, base[0], base[0].upper(), "", None, " \t\n ", "one", "one two three", "É é x", "big " * 5000]


@pytest.mark.parametrize("shingle", [2, 4])
def test_fingerprint_equals_plain_definition(shingle):
    for t in made_texts():
        assert simhash.fingerprint(t, shingle) == plain_fingerprint(t, shingle)


def test_groups_equal_all_pairs_comparison(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i + 7, t, "x", -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, root string, fp int")
    want = [i + 7 for i in plain_groups([plain_fingerprint(t, 4) for t in texts], 4)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert [got[i + 7] for i in range(len(texts))] == want
    kept = simhash.keep_one_per_group(docs.union(docs), 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_empty_table_gives_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.keep_one_per_group(docs).collect() == []


@pytest.mark.parametrize("tree_nodes", [131_072, 40])
def test_links_of_dense_fingerprints_survive_split_buckets(spark, tree_nodes):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6)
    flips = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for c in centres for _ in range(60)]
    fps = sorted(set(flips))
    found = connected_components(simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, tree_nodes))
    root = {r["node"]: r["root"] for r in found.collect()}
    assert [root.get(f, f) for f in fps] == [fps[i] for i in plain_groups(fps, 4)]


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 7) for i in range(200, 260)]
    odd = [(5, 5), (None, 3), (4, None), (7, 200)]
    got = connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in got} == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(200, 260)}
