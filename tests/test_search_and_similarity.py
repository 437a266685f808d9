"""Search, similarity and blending against brute-force versions."""

import math

import numpy as np
import pytest
from reelwise.plans import recommend
from tests.conftest import assert_same_rows, duck


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _allowed(q: str) -> int:
    return 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_item_similarity_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(recommend.item_similarity(spark, base), duck(base, recommend.ITEM_SIMILARITY_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lsh_has_no_false_pairs_and_high_recall(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(r["mid"], r["sim_mid"]): r["sim"] for r in recommend.item_similarity(spark, base).collect()}
    approx = {(r["mid"], r["sim_mid"]): r["sim"] for r in recommend.item_similarity_lsh(spark, base).collect()}
    assert set(approx) <= set(exact)
    assert all(abs(approx[k] - exact[k]) < 1e-6 for k in approx)
    assert all((b, a) in approx for a, b in approx)
    assert len(approx) >= 0.9 * len(exact)


def _bm25_brute(docs: dict[int, str], n: int = 10):
    import re
    toks = {m: [t.lower() for t in re.findall(r"[^\W_]+", t)] for m, t in docs.items()}
    N = len(docs)
    avglen = sum(len(t) for t in toks.values()) / N
    df = {}
    for t in toks.values():
        for w in set(t):
            df[w] = df.get(w, 0) + 1
    idf = {w: math.log(1 + (N - d + 0.5) / (d + 0.5)) for w, d in df.items()}
    out = {}
    for s, st in toks.items():
        tfs = {w: st.count(w) for w in set(st)}
        seeds = sorted(tfs, key=lambda w: (-tfs[w] * idf[w], w))[:25]
        scores = []
        for d, dt in toks.items():
            if d == s:
                continue
            sc = 0.0
            for w in seeds:
                tf = dt.count(w)
                if tf:
                    sc += idf[w] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(dt) / avglen))
            if sc > 0:
                scores.append((-sc, d))
        out[s] = [(d, -sc) for sc, d in sorted(scores)[:n]]
    return out
