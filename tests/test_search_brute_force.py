"""Search queries over whole tables against plain-Python brute force."""

import datetime
import math
import re

import pytest

from reelwise.plans import popularity
from tests.conftest import duck, to_pandas
from tests.test_search_and_similarity import _allowed, _lev

_TOKEN = re.compile(r"[^\W_]+")


def _tokens(text):
    return [t.lower() for t in _TOKEN.findall(text or "")]


def _films(base):
    return duck(base, "SELECT DISTINCT * FROM movies")


def _fuzzy_brute(docs: dict, queries: set, n: int = 10):
    vocab = {}
    for mid, text in docs.items():
        for t in set(_tokens(text)):
            vocab.setdefault(t, set()).add(mid)
    out = {}
    for q in queries:
        best = {}
        for t, mids in vocab.items():
            if abs(len(t) - len(q)) > _allowed(q):
                continue
            d = _lev(q, t)
            if d <= _allowed(q):
                for m in mids:
                    best[m] = min(best.get(m, 99), d)
        ranked = sorted(best.items(), key=lambda kv: (kv[1], kv[0]))[:n]
        if ranked:
            out[q] = [(m, d) for m, d in ranked]
    return out


def _rows_by(df, key, cols):
    out = {}
    for r in df.sort_values([key, "rank"]).itertuples():
        out.setdefault(getattr(r, key), []).append(tuple(getattr(r, c) for c in cols))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_newest_movies_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    films = _films(base).drop_duplicates("mid")
    months = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
              "october", "november", "december"]

    def parse(text):
        t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text or "")
        m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", t)
        if not m or m.group(1).lower() not in months:
            return None
        try:
            return datetime.date(int(m.group(3)), months.index(m.group(1).lower()) + 1, int(m.group(2)))
        except ValueError:
            return None

    keyed = sorted(((parse(r.issue), r.mid) for r in films.itertuples()),
                   key=lambda x: (x[0] is None, -(x[0].toordinal() if x[0] else 0), x[1]))[:20]
    got = to_pandas(popularity.newest_movies(spark, base)).sort_values("rank")
    assert [(d, m) for d, m in keyed] == list(zip(got["issue_date"], got["mid"]))
