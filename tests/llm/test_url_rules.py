"""Hand-made rules against a plain matcher, and a mined rule on made-up URLs."""

import random
import re
from itertools import combinations
from math import ceil

from pyspark.sql import functions as F

from reelwise.llm.url_rules import filter_urls, mine_rules, url_tokens

RULES = [("org/", "allow"), ("bad.org/x/", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r, _ in RULES if (host + ".").endswith(r.split("/")[0] + ".") and ("." + host).endswith("." + r.split("/")[0])
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_mined_verdicts(spark):
    urls = [f"http://s{i % 7}.site.com/{'de' if i % 2 else 'fr'}/page{i}" for i in range(200)]
    urls += [f"https://s{i}.other.net/{'de' if i % 2 else 'fr'}/page{i}" for i in range(40)]
    odd = [None, "", "no scheme.org/x", "http://BAD.org/x/1", "http://a.bad.org/x/", "http://notbad.org/x/", "http://bad.org", "http://bad.org?x=/x/",
           "ftp://org/x#y", "http://xorg/", "a://b.com/de/://c.org/", "http://é.org/ü", "http://bad.org/x/\n"]
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls + odd + odd)], "page_id long, url string, verdict string")
    rows = filter_urls(pages, RULES).collect()
    assert len(rows) == len(urls) + 2 * len(odd)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == plain_rule(r["url"]), r["url"]
        if r["rule"]:
            assert r["verdict"] == dict(RULES)[r["rule"]]
        elif ".net/" in (r["url"] or ""):
            assert r["verdict"] == ("block" if "/de/" in r["url"] else "allow")
        else:
            assert r["verdict"] in ("allow", "block")


def test_without_labels_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert [r["verdict"] for r in filter_urls(pages, RULES).collect()] == ["allow"]
    assert filter_urls(pages.limit(0), RULES).collect() == []


def plain_rules(rows, support, confidence):
    """Rules of every subset of every basket, without those that a part of them makes needless."""
    n, n_with = {}, {}
    for _, tokens, verdict in rows:
        for k in range(1, len(tokens) + 1):
            for part in combinations(sorted(tokens), k):
                n[part] = n.get(part, 0) + 1
                n_with[part, verdict] = n_with.get((part, verdict), 0) + 1
    rules = {key: m / n[key[0]] for key, m in n_with.items() if m >= ceil(support * len(rows)) and m / n[key[0]] >= confidence}
    less = lambda part: [part[:i] + part[i + 1:] for i in range(len(part))]
    return {(part, says): sure for (part, says), sure in rules.items() if not any(rules.get((p, says), 0) >= sure for p in less(part))}


def test_mined_rules_equal_those_of_all_subsets(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        tokens = rng.sample("abcdef", rng.randint(0, 5))
        block = {"a", "b"} <= set(tokens) or ("c" in tokens and rng.random() < 0.85) or "f" in tokens
        rows.append((f"u{i}", tokens, "block" if block else "allow"))
    mined = mine_rules(spark.createDataFrame(rows, "url string, tokens array<string>, verdict string"), 0.02, 0.8).collect()
    got = {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 9) for r in mined}
    assert len(mined) == len(got) and got == {k: round(v, 9) for k, v in plain_rules(rows, 0.02, 0.8).items()}


def test_a_long_path_that_all_urls_share_makes_few_rules(spark):
    shared = [f"p{i}" for i in range(60)]
    rows = [(f"u{i}", [*shared, "x" if i % 2 else "y"], "block" if i % 2 else "allow") for i in range(100)]
    mined = mine_rules(spark.createDataFrame(rows, "url string, tokens array<string>, verdict string")).collect()
    assert {(tuple(r["tokens"]), r["verdict"]) for r in mined} == {(("x",), "block"), (("y",), "allow")}


def test_tokens_come_from_every_part_of_a_url(spark):
    urls = ["https://m.news.Site.com/en/big-cats/2024/10/page7.html?ref=x&utm_id=3#top", "http://com", "none", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_tokens(F.col("url")).alias("t")).collect()
    assert set(rows[0]["t"]) == {"top=com", "site=site.com", "host=m", "host=news", "path=en", "path=big-cats", "path=0", "path=page0.html",
                                 "word=big", "word=cats", "word=page", "word=html", "query=ref", "query=utm_id"}
    assert rows[1]["t"] == ["top=com"] and rows[2]["t"] == [] and not rows[3]["t"]
