"""URL filter: hand-made host and path rules, and association rules mined from judged URLs.

A URL is first judged by the longest hand-made rule that fits its host and path.  The URLs judged so,
or any others with labels, teach the rest: each is a basket of URL tokens and a verdict, FP-growth
finds token combinations that are frequent together with a verdict, and those of high confidence
become rules.  A mined rule is dropped if a part of its tokens already says the same as surely.
Rules stand in an inverted index under one of their tokens, so a URL only meets rules that share a
token with it; the surest rule wins, and ``allow`` where none fits.

Every part of a URL gives tokens: host labels, path parts, words within them and names of query
parameters.  Only tokens of enough support enter FP-growth.  Two kinds needn't: one that always goes with
one verdict is a rule by itself, which makes any combination with it needless; and of tokens that are in
exactly the same URLs one stands for all.  Without these, a long path that many URLs share would make a
combination of each of its subsets.  Every rule needs its support, so the number of rules has a bound that
doesn't grow with the corpus.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no rule and is
allowed; repeated rows are judged alike; without labels all unruled URLs are allowed; an empty table
gives an empty result; output columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

#: Share of the judged URLs that must hold a combination, and share of those with the rule's verdict.
SUPPORT, CONFIDENCE = 0.01, 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)).otherwise("")
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest ``host/path`` rule that fits, and its verdict; nulls if none does.  A rule fits its
    host and all subdomains, if the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """The different tokens of a URL: top-level domain, site, further host labels, path parts, words
    within them and names of query parameters; digits in a path part count as one sign."""
    host, path = split_url(url)
    labels = F.split(host, r"\.")
    n = F.size(labels)
    steps = F.split(path, "/")
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    tokens = {
        "top": F.slice(labels, -1, 1), "site": F.when(n > 1, F.array(F.array_join(F.slice(labels, -2, 2), "."))).otherwise(F.array(F.lit(""))),
        "host": F.slice(labels, F.lit(1), F.greatest(n - 2, F.lit(0))), "path": F.transform(steps, lambda s: F.regexp_replace(s, "[0-9]+", "0")),
        "word": F.flatten(F.transform(steps, lambda s: F.filter(F.split(s, r"[^\p{L}]+"), lambda w: w != s))),
        "query": F.transform(query, lambda q: F.substring_index(q, "=", 1)),
    }
    named = lambda kind, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(f"{kind}="), v))
    return F.array_distinct(F.concat(*[named(kind, values) for kind, values in tokens.items()]))


def mine_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``tokens, verdict, confidence, support`` of the association rules in ``judged`` (columns
    ``url``, ``tokens`` and ``verdict``), without those that a rule on fewer tokens makes needless."""
    n_urls = judged.agg(F.count(F.lit(1))).scalar()
    frequent = (judged.select("verdict", F.xxhash64("url").alias("at"), F.explode("tokens").alias("token")).groupBy("token")
                .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("at").alias("where"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other"))
                .where(F.col("n") >= F.ceil(F.lit(support) * n_urls)))
    sure = frequent.where("verdict = other").select(
        F.array("token").alias("tokens"), "verdict", F.lit(1.0).alias("confidence"), (F.col("n") / n_urls).alias("support"))
    mixed = (frequent.where("verdict <> other").groupBy("n", "where").agg(F.min(F.struct(F.length("token"), "token"))["token"].alias("token"))
             .agg(F.collect_list("token")).scalar())
    # Equal baskets are the rule on large hosts; FP-growth merges them before it shuffles trees.
    baskets = judged.select(F.array_append(F.array_intersect("tokens", mixed), F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules.where(F.get("consequent", F.lit(0)).startswith("verdict="))
             .where(~F.exists("antecedent", lambda t: t.startswith("verdict=")))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.get("consequent", F.lit(0)), 9, 100).alias("verdict"),
                     "confidence", "support").union(sure))
    wider = rules.select(F.col("tokens").alias("_tokens"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_confidence"))
    # Every rule meets just the rules on its own tokens less one: frequent sets hold all their parts.
    parts = rules.withColumn("_tokens", F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))))
    needless = (parts.join(wider, "_tokens").where("_verdict = verdict AND _confidence >= confidence")
                .select("tokens", "verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_by_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """``url, verdict, confidence`` for each of the different ``urls`` (``url, tokens``) that a mined rule fits."""
    common = mined.select(F.explode("tokens").alias("token")).groupBy("token").count()
    # Each rule is filed under the token that the fewest rules have.
    filed = (mined.withColumn("token", F.explode("tokens")).join(common, "token")
             .groupBy(F.col("tokens").alias("needs"), "verdict", "confidence", "support").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    met = urls.withColumn("token", F.explode("tokens")).join(filed, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", F.size("needs").alias("n"), "verdict")).alias("best")
    return met.groupBy("url").agg(best).select("url", F.col("best.verdict").alias("verdict"), F.col("best.confidence").alias("confidence"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the hand-made ``rule`` that fits (or null), ``verdict`` and the
    ``confidence`` of a mined one."""
    host, path = split_url(F.col(url))
    # Each different URL is looked at once, however many rows have it.
    urls = pages.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
    rule, verdict = fitting_rule(host, path, rules)
    own_host, own_path = split_url(F.col("url"))
    own_rule, own_verdict = fitting_rule(own_host, own_path, rules)
    known = urls.select("url", url_tokens(F.col("url")).alias("tokens"), own_rule.alias("rule"), own_verdict.alias("verdict"))
    mined = mine_rules(known.where("rule IS NOT NULL").select("url", "tokens", "verdict"))
    told = judge_by_rules(known.where("rule IS NULL").select("url", "tokens"), mined).select(
        F.col("url").alias("_url"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_confidence"))
    return (pages.join(told, F.col(url) == F.col("_url"), "left")
            .withColumns({"host": host, "path": path, "rule": rule,
                          "verdict": F.coalesce(verdict, "_verdict", F.lit("allow")), "confidence": F.col("_confidence")})
            .drop("_url", "_verdict", "_confidence"))
