"""Every corpus operator on empty tables, nulls, repeated rows, long texts and clashing column names."""

import pytest
from pyspark.sql import functions as F

from reelwise.llm import decontamination, html_text, importance, licenses, mixing, quality_classifier, quality_rules, sharding, simhash, url_rules

SCHEMA = "doc_id long, text string, source string"
WORDS = "the river ran past an old mill where two brothers ground wheat for every farm in that wide valley until winter came"
# Made-up rows: null, empty and blank texts, a repeated row, null ids and sources, and a very long text.
ROWS = [(1, None, "a"), (2, "", None), (3, " \t\n ", "a"), (4, WORDS, "b"), (4, WORDS, "b"), (None, WORDS, "b"), (None, None, None),
        (5, "word " * 60_000, "b"), (6, WORDS.upper(), "c"), (7, "퟿\U0001f600 cc by", "c")]
#: Names that operators use for their results.
TAKEN = ["score", "kept", "n_words", "labels", "detections", "shard", "slot", "copies", "target", "source_size", "fp", "root", "component_id",
         "text_hash", "item_id", "share", "hash", "size", "host", "path", "rule", "verdict", "confidence", "n_chars", "bytes", "draw", "chance",
         "weight", "rank", "n_features", "position"]


def _benchmark(spark):
    return spark.createDataFrame([(1, WORDS), (2, None), (3, "short")], "item_id long, text string")


def _labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (None, 1)], "doc_id long, quality int")


OPERATORS = {
    "quality_rules": lambda s, d: quality_rules.judge(d, quality_rules.log_ratios(d, _labels(s).where("quality = 1"))),
    "quality_classifier": lambda s, d: quality_classifier.score_quality(d, _labels(s)),
    "near_duplicates": lambda s, d: simhash.near_duplicates(d),
    "one_per_group": lambda s, d: simhash.keep_one_per_group(d),
    "leaks": lambda s, d: decontamination.leaks(d, _benchmark(s)),
    "without_leaks": lambda s, d: decontamination.without_leaks(d, _benchmark(s)),
    "mix": lambda s, d: mixing.mix(d, [3, 1, 2]),
    "mixed_rows": lambda s, d: mixing.mixed_rows(d, [3, 1, 2]),
    "shards": lambda s, d: sharding.assign_shards(d, 3),
    "licenses": lambda s, d: licenses.scan_licenses(d),
    "urls": lambda s, d: url_rules.filter_urls(d, [("org/", "allow")], url="text"),
    "resampled": lambda s, d: importance.resample(d, _benchmark(s), percent=50),
    "pages": lambda s, d: html_text.extract_text(d.withColumnRenamed("text", "html").withColumnRenamed("source", "url")),
}
FILTERS = {"one_per_group": 4, "leaks": None, "without_leaks": 6, "mixed_rows": None}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_names(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    plain = OPERATORS[name](spark, docs)
    clashing = OPERATORS[name](spark, docs.withColumns({c: F.lit("mine") for c in TAKEN}))
    both = [sorted(map(repr, df.select(plain.columns).collect())) for df in (plain, clashing)]
    assert both[0] == both[1]
    if name not in FILTERS:
        assert len(both[0]) == len(ROWS)
    elif FILTERS[name]:
        assert len(both[0]) == FILTERS[name]
