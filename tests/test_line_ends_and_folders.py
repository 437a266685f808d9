"""Carriage returns and line breaks inside values, logs kept as folders, and films without text.

All rows are made up for the tests."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from reelwise.functions.text import split_keep_inner
from reelwise.operators.facets import terms_filtered
from reelwise.plans import batch_jobs, stream_jobs
from reelwise.sources.documents import load_documents

REVIEW = "r1\tbob\tp1\t2020-01-01\thead\r\t20\tphone\tcity\ttext\rmore\t0"


def test_patterns_and_splits_see_the_final_line_break(spark):
    labels = spark.createDataFrame([(["vip", "vip\n"],)], "labels array<string>")
    assert [r["label"] for r in terms_filtered(labels, "labels", "label", "vip").collect()] == ["vip"]
    text = spark.createDataFrame([("a  \n",)], "t string")
    assert text.select(split_keep_inner("t", " ")).first()[0] == ["a", "", "\n"]


def test_lines_with_carriage_returns_stay_whole(spark, tmp_path):
    spark.createDataFrame([(REVIEW,)], "line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    for job in (batch_jobs.route_reviews, batch_jobs.threshold_partition):
        assert [r["line"] for r in job(spark, str(tmp_path)).collect()] == [REVIEW]


def test_blank_lines_are_set_aside_and_repeated_keys_accepted(spark, tmp_path):
    (tmp_path / "docs.json").write_text('{"order_no": "a"}\n\n{"order_no": "b", "order_no": "b"}\n[1]\n{"order_no": \n')
    docs, rejected = load_documents(spark, str(tmp_path))
    assert (sorted(r["order_no"] for r in docs.collect()), rejected.count()) == (["a", "b"], 3)


@pytest.mark.parametrize("files", [1, 3])
def test_log_stream_reads_a_folder_of_part_files(spark, tmp_path, files):
    rows = [(i, datetime(2024, 1, 1), f"x USER_RATING_LOG_PREFIX{i}|2|3.0|4") for i in range(9)]
    log = spark.createDataFrame(rows, "log_offset long, logged_at timestamp, line string")
    log.repartition(files).write.parquet(f"{tmp_path}/rating_log.parquet")
    assert stream_jobs.rating_log_extract(spark, str(tmp_path)).count() == 9
