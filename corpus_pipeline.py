"""The corpus pipeline: from raw documents to the shards of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of ``documents``.

Texts that are null or blank, or have few words, go in the first stage; of repeated rows and copies one stays.
Rows with a null id, source or other column are treated like any others, and empty tables give an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import decontamination, mixing, quality_rules, sharding, simhash
from reelwise.session import run_dir
from reelwise.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]
SHARDS = 8


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition limits and read like the trusted ones."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    judged = quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted))
    return judged.where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: four-word shingles, four differing bits."""
    return simhash.keep_one_per_group(docs, shingle=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, asked with the same or with other values."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their weights; a document that the mix takes twice stands there twice."""
    return mixing.mixed_rows(docs, SOURCE_WEIGHTS, budget=1.5, max_repeats=2)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with each row's shard and its position there."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", weighted_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is kept in a fresh shared folder."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
