"""Jobs over a folder of ``<table>.parquet`` inputs; each hands whole tables to one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelwise.llm import decontamination, hard_negatives, html_text, importance, licenses, mixing, quality_classifier, quality_rules, sharding, simhash, url_rules, vector_duplicates
from reelwise.sources.tables import read_table


def quality_rules_report(spark: SparkSession, base: str) -> DataFrame:
    """Repetition measures, likelihood-ratio score and verdict of every document; documents
    labelled as good quality are the trusted text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    trusted = read_table(spark, base, "labels").where("quality = 1")
    judged = quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document (four-word shingles) and the smallest id of its group of
    fingerprints that link at four or fewer differing bits."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each document that holds the template of a benchmark item, with the share of it."""
    found = decontamination.leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "share")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2, repeating, at 150%
    of the corpus and at most two copies of a document."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    taken = mixing.mix(docs, [3, 1, 2], budget=1.5, max_repeats=2)
    size = mixing.word_count(F.col("text"))
    return taken.select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "copies", "source")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of near-equal bytes, with each document's position in its shard."""
    docs = read_table(spark, base, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    thin = sharding.assign_shards(docs, 8)
    return thin.select("doc_id", sharding.row_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and labels of every document, with the places of the base phrases."""
    found = licenses.scan_licenses(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, base, "pages").select("page_id", "url", "html")).drop("html")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is of good quality.  A fifth of the ids, by checksum, is held out:
    their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base, "labels").where(~held_out)
    scored = quality_classifier.score_quality(read_table(spark, base, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: Hosts and paths that are allowed or blocked by hand.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by hand-made rules and by what they teach about others."""
    found = url_rules.filter_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "confidence")


def target_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    return importance.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of the embeddings whose label is the same and whose cosine is 0.93 or more."""
    return vector_duplicates.near_duplicates(read_table(spark, base, "embeddings"), threshold=0.93)


def mined_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding.  Every seventh row
    moves to the next label first, so that neighbours of other labels exist."""
    vectors = read_table(spark, base, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
