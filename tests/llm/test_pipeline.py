"""The corpus pipeline on odd and on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars int", "labels": "doc_id long, quality int, toxic int",
           "benchmark": "item_id long, text string"}
PROSE = "the river ran past an old mill where two brothers ground wheat for every farm in that wide valley until winter came and the water froze over"
QUESTION = "a baker sold forty loaves of rye bread before noon and then gave half of what remained to the school across the road how many were left"
# Made-up rows: nulls, blanks, a repeated row, exact copies, a benchmark question and a long text.
DOCUMENTS = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, PROSE, "en", "a", 1), (3, PROSE, "en", "a", 1), (4, PROSE, "en", "b", 1),
             (5, f"{QUESTION} and so on it went", "en", "b", 1), (6, " ".join(f"word{i}" for i in range(30_000)), None, "c", 1), (None, PROSE.upper(), "en", "a", 1)]


@pytest.mark.parametrize("documents", [DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_on_odd_and_empty_tables(spark, tmp_path, documents):
    tables = {"documents": documents, "labels": [(3, 1, 0), (2, 0, None), (None, 1, 1)] if documents else [], "benchmark": [(1, QUESTION), (2, None)] if documents else []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert set(found.columns) >= {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"}
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    # Texts without words and the question go; of the copies, the smallest id may stay.
    assert kept <= {3, 6} and (not documents or kept)
    assert found.groupBy("shard").agg((F.max("slot") + 1 == F.count("slot")).alias("gapless")).where("NOT gapless").isEmpty()
