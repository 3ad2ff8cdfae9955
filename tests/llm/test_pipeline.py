from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert before > docs.count() > before // 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("n_tokens > 0").count() > before // 2
    row = corpus_pipeline.to_tokens(spark, docs.limit(1).withColumn("text", F.lit("A river")), folder).first()
    assert row.n_tokens == len(row.tokens) and row.decoded == "a</w> river</w>"


def test_repeated_rows_of_a_document_leave_one(spark):
    story = "the river is long and the town lies on it as it did in the old days"
    rows = [(1, story), (1, story), (2, "short"), (2, "another text that is longer"), (2, None), (3, story), (None, "x"), (None, "y")]
    docs = spark.createDataFrame([(i, t, "en", "own", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "x"), (0, "y"), (1, story), (2, "another text that is longer")]
