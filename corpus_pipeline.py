"""Turn raw documents into token ids for training.

Every stage takes ``(spark, docs, data_dir)`` and returns a frame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.llm import bpe, contamination, jaccard, resampling, substrings
from stratus.llm.tables import kept, rows_at_least, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that importance resampling towards the good ones doesn't draw."""
    drawn = resampling.resampled(docs, table(spark, data_dir, "labels"), name="stage result")
    return drawn.where("`stage result`.kept").select(*docs.columns)


def small(ids: DataFrame) -> DataFrame:
    """Have ids broadcast if they are few."""
    return ids if rows_at_least(ids, jaccard.MOST_BROADCAST) else F.broadcast(ids)


def one_row_each(docs: DataFrame) -> DataFrame:
    """Leave one row of each id: the one with the longest text, of equally long ones the greatest.

    Rows without an id all stay.
    """
    counts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = kept(counts.where("n > 1").select("doc_id"), "repeated ids")
    if repeated.isEmpty():
        return docs
    repeated = small(repeated)
    rows = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct(F.length("text").alias("length"), F.struct(*docs.columns).alias("row"))).alias("longest"))
    rows = kept(rows.select("longest.row.*"), "repeated rows")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(rows)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, leave the document with the smallest id.

    Rows with the same id count as one document, of which the row with the
    longest text stays.
    """
    docs = one_row_each(docs)
    groups = jaccard.similar_groups(docs)
    others = kept(groups.where("component_id != doc_id").select("doc_id"), "near copies")
    return docs.join(small(others), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of thirteen words or more that an earlier document has."""
    rest = substrings.without_repeats(docs, name="stage result").withColumn("text", F.col("`stage result`.text"))
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more comes from benchmark items."""
    found = contamination.find_benchmark(docs, table(spark, data_dir, "benchmark"), name="stage_result")
    return found.where(~contamination.is_contaminated("stage_result")).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    coded = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), bpe.default_path())
    return coded.drop("text").withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark", remove_benchmark_documents),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
