"""Jobs over the text tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.llm import (alignment, bpe, contamination, extraction, jaccard, language_model, lexical, nearest, resampling,
                         substrings, toxicity, urls, vectors)
from stratus.llm.tables import table


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for being like the good ones; the others are left out."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    drawn = resampling.resampled(documents, labels)
    return drawn.where("drawn.kept").select("doc_id", "drawn.log_ratio", "drawn.kept")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the classifier chain takes for toxic, with the probability of each category."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    found = toxicity.with_categories(documents, labels)
    return found.where("categories.toxic >= 0.5").select(
        "doc_id", "categories.low_quality", F.col("categories.toxic").alias("toxicity"), F.lit(True).alias("toxic"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that nearly point the same way, grouped."""
    return vectors.near_copies(table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    rest = substrings.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("rest.text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return rest.select("doc_id", "rest.n_words", "rest.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every page by its URL."""
    judged = urls.judged(table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model; a seventh of the documents is held out from its training."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    held_out = F.coalesce(part == 2, F.lit(True))
    scores = language_model.scored(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extraction.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark(documents, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", contamination.hit_words().alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their four-word sequences."""
    return jaccard.similar_groups(table(spark, data_dir, "documents"), n=4, percent=85)


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document and decode its ids; digests of both.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names, if no path is given.
    """
    tokens = bpe.round_trip(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_path or bpe.default_path())
    return tokens.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every embedding whose id is divisible by 50."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return lexical.ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document's tokens by two tokenizers, and count which ids go together.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    given folder, or the one that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.aligned(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.with_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
