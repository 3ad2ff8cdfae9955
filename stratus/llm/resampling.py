"""Pick the documents that are most like a target by importance resampling.

Two generative models over hashed n-grams, one of the target and one of the raw
corpus, give each document a log ratio.  Sampling without replacement in
proportion to these weights is a top-k over the log ratio plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.tables import kept, labelled_sample, summed, text_column
from stratus.llm.words import WHITE, Words, mix, slices, split

BUCKET_BITS = 16
MOST_LABELLED = 20_000  # labelled documents that the target model learns from
CAUTION = 5.0  # expected count at which a bucket's evidence weighs half
# Letters stand for their case, digits for each other; a word's shape keeps its punctuation.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("a"):ord("z") + 1] = _SHAPES[0x80:] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, word shapes and pairs of neighbouring shapes, and the number of words in each text.

    Three buckets follow each other for every word; the last word of a text has
    the text's first shape as its neighbour.
    """
    words = split(texts, WHITE, False)
    shapes = Words(_SHAPES[words.data], words.starts, words.ends, words.bounds).hashes()
    after = np.append(shapes[1:], np.uint64(0))
    last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    after[last] = shapes[words.bounds[:-1][np.diff(words.bounds) > 0]]
    grams = np.stack([words.hashes(), mix(shapes), mix(shapes * np.uint64(0x9E3779B97F4A7C15) + after)], axis=1)
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.diff(words.bounds)


def log_ratios(documents: DataFrame, target: np.ndarray, key: str, text: str) -> np.ndarray:
    """For each bucket, the log of its probability in the target over that in the corpus.

    The corpus model counts every document; ``target`` has the sorted keys of
    the target's documents.
    """
    size = 1 << BUCKET_BITS
    shared = documents.sparkSession.sparkContext.broadcast(target)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, size))
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, sizes = features(part.column("text"))
                wanted = np.repeat(np.isin(part.column("id").to_numpy(), shared.value), sizes)
                total[0] += np.bincount(buckets.ravel(), minlength=size)
                total[1] += np.bincount(buckets[wanted].ravel(), minlength=size)
        return total.ravel()

    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("id"), F.col(text).alias("text"))
    counts = summed(rows, count)
    raw, good = counts.reshape(2, size) if counts is not None else np.zeros((2, size))
    expected = raw * good.sum() / max(raw.sum(), 1)
    return np.log((good + CAUTION) / (expected + CAUTION))


def largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """A bound that ``k`` values reach, found by counting in ever finer bins; ties may let in a few more."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = dict(values.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                break
            above += counts[at]
        low, high = low + at * width, low + (at + 1) * width
        if above + counts[at] == k:
            break
    return float("inf") if low is None or k <= 0 else low


def gumbel(*keys: Column) -> Column:
    """Gumbel noise that is the same for the same row in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit("noise")), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resampled(documents: DataFrame, labels: DataFrame, name: str = "drawn", key: str = "doc_id", text: str = "text",
              good: str = "quality", k: int | None = None, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Add a struct column: ``log_ratio``, ``noisy`` (with Gumbel noise) and ``kept`` (one of the ``k`` largest).

    The target is the text of documents labelled 1 in ``good``, at most
    ``most_labelled`` of them; the corpus model counts all documents.  Without
    a given ``k`` the sample is as large as the number of documents that the
    weights expect to be from the target.  Documents without words have no
    ratio and are never kept.  Without labels all ratios are 0 and all
    documents with words are kept.
    """
    spark = documents.sparkSession
    sample = labelled_sample(labels, most_labelled, key).select(F.col(key).cast("long").alias("id"), F.col(good).alias("good")).collect()
    wanted = np.array(sorted(r["id"] for r in sample if r["good"] == 1), np.int64)
    share = len(wanted) / max(sum(r["good"] is not None for r in sample), 1)
    shared = spark.sparkContext.broadcast(log_ratios(documents, wanted, key, text))

    def weigh(texts: pa.Array) -> pa.Array:
        buckets, sizes = features(texts)
        sums = np.append(0, np.cumsum(shared.value[buckets].sum(axis=1)))
        edges = np.append(0, np.cumsum(sizes))
        return pa.array(sums[edges[1:]] - sums[edges[:-1]], pa.float64(), mask=sizes == 0)

    ratio = text_column(weigh, "double", F.col(text))
    own = documents.withColumn(name, ratio)
    noisy = F.col(name) + gumbel(F.col(key))
    weights = kept(own.select(F.col(name).alias("log_ratio"), noisy.alias("noisy")).where("noisy is not null"), "weights")
    if k is None:
        # A raw document is from the target with the target's share times its weight.
        chance = F.least(F.lit(0.0), F.col("log_ratio") + F.log(F.lit(share))) if share else F.lit(0.0)
        k = round(weights.agg(F.coalesce(F.sum(F.exp(chance)), F.lit(0.0))).first()[0])
    least = largest(weights, "noisy", k)
    return own.withColumn(name, F.struct(F.col(name).alias("log_ratio"), noisy.alias("noisy"),
                                         F.coalesce(noisy >= least, F.lit(False)).alias("kept")))
