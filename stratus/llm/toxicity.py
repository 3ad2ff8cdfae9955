"""Find toxic documents with a chain of linear classifiers.

The categories come one after another.  Each model sees the text and what the
models before it said.  In training, that is what models said that had not seen
the document (out-of-fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.tables import kept, labelled_sample, text_column
from stratus.llm.words import NOT_ALPHANUMERIC, Words, split

BUCKET_BITS = 20
MOST_LABELLED = 20_000  # labelled documents that the chain learns from
TERMS = 1024  # terms kept for each category
STEPS = 300
PREFIXES = (6, 7)  # bytes; inflected forms share them
FOLDS = 4
# Categories in the order of the chain, each from a labels column.
CATEGORIES = {"low_quality": "1 - quality", "toxic": "toxic"}


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word beginnings, with repeats, and the text of each."""
    words = split(texts, NOT_ALPHANUMERIC, True)
    hashes = [words.hashes()]
    for size in PREFIXES:
        hashes.append(Words(words.data, words.starts, np.minimum(words.ends, words.starts + size), words.bounds).hashes()
                      + np.uint64(size << 56))
    return (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.tile(words.text_of(), len(hashes))


@dataclass
class Chain:
    """Numbers of the terms in use, and for each category its weights: terms, earlier categories, and a constant."""

    terms: np.ndarray  # by bucket; -1 for those not in use
    weights: list[np.ndarray]

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The probability of each category for each text."""
        buckets, text = terms(texts)
        number = self.terms[buckets]
        pairs = np.unique(text[number >= 0] * (1 << 32) + number[number >= 0])
        rows, columns = pairs >> 32, pairs & 0xFFFFFFFF
        logits = np.zeros((len(texts), 0))
        for own in self.weights:
            at = np.bincount(rows, own[columns], len(texts)) + logits @ own[len(own) - 1 - logits.shape[1]:-1] + own[-1]
            logits = np.column_stack([logits, np.clip(at, -8, 8)])
        return 1 / (1 + np.exp(-logits))


def fit(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, truth: np.ndarray, used: np.ndarray, size: int) -> np.ndarray:
    """Logistic regression on the documents in ``used``, by gradient steps scaled for each weight."""
    here = used[rows]
    rows, columns = rows[here], columns[here]
    weights, past = np.zeros(size + earlier.shape[1] + 1), np.full(size + earlier.shape[1] + 1, 1e-8)
    weights[-1] = np.log((truth[used].sum() + 1) / ((1 - truth[used]).sum() + 1))
    for _ in range(STEPS):
        at = np.bincount(rows, weights[columns], len(truth)) + earlier @ weights[size:-1] + weights[-1]
        miss = np.where(used, truth - 1 / (1 + np.exp(-np.clip(at, -30, 30))), 0)
        slope = np.concatenate([np.bincount(columns, miss[rows], size), earlier.T @ miss, [miss.sum()]])
        slope[:-1] -= 0.3 * weights[:-1]
        past += slope * slope
        weights += 0.5 * slope / np.sqrt(past)
    return weights


def train(rows: np.ndarray, columns: np.ndarray, truths: np.ndarray, own_terms: list[np.ndarray]) -> list[np.ndarray]:
    """Weights for each category in turn; ``truths`` has a column for each, ``own_terms`` tells which terms it uses."""
    n, size = len(truths), len(own_terms[0])
    everything = rows, columns
    fold = np.arange(n) % FOLDS
    earlier, out = np.zeros((n, 0)), []
    for truth, used in zip(truths.T, own_terms, strict=True):
        rows, columns = (x[used[everything[1]]] for x in everything)
        out.append(fit(rows, columns, earlier, truth, np.ones(n, bool), size))
        said = np.zeros(n)
        for k in range(FOLDS):
            own = fit(rows, columns, earlier, truth, fold != k, size)
            at = np.bincount(rows, own[columns], n) + earlier @ own[size:-1] + own[-1]
            said[fold == k] = at[fold == k]
        earlier = np.column_stack([earlier, np.clip(said, -8, 8)])
    return out


def learn(documents: DataFrame, labels: DataFrame, categories: dict[str, str], key: str, text: str, most_labelled: int) -> Chain:
    """Train a chain on a bounded sample of labelled documents."""
    truth = [F.coalesce(F.expr(value).cast("int"), F.lit(0)).alias(f"is {name}") for name, value in categories.items()]
    sample = labelled_sample(labels, most_labelled, key).select(F.col(key).alias("id"), *truth)
    found = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def extract(texts: pa.Array) -> pa.Array:
        buckets, text = terms(texts)
        pairs = np.unique(text << BUCKET_BITS | buckets)
        at = np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array((pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32)))

    names = [f"is {name}" for name in categories]
    rows = kept(found.select(*names, text_column(extract, "array<int>", F.col("text")).alias("terms")), "labelled terms")
    size, *sums = rows.agg(F.count("*"), *(F.coalesce(F.sum(n), F.lit(0)) for n in names)).first()
    counts = rows.select(*names, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), *(F.sum(n).alias(n) for n in names))
    chosen: list[set[int]] = []
    for name, total in zip(names, sums, strict=True):
        chosen.append(set())
        if 0 < total < size:
            # How far the term's share of the category is from the overall one, in standard errors.
            share = total / size
            apart = F.abs(F.col(name) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
            chosen[-1] = {r["term"] for r in counts.where("n >= 3").orderBy(F.desc(apart), "term").limit(TERMS).collect()}
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    in_use = sorted(set().union(*chosen))
    number[in_use] = np.arange(len(in_use))
    shared = documents.sparkSession.sparkContext.broadcast(number)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shared.value[row.values.to_numpy()] for row in batch["terms"]]
            yield batch.drop_columns(["terms"]).append_column("terms", pa.array([x[x >= 0] for x in own], pa.list_(pa.int32())))

    data = rows.mapInArrow(narrow, rows.schema).toArrow()
    lists = data["terms"].to_pylist()
    truths = np.column_stack([data[n].to_numpy() for n in names]).astype(float)
    return Chain(number, train(np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                               np.array([t for x in lists for t in x], np.int64), truths, [np.array([t in own for t in in_use], bool) for own in chosen]))


def with_categories(documents: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None, name: str = "categories",
                    key: str = "doc_id", text: str = "text", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Add a struct column with the probability of each category.

    ``categories`` maps each name, in the order of the chain, to an SQL
    expression over the labels that is 1 where it holds; null counts as 0.  The
    chain learns from at most ``most_labelled`` labelled documents.  A null or
    empty text gets what the labels say of texts without known terms.
    """
    categories = categories or CATEGORIES
    shared = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, categories, key, text, most_labelled))

    def judge(texts: pa.Array) -> pa.Array:
        chances = shared.value.chances(texts)
        return pa.StructArray.from_arrays([pa.array(x) for x in chances.T], list(categories))

    kind = "struct<" + ",".join(f"`{c}`:double" for c in categories) + ">"
    return documents.withColumn(name, text_column(judge, kind, F.col(text)))
