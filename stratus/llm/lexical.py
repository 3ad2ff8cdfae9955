"""Ranked lexical search that scores equal bags of terms once.

Of each document only the terms that some search item has matter.  Documents
with the same counts of these and the same length measure form a class, whose
members have the same score for every item.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from stratus.llm.tables import kept
from stratus.llm.words import NOT_ALPHANUMERIC, Words, ranges, slices, split

PART = 1 << 20  # bytes of item texts that one pass over the documents searches for
_CELLS = 1 << 21  # scores and products that a task holds at a time


def terms_of(texts: pa.Array) -> tuple[Words, pa.Array]:
    """The terms of each text, and their bytes."""
    words = split(texts, NOT_ALPHANUMERIC, lower=True)
    ends = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int64)
    body = words.data[~NOT_ALPHANUMERIC[words.data]]
    return words, pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(body)])


@dataclass
class Items:
    """Search items and where their terms occur: ``item[first[t]:first[t + 1]]`` have term t, ``times`` each."""

    ids: pa.Array
    terms: pa.Array
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Items:
        words, values = terms_of(texts)
        coded = values.dictionary_encode()
        places = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * max(len(ids), 1) + words.text_of()
        places, times = np.unique(places, return_counts=True)
        term, item = np.divmod(places, max(len(ids), 1))
        return cls(ids, coded.dictionary, np.searchsorted(term, np.arange(len(coded.dictionary) + 1)), item, times)


def bags(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and the items' terms among them with their counts."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, values = terms_of(part["text"])
            term = pc.index_in(values, value_set=items.terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            known = np.flatnonzero(term >= 0)
            places, times = np.unique(words.text_of()[known] * max(len(items.terms), 1) + term[known], return_counts=True)
            text, term = np.divmod(places, max(len(items.terms), 1))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32) * 8
            body = np.stack([term, times], axis=1).astype(np.int32)
            bag = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(body.tobytes())])
            yield pa.record_batch([part["id"], pa.array(np.diff(words.bounds), pa.int64()), bag], ["id", "n", "bag"])


def opened(bag: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of everything in a column of bags."""
    sizes = pc.binary_length(bag).to_numpy(zero_copy_only=False) // 8
    both = np.frombuffer(b"".join(bag.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bag)), sizes), both[:, 0], both[:, 1]


def scores(items: Items, weights: np.ndarray, bag: pa.Array, m: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Score classes for every item, some at a time: the first one's position, and an array by item and class."""
    row, term, times = opened(bag)
    value = 1_000_000_000 * times // (1000 * times + 12 * m[row])
    many = np.diff(items.first)[term]
    work = np.append(0, np.cumsum(np.bincount(row, many, len(bag)) + len(items.ids)))
    begins = np.searchsorted(row, np.arange(len(bag) + 1))
    at = 0
    while at < len(bag):
        end = max(at + 1, int(np.searchsorted(work, work[at] + _CELLS, "right")) - 1)
        own = slice(begins[at], begins[end])
        sizes = many[own]
        place = ranges(items.first[term[own]], sizes)
        out = np.zeros(len(items.ids) * (end - at), np.int64)
        np.add.at(out, items.item[place] * (end - at) + np.repeat(row[own] - at, sizes),
                  np.repeat(value[own] * weights[term[own]], sizes) * items.times[place])
        yield at, out.reshape(len(items.ids), end - at)
        at = end


def best(items: Items, weights: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task's classes for each item."""
    top = np.empty((3, 0), np.int64)  # item, score below zero, document
    least = np.ones(len(items.ids), np.int64)  # what a document must reach
    for batch in batches:
        members = batch["members"]
        ends, ids = members.offsets.to_numpy().astype(np.int64), members.values.to_numpy()
        for at, found in scores(items, weights, batch["bag"], batch["m"].to_numpy()):
            if found.shape[1] > k:
                least = np.maximum(least, np.partition(found, found.shape[1] - k, axis=1)[:, -k])
            item, group = np.nonzero(found >= least[:, None])
            sizes = np.diff(ends)[at + group]
            place = ranges(ends[at + group], sizes)
            new = np.stack([np.repeat(item, sizes), np.repeat(-found[item, group], sizes), ids[place]])
            top = np.concatenate([top, new], axis=1)
            top = top[:, np.lexsort(top[::-1])]
            begins = np.searchsorted(top[0], np.arange(len(items.ids)))
            rank = np.arange(top.shape[1]) - begins[top[0]]
            last = rank == k - 1
            least[top[0, last]] = np.maximum(least[top[0, last]], -top[1, last])
            top = top[:, rank < k]
    yield pa.record_batch([items.ids.take(pa.array(top[0])), pa.array(-top[1]), pa.array(top[2])], ["item", "score", "id"])


def ranked(documents: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rank the documents for each item; returns ``item_key``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII;
    only A-Z are lower-cased.  A rare term counts more, a frequent one within a
    document grows towards a limit, and long documents need more of it.  Scores
    are whole numbers, equal ones come by ascending key.  Each item has at most
    ``k`` documents, all with a score above 0.

    Null and empty texts have no terms, so such documents are never found and
    such items find nothing.  Documents without a key count in the statistics,
    but aren't returned; rows that repeat a key count as documents of their
    own.  Of items with the same key, the one with the greatest text counts.

    Items are searched for in parts of about a megabyte of text, one pass over
    the documents each.
    """
    wanted = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).groupBy("id").agg(F.max("text").alias("text"))
    parts = max(1, -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART))
    kind = T.StructType([T.StructField("item", items.schema[item_key].dataType), T.StructField("score", T.LongType()),
                         T.StructField("id", T.LongType())])
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = []
    for part in range(parts):
        some = wanted.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        found.append(search(rows, Items.of(some["id"].combine_chunks(), some["text"].combine_chunks()), k, kind))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    found = functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")


def search(rows: DataFrame, items: Items, k: int, kind: T.StructType) -> DataFrame:
    """The best documents for each item by task; the best of all are among them."""
    rows = kept(rows.mapInArrow(functools.partial(bags, items), "id long, n long, bag binary"), "bags of terms")
    n_all, n_terms = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.terms), np.int64)
        for batch in batches:
            total += np.bincount(opened(batch["bag"])[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some]], ["term", "holders"])

    counts = rows.select("bag").mapInArrow(holders, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = np.zeros(len(items.terms), np.int64)
    for term, count in counts.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_all + 2) / (2 * count + 1)))

    rows = rows.where("id is not null and length(bag) > 0").withColumn(
        "m", F.expr(f"75 + (25 * n * {n_all}L) div {max(n_terms, 1)}L")).withColumn("hash", F.xxhash64("bag", "m"))
    # Equal hashes are told apart by what was hashed.  Of equal documents only the first k can be among the best.
    same = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    classes = rows.withColumn("place", place).where(F.col("place") <= k).groupBy(*same).agg(F.collect_list("id").alias("members"))
    return classes.select("bag", "m", "members").mapInArrow(functools.partial(best, items, weights, k), kind)
