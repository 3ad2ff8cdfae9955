"""Exact search for the vectors with the largest inner products.

Queries lie in blocks and all vectors in shards.  A task multiplies one block
with one shard, strip by strip, and selects each query's best vectors of the
shard; the short lists then meet in groups of shards, level by level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BLOCK = 8192  # queries in a block
SHARD = 8192  # vectors in a shard
FAN = 64  # lists that meet in one group
_CELLS = 1 << 22  # scores that a task holds at a time
_LONGEST = 2.0**31


def unique_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their ids; of rows with the same id the smallest."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*rows.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], rows[order]


def best_in_shard(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a shard for each query, without the query's own.

    ``ids`` ascend; of equal scores the smaller id is better.  Returns query
    ids, vector ids and scores of all pairs selected.
    """
    n = len(ids)
    k = min(k, n)
    bound = float(np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(shard.astype(float), axis=1).max())
    # Whole numbers are exact in floating point up to a limit, and so is their product there.
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    right = shard.astype(kind).T
    own = np.searchsorted(ids, asked)
    own = np.where(ids[np.minimum(own, n - 1)] == asked, own, n)
    found = []
    for at in range(0, len(queries), max(1, _CELLS // n)):
        part = slice(at, at + max(1, _CELLS // n))
        scores = (queries[part].astype(kind) @ right).astype(np.int64)
        if bound * n < 1 << 62:  # score and position fit into one number
            places = np.argpartition(scores * n - np.arange(n), n - k, axis=1)[:, n - k:] if k < n else None
        else:
            places = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        if places is None:
            places = np.broadcast_to(np.arange(n), scores.shape)
        keep = places != own[part, None]
        row = np.broadcast_to(np.arange(len(scores))[:, None], places.shape)[keep]
        found.append((asked[part][row], ids[places[keep]], scores[row, places[keep]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Find for each query the ``k`` other vectors with the largest inner products.

    Components count as the whole numbers ``floor(scale * x)``, so that scores
    are exact.  ``is_query`` is a condition on the rows of ``vectors``; every
    vector is a candidate.  Returns ``query_id``, ``rank`` (from 1), ``key`` and
    ``score``; of equal scores the smaller key comes first, and a query with
    fewer than ``k`` candidates gets them all.

    A vector takes no part if it or its key is null, if it is empty, has a null
    or non-finite component, or is longer than 2**31 after scaling, where
    scores would leave 64 bits.  Vectors of different sizes don't meet.  Rows
    that repeat a key count once, with the smallest vector.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = rows.where(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)) * scale < _LONGEST - 2**16)
    rows = rows.select("id", "asked", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("numbers"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    blocks, shards = max(1, -(-size["asked"] // BLOCK)), max(1, -(-size["all"] // SHARD))

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)).cast("int").alias(name)

    def everywhere(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    left = rows.where("asked").select("id", "numbers", "asked", dealt("block", blocks), everywhere("shard", shards))
    right = rows.select("id", "numbers", F.lit(False).alias("asked"), everywhere("block", blocks), dealt("shard", shards))

    def compare(found: pa.Table) -> pa.Table:
        own = found.combine_chunks()
        ids, asked = own["id"].to_numpy(), own["asked"].to_numpy()
        numbers = own["numbers"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        out = (np.empty(0, np.int64),) * 3
        if asked.any() and not asked.all():
            # One more than asked for, as a query can be among its own best.
            out = best_in_shard(*unique_rows(ids[asked], numbers[asked]), *unique_rows(ids[~asked], numbers[~asked]), k + 1)
        shard = np.full(len(out[0]), own["shard"][0].as_py(), np.int32)
        return pa.table([shard, *out], ["shard", "query_id", "id", "score"])

    tiles = left.unionByName(right).groupBy(F.size("numbers"), "block", "shard")
    lists = tiles.applyInArrow(compare, "shard int, query_id long, id long, score long").select(
        "query_id", "shard", F.array(F.struct((-F.col("score")).alias("below"), "id")).alias("best"))
    while True:
        lists = lists.groupBy("query_id", F.expr(f"shard div {FAN}").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        shards = -(-shards // FAN)
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(key), (-F.col("found.below")).alias("score"))
