"""Link near-equal embedding vectors of the same label with int8 tile products.

Vectors are scaled to length one and rounded to eight bits.  For each vector
the length of its rounding error is known, which bounds how far an int8
product can be from the true cosine.  Only pairs whose bound reaches the
threshold are computed again, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.jaccard import spanning
from stratus.llm.tables import components, kept

TILE = 1024  # vectors in a tile; two tiles meet in one task


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit codes of unit vectors, the size of one step for each, and the length of each rounding error."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Pairs of rows with a cosine of ``least`` or more.  Rows are unit vectors in double precision."""
    a, a_step, a_error = quantised(left)
    b, b_step, b_error = quantised(right)
    # Sums of products of bytes are whole numbers, exact in single precision up to 2**24.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (a.astype(exact) @ b.astype(exact).T) * a_step[:, None] * b_step
    # x.y = a.b + a.(y-b) + (x-a).y, and |y| = 1, |a| <= 1 + |x-a|.
    error = (1 + a_error)[:, None] * b_error + a_error[:, None] + 1e-9
    i, j = np.nonzero(product + error >= least)
    found = []
    for at in range(0, len(i), 1 << 16):
        x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        sure = np.einsum("ij,ij->i", left[x], right[y]) >= least
        found.append(np.stack([x[sure], y[sure]], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def near_copies(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns one row for each vector: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest key that links reach, its own
    included) and ``kept`` (whether that is its own).  A vector that is null,
    empty, zero or has a null or non-finite component links with nothing, nor
    does one without a label; vectors of different lengths don't link.

    Each label's vectors are dealt to tiles by hash.  A task gets two tiles and
    returns counts for each vector and only links that join its connected
    vectors, so that a large group of copies gives few rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    fit = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0)
                     & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
                     & F.exists("vector", lambda x: x != 0))
    fit = fit.withColumn("length", F.size("vector"))
    tiles = fit.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = fit.join(tiles, ["label", "length"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))

    def compare(found: pa.Table) -> pa.Table:
        own = found.combine_chunks()
        tile, other, ids = (own[c].to_numpy() for c in ("tile", "other", "id"))
        data = own["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        data = data / np.abs(data).max(axis=1, keepdims=True)  # very small and large ones keep their direction
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        low, high = np.minimum(tile, other).min(), np.maximum(tile, other).max()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        pairs = close_pairs(data[left], data[right], least) if len(left) and len(right) else np.empty((0, 2), np.int64)
        if low == high:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        ends = np.append(left[pairs[:, 0]], right[pairs[:, 1]])
        counts = np.bincount(ends, minlength=len(ids))
        some = np.flatnonzero(counts)
        joins = dict(spanning([ids[left], ids[right]], pairs))
        return pa.table({"id": ids[some], "n": counts[some],
                         "to": pa.array([joins.get(int(i)) for i in ids[some]], pa.int64())})

    keys = ["label", "length", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    found = kept(dealt.groupBy(*keys).applyInArrow(compare, "id long, n long, to long"), "vector links")
    groups = components(found.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = groups.withColumnRenamed("node", "id")
    out = rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id"),
                      F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(False)).alias("kept"))
