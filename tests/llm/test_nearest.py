from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from stratus.llm import jobs, nearest


def by_hand(rows, k):
    """Score every pair of vectors with whole numbers of any size."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def answers(frame):
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in frame.collect())


def test_same_as_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 16)
    monkeypatch.setattr(nearest, "BLOCK", 3)
    monkeypatch.setattr(nearest, "FAN", 2)
    rng = np.random.default_rng(4)
    data = rng.normal(size=(40, 8))
    # Copies give ties within a shard and between shards.
    rows = [(i, [float(x) for x in data[rng.integers(40)]]) for i in range(300)]
    rows += [(350, None), (400, []), (450, [float("nan")] * 8), (500, [None] * 8), (550, [float("inf")] + [0.0] * 7),
             (600, [0.0] * 8), (650, [1.0, 2.0]), (700, [3.0, -1.0]), (750, [1.0]), (-50, [x * 2000 for x in rows[0][1]])]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, id int")
    asked = F.col("vec_id") % 50 == 0
    assert answers(nearest.nearest(table, asked)) == by_hand(rows, 5)
    assert answers(nearest.nearest(table, asked, k=400)) == by_hand(rows, 400)
    repeated = table.union(spark.createDataFrame([(0, [9.0] * 8, 1)], table.schema)).union(table.where("vec_id < 100"))
    assert answers(nearest.nearest(repeated.where("vec_id != 0 or id = 7"), asked)) == by_hand(rows, 5)
    assert nearest.nearest(table.limit(0), asked).count() == 0
    assert nearest.nearest(table, F.lit(None).cast("boolean")).count() == 0


def test_long_vectors_keep_exact_scores(spark):
    rows = [(0, [6e6, 3.0]), (1, [6e6, 1.0]), (2, [6e6, 2.0]), (3, [6e6, 2.0]), (4, [1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert answers(nearest.nearest(table, F.col("vec_id") == 0)) == by_hand(rows[:4], 5)


def test_job_answers_every_fiftieth_row(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=4))]) for i in range(120)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert answers(jobs.nearest_vectors(spark, str(tmp_path))) == by_hand(rows, 5)
