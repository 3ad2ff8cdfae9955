from __future__ import annotations

import numpy as np

from stratus.llm import vectors
from stratus.llm.vectors import close_pairs, near_copies


def by_hand(rows, least):
    """Compare every pair of vectors of a label."""
    unit = {}
    for i, v, label in rows:
        own = np.array([np.nan if x is None else x for x in v or [0]], float)
        unit[i] = (own / np.linalg.norm(own), label) if np.isfinite(own).all() and own.any() and label is not None else None
    links = {i: set() for i in unit}
    group = {i: i for i in unit}
    for a, x in unit.items():
        for b, y in unit.items():
            if a != b and x and y and x[1] == y[1] and len(x[0]) == len(y[0]) and x[0] @ y[0] >= least:
                links[a].add(b)
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(links[i]), group[i], group[i] == i) for i in unit}


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 32)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    data = [base[rng.integers(30)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 0.4]) for _ in range(250)]
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(data)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1), (504, [None] * 16, 1),
             (505, rows[0][1], None), (506, rows[0][1], rows[0][2]), (507, [x * 1e-100 for x in rows[0][1]], rows[0][2]),
             (508, rows[0][1][:8], rows[0][2]), (509, [float("inf")] + [0.0] * 15, 1)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_copies(table).collect()}
    assert got == by_hand(rows, 0.93)
    assert near_copies(table.limit(0)).count() == 0


def test_bounds_lose_no_pair():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 64)) + 2.5
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    cosines = data @ data.T
    least = float(np.median(cosines))
    assert len(close_pairs(data, data, least)) == (cosines >= least).sum()
