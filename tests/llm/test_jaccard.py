from __future__ import annotations

import random

import numpy as np
import pytest

from stratus.llm import jaccard
from stratus.llm.jaccard import Fragments, similar_groups


def by_hand(rows, n, percent):
    """Compare every pair of documents."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard, "BLOCK", 16)
    rng = random.Random(n)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 4, 5, 8, 20, 60, 200, 700]))] for _ in range(40)]
    for _ in range(160):  # copies with some words changed, and copies of those
        own = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 1 + len(own) // 40])):
            own[rng.randrange(len(own))] = f"v{rng.randrange(10**6)}"
        texts.append(own)
    rows = [(i, " ".join(t).upper() if i % 9 == 0 else " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " "), (903, "one"), (904, "One"), (905, "one two"), (906, "x " * 30_000), (907, "x " * 9)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, n, percent).collect()}
    assert got == by_hand(rows, n, percent)
    assert similar_groups(docs.limit(0), n, percent).count() == 0


def test_sets_that_differ_as_much_as_allowed_share_enough_segments():
    rng = np.random.default_rng(1)
    for percent in (80, 85):
        cut = Fragments(percent)
        for size in [*range(2, 40), 100, 333, 1000]:
            for _ in range(20):
                grams = np.unique(rng.integers(0, 2**64, size * 2, np.uint64))[:size * 2]
                rng.shuffle(grams)
                common = size
                extra = common * (100 - percent) // percent  # on either side, all together
                left = int(rng.integers(0, extra + 1))
                a, b = grams[:common + left], np.append(grams[:common], grams[common + left:common + extra])
                # In some class they share as many as either has in common with any similar set.
                assert any(len(np.intersect1d(x, y)) >= max(n, m, 1) for x, n in cut.segments(np.sort(a)) for y, m in cut.segments(np.sort(b)))
