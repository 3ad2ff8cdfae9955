from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from stratus.llm import jobs, lexical

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def by_hand(documents, items, k=20):
    """Score every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in documents]
    sizes = [sum(b.values()) for _, b in bags]
    n_all, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    out = []
    for item, text in items:
        scored = []
        weights = {}
        for t in set(terms(text)):
            df = sum(t in b for _, b in bags)
            weights[t] = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
        for (i, bag), n in zip(bags, sizes, strict=True):
            if i is None or not n:
                continue
            m = 100 - 25 + 25 * n * n_all // n_terms
            score = sum(weights[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def answers(frame):
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in frame.collect()), key=str)


def made_up(n=400):
    """Invented texts of a small vocabulary, with copies, reordered copies and odd ones."""
    rng = np.random.default_rng(6)
    words = [*(f"w{i}" for i in range(40)), "Straße", "ÉTÉ", "İx", "x_y", "don't", "日本"]
    odds = rng.random(len(words)) ** 3
    draw = lambda size: [str(w) for w in rng.choice(words, size, p=odds / odds.sum())]
    texts = [" ".join(draw(rng.integers(1, 30))) for _ in range(n // 2)]
    texts += [" ".join(sorted(texts[rng.integers(n // 2)].split())) for _ in range(n // 2)]
    documents = list(enumerate(texts)) + [(n + i, "W1 w2, w3!") for i in range(60)]
    documents += [(900, None), (901, ""), (902, "?!"), (903, "w1 " * 5000), (904, "unheard-of"), (None, "w1 w2"), (5, texts[5])]
    items = [(i, " ".join(draw(12))) for i in range(15)] + [(50, None), (51, ""), (52, "w3 W3 w3 w2"), (53, "nothing")]
    return documents, items


@pytest.mark.parametrize("part, cells", [(1 << 20, 1 << 21), (100, 50)])
def test_same_as_scoring_every_document(spark, monkeypatch, part, cells):
    monkeypatch.setattr(lexical, "PART", part * 4)
    monkeypatch.setattr(lexical, "_CELLS", cells)
    documents, items = made_up()
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, id int, bag string").repartition(5)
    wanted = spark.createDataFrame([(*i, 2) for i in items], "item_id int, text string, score int")
    assert answers(lexical.ranked(table, wanted)) == by_hand(documents, items)


def test_empty_tables_and_text_keys(spark):
    documents = [(1, "a b c"), (2, "b"), (3, "d d")]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame([("p", "b d"), ("q", "a"), ("q", "b")], "item_id string, text string")
    assert answers(lexical.ranked(table, items, k=1)) == by_hand(documents, [("p", "b d"), ("q", "b")], k=1)
    assert lexical.ranked(table.limit(0), items).count() == 0
    assert lexical.ranked(table, items.limit(0)).count() == 0


def test_job_ranks_the_documents_of_a_folder(spark, tmp_path):
    documents, items = made_up(60)
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert answers(jobs.ranked_documents(spark, str(tmp_path))) == by_hand(documents, items)
