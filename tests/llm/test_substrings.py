from __future__ import annotations

import random

import pytest

from stratus.llm.substrings import without_repeats


def by_hand(rows, n):
    """For each document, the words left and how many went."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    out = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - n + 1) if first[tuple(own[k:k + n])] < i for j in range(k, k + n)}
        out[i] = (len(own), len(gone), [w.decode() for k, w in enumerate(own) if k not in gone])
    return out


@pytest.mark.parametrize("bits", [28, 8])  # with few cells, nearly all windows are taken for repeated
def test_same_as_comparing_all_windows(spark, bits):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "B", "é,", "x\xa0y", "zz.", "q"]) + str(rng.randrange(30))
    line = lambda k: " ".join(word() for _ in range(k))
    shared = [line(k) for k in (5, 12, 13, 14, 40)]
    rows = [(i, rng.choice(["", " ", "\n"]) + "\n".join(rng.choice([rng.choice(shared), line(rng.randrange(1, 30))]) for _ in range(rng.randrange(1, 6))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, rows[4][1]), (104, rows[4][1]), (99, "w " * 40), (105, "w " * 5000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in rows], "doc_id long, text string, cuts string, id long").repartition(5)
    want = by_hand(rows, 13)
    got = without_repeats(docs, bits=bits).collect()
    assert len(got) == len(rows) and all(r.cuts == "own" and r.id == r.doc_id for r in got)
    for r in got:
        n, gone, left = want[r.doc_id]
        assert (r.rest.n_words, r.rest.n_removed) == (n, gone)
        assert [w.decode() for w in (r.rest.text or "").encode().split()] == left
        assert gone or r.rest.text == r.text
    assert without_repeats(docs.limit(0), bits=bits).count() == 0
