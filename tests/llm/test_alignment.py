from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import alignment, bpe, jobs


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(documents, files):
    """Align one document after the other and list each link."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    code = {name: i for i, name in enumerate(bpe.byte_names())}
    rows, holders = [], Counter()
    for i, text in documents:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        spelt = [[bytes(code[c] for c in a.id_to_token(t)) for t in x],
                 [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("\u2581", " ").encode()
                  for p in map(b.id_to_piece, y)]]
        if not text or {b"".join(s) for s in spelt} != {f" {text}".encode()}:
            rows.append((i, 0, 0, [], []))
            continue
        groups, x_end, y_end, xs, ys = [], 0, 0, [], []
        x_left, y_left = list(zip(x, spelt[0])), list(zip(y, spelt[1]))
        while x_left or y_left:
            side, left, own = (0, x_left, xs) if x_end <= y_end and x_left else (1, y_left, ys)
            token, text_of = left.pop(0)
            own.append(token)
            x_end, y_end = (x_end + len(text_of), y_end) if side == 0 else (x_end, y_end + len(text_of))
            if x_end == y_end:
                groups.append((xs, ys))
                xs, ys = [], []
        links = [(p, q) for xs, ys in groups for p in xs for q in ys]
        holders.update(set(links))
        rows.append((i, len(x), len(y), groups, links))
    most = {}
    for (p, _), n in holders.items():
        most[p] = max(most.get(p, 0), n)
    written = lambda groups: ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
    return sorted((i, n_a, n_b, len(groups), len(links), sum(holders[x] == most[x[0]] for x in links),
                   sum(holders[x] for x in links), written(groups)) for i, n_a, n_b, groups, links in rows)


# Invented texts, odd ones among them.
TEXTS = ["Hello world, hello worlds!", "internationalisation of  the\n\nworld", None, "", " ", "   lead", "a\x00b", "tab\tx ",
         "\u2581under", "<s> and </s> or <|endoftext|>", "\ufb01 \u00bd e\u0301 \u65e5\u672c\u8a9e \U0001f469\u200d\U0001f467", "aaaaaaaaaaaaaaaaaaaaaaa",
         "the the the the cat", "12345678901234567890", "x" * 500, "don't we'll", "Stra\u00dfe \u00c9T\u00c9", "word " * 3000]


def test_same_as_listing_every_link(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "_POSTINGS", 300)
    documents = [(i * 7, f"{t} {i % 5}" if t and i > 30 else t) for i, t in enumerate(TEXTS * 9)] + [(7, "hello world")]
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, number int, groups string").repartition(3)
    got = alignment.with_counts(alignment.aligned(table, *files))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == by_hand(documents, files)


def test_tables_without_tokens(spark, files):
    table = spark.createDataFrame([("k", None), ("l", "")], "doc_id string, text string")
    got = alignment.with_counts(alignment.aligned(table, *files)).collect()
    assert sorted(tuple(r) for r in got) == [("k", 0, 0, 0, 0, "", 0, 0), ("l", 0, 0, 0, 0, "", 0, 0)]
    assert alignment.with_counts(alignment.aligned(table.limit(0), *files)).count() == 0


def test_job_aligns_the_documents_of_a_folder(spark, files, tmp_path):
    documents = list(enumerate(TEXTS[:13]))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(*r[:7], hashlib.sha256(r[7].encode()).hexdigest() if r[7] else "") for r in by_hand(documents, files)]
    assert sorted(tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()) == want
