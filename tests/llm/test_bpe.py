from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import bpe, jobs

ODD = ["", None, " ", "İstanbul ΣΑΣ don't we'll 's'S", "<|endoftext|>hi<|startoftext|> x", "a\x1cb\x1d\x1e c\x85d e",
       "é́ ́x", "a" * 3000, "aaaa bbbb" * 50, "日本語テスト 👩‍👩‍👧‍👦 ½ ² ١٢٣ 123", "x\x00y \xa0 z", "THE*** |%%% é$$$",
       "​‍ ab\xadc", "ǅ ß ﬁ", "word " * 40_000]


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_text_as_the_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, source string")
    for row in bpe.round_trip(docs, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == ids and row.source == "kept"
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(docs.limit(0), path).count() == 0
    clashing = bpe.round_trip(docs.withColumn("decoded", F.lit(1)).withColumn("tokens", F.lit(2)), path)
    assert clashing.columns == ["doc_id", "text", "source", "tokens", "decoded"]
    assert clashing.where("doc_id = 2").first().decoded == ""
    assert bpe.round_trip(docs.where(F.col("text").isNull()), path).first().tokens == []


def test_forgetting_chunks_changes_nothing(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        own = bpe.Vocabulary.parse(file.read())
    texts = pa.array(ODD)
    want = bpe.Encoder(own).encode(texts)
    monkeypatch.setattr(bpe, "_REMEMBERED", 1000)
    encoder = bpe.Encoder(own)
    assert all(encoder.encode(texts) == want for _ in range(3)) and encoder.held > 1000


def test_job_gives_digests_of_ids_and_text(spark, path, tmp_path):
    library = Tokenizer.from_file(path)
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.token_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))


def test_one_merge_at_a_time_gives_the_same(path):
    with open(path, encoding="utf-8") as file:
        fast = bpe.Vocabulary.parse(file.read())
    assert fast.in_order
    words = [w.encode() for w in ("aaaaaaa", "internationalisation", "été", "hahahahaha", "x")]
    symbols = np.concatenate([np.append(fast.first[list(w[:-1])], fast.last[w[-1]]) for w in words]).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    want = bpe.merge(symbols.copy(), word, fast)
    fast.in_order = False
    got = bpe.merge(symbols.copy(), word, fast)
    assert all((a == b).all() for a, b in zip(want, got, strict=True))
