"""Align the tokens of two tokenizers, and count over a corpus which ids go together.

Where tokens of both end at the same byte, they cut the text into groups;
tokens of one group are linked.  Every linked pair of ids has a bitmap of the
documents that hold it.  Its bits count the documents, and carry the counts
back to them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from stratus.llm.bpe import byte_names
from stratus.llm.tables import kept
from stratus.llm.words import ranges, slices

# How byte-level vocabularies of this kind split a text before merging.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = 64  # words of a block of bitmaps
BLOCK = WORDS * 64  # documents in a block
_POSTINGS = 1 << 20  # pairs of documents and ids that a task turns into bitmaps at a time


def byte_level(spec: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Read a byte-level tokenizer file (JSON text); returns the encoder and the bytes of each id."""
    spec = json.loads(spec)
    special = {x["content"] for x in spec["added_tokens"]}
    code = {name: byte for byte, name in enumerate(byte_names())}
    ranks = {bytes(code[c] for c in name): i for name, i in spec["model"]["vocab"].items() if name not in special}
    merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    made = [spec["model"]["vocab"][a + b] for a, b in merges]
    if spec["normalizer"] or spec["pre_tokenizer"].get("type") != "ByteLevel" or made != sorted(made):
        raise ValueError("not a byte-level tokenizer whose ids follow its merges")
    names = [b""] * (max(ranks.values()) + 1)
    for name, i in ranks.items():
        names[i] = name
    return tiktoken.Encoding("byte-level", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}), names


def pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Read a sentencepiece model; returns the encoder and the bytes of each id."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    return own, [bytes([int(name[3:5], 16)]) if own.is_byte(i) else name.replace("▁", " ").encode()
                 for i, name in enumerate(names)]


@dataclass
class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a sentencepiece model (b), and links their tokens."""

    spec: str
    model: bytes

    def __post_init__(self) -> None:
        (self.a, self.a_names), (self.b, self.b_names) = byte_level(self.spec), pieces(self.model)
        self.sizes = [np.array([len(x) for x in names]) for names in (self.a_names, self.b_names)]
        # Text of each id by what follows it in a written group.
        self.written = np.array([f"{i}{end}" for n, ends in ((len(self.a_names), ",|"), (len(self.b_names), ",;"))
                                 for i in range(n) for end in ends], object)

    def tokens(self, texts: list[str | None]) -> tuple[list[int], list[int], list[list[int]], list[list[int]]]:
        """Rows whose tokens both spell a blank and the text, the bytes of these texts, and their ids."""
        some = [i for i, text in enumerate(texts) if text]
        a = [self.a.encode_ordinary(" " + texts[i]) for i in some]
        b = self.b.encode([texts[i] for i in some], num_threads=1)
        found = []
        for i, x, y in zip(some, a, b, strict=True):
            text = b" " + texts[i].encode()
            if b"".join([self.a_names[t] for t in x]) == text == b"".join([self.b_names[t] for t in y]):
                found.append((i, len(text), x, y))
        return tuple(map(list, zip(*found, strict=True))) if found else ([], [], [], [])

    def linked(self, texts: pa.Array) -> list[pa.Array]:
        """Columns of ``aligned`` for some texts, without the key."""
        rows, n_bytes, a_lists, b_lists = self.tokens(texts.to_pylist())
        rows = np.array(rows, np.int64)
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        row = rows[np.searchsorted(np.cumsum(n_bytes), cuts)] if len(rows) else np.empty(0, np.int64)
        n = [np.zeros(len(texts), np.int64) for _ in range(4)]
        n[0][rows], n[1][rows] = [len(x) for x in a_lists], [len(x) for x in b_lists]
        n[2] += np.bincount(row, minlength=len(texts))
        row_of, a_id, b_id, times = self.pairs(a, a_group, b, b_group, row)
        np.add.at(n[3], row_of, times)
        ends = pa.array(np.searchsorted(row_of, np.arange(len(texts) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind))
                 for x, kind in ((a_id, pa.int32()), (b_id, pa.int32()), (times, pa.int64()))]
        return [*map(pa.array, n), self.groups(a, a_group, b, b_group, rows, n[0] + n[1]), *lists]

    def pairs(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, both ids and number of links of every pair of ids; tokens that repeat in a group are counted first."""
        n_a, n_b = len(self.a_names), len(self.b_names)
        left, left_times = np.unique(a_group * n_a + a, return_counts=True)
        right, right_times = np.unique(b_group * n_b + b, return_counts=True)
        group, a = np.divmod(left, n_a)
        first = np.searchsorted(right // n_b, np.arange(len(row) + 1))
        many = np.diff(first)[group]
        place = ranges(first[group], many)
        key = np.repeat((row[group] * n_a + a) * n_b, many) + right[place] % n_b
        times = np.repeat(left_times, many) * right_times[place]
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else order
        key = key[order][begins]
        return key // n_b // n_a, key // n_b % n_a, key % n_b, np.add.reduceat(times[order], begins) if len(key) else times

    def groups(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a) + len(b), object)
        a_last, b_last = (np.append(np.diff(g) != 0, True)[:len(g)] for g in (a_group, b_group))
        out[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.written[a * 2 + a_last]
        out[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.written[(len(self.a_names) + b) * 2 + b_last]
        texts, at = [""] * len(sizes), 0
        for i in rows.tolist():
            texts[i] = "".join(out[at:at + sizes[i]])[:-1]
            at += sizes[i]
        return pa.array(texts, pa.string())


def aligned(documents: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link the tokens of each text by two tokenizers.

    Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links (each token of a group with each of the other tokenizer), the
    ``groups`` as text such as ``7,12|3;5|9``, and each linked pair of ids: ``a``,
    ``b`` and ``times``, the number of its links.

    The first tokenizer reads the text after a blank, as the second one does by
    itself.  Texts that are null or empty, or that one of the tokenizers changes,
    have no tokens.  Special tokens in a text are plain text.  Repeated rows
    count as documents of their own.
    """
    with open(byte_level_file, encoding="utf-8") as file, open(piece_file, "rb") as other:
        spec, model = file.read(), other.read()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Aligner(spec, model)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part["id"], *own.linked(part["text"])],
                                      ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"])

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = (f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "a array<int>, b array<int>, times array<long>")
    return rows.mapInArrow(link, kind).withColumnRenamed("id", key)


def bitmaps(number: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bitmaps of the documents that hold each pair of ids, in words of 64 documents; empty words are left out.

    Plane 0 has a bit for each document.  The planes from 1 on hold the binary
    digits of the number of its further links.
    """
    word = number >> 6
    order = np.lexsort((word, b, a))
    a, b, word, more, bit = a[order], b[order], word[order], times[order] - 1, np.left_shift(1, number[order] & 63)
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        own = np.flatnonzero(more >> (plane - 1) & 1) if plane else np.arange(len(a))
        x, y, at = a[own], b[own], word[own]
        fresh = (np.diff(x) != 0) | (np.diff(y) != 0) | (np.diff(at // WORDS) != 0)
        rows = np.flatnonzero(np.append(True, fresh)[:len(own)])
        begins = np.flatnonzero(np.append(True, fresh | (np.diff(at) != 0))[:len(own)])
        ends = pa.array(np.append(np.searchsorted(begins, rows), len(begins)), pa.int32())
        bits = np.bitwise_or.reduceat(bit[own], begins) if len(own) else bit[own]
        yield pa.record_batch(
            [at[rows] // WORDS, x[rows], y[rows], np.full(len(rows), plane), pa.ListArray.from_arrays(ends, pa.array(at[begins])),
             pa.ListArray.from_arrays(ends, pa.array(bits))], ["block", "a", "b", "plane", "words", "bits"])


def inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of the pairs of some documents at a time."""
    for batch in batches:
        ends = batch["a"].offsets.to_numpy().astype(np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + _POSTINGS, "right")) - 1)
            part = batch.slice(at, end - at)
            number = np.repeat(part["number"].to_numpy(), np.diff(ends[at:end + 1]))
            yield from bitmaps(number, *(part[c].flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times")))
            at = end


def returned(block: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up for each document of a block what its pairs count."""
    start = block[0].as_py() * BLOCK
    total, best, held = (np.zeros(BLOCK, np.int64) for _ in range(3))
    for batch in batches:
        times = np.left_shift(1, np.maximum(batch["plane"].to_numpy() - 1, 0))
        words, bits = batch["words"], batch["bits"].flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets.to_numpy()))
        first = words.flatten().to_numpy() * 64 - start
        count, top = batch["documents"].to_numpy() * times, batch["best"].to_numpy(zero_copy_only=False) * times
        for at in range(0, len(bits), 1 << 16):
            part = slice(at, at + (1 << 16))
            entry, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8), bitorder="little").reshape(-1, 64))
            place = first[part][entry] + bit
            np.add.at(total, place, count[row[part][entry]])
            np.add.at(best, place, top[row[part][entry]])
            held[place] = 1
    some = np.flatnonzero(held)
    yield pa.record_batch([some + start, best[some], total[some]], ["number", "n_best", "count_sum"])


def with_counts(found: DataFrame) -> DataFrame:
    """Add what linked pairs count in all rows of ``aligned``, whatever other columns they have.

    A pair of ids counts in how many documents it is linked.  ``count_sum`` adds
    this up over a document's links.  ``n_best`` is the number of links whose
    pair counts most of all pairs with the same first id, ties included.
    """
    found = kept(found.withColumn("number", F.monotonically_increasing_id()), "aligned tokens")
    kind = "block long, a long, b long, plane long, words array<long>, bits array<long>"
    maps = found.select("number", "a", "b", "times").mapInArrow(inverted, kind)
    ones = F.aggregate("bits", F.lit(0).cast("bigint"), lambda total, x: total + F.bit_count(x))
    counts = kept(maps.where("plane = 0").groupBy("a", "b").agg(F.sum(ones).alias("documents")), "pair counts")
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))
    scores = maps.join(counts, ["a", "b"]).select("block", "plane", "words", "bits", "documents", "best").groupBy("block")
    scores = scores.applyInArrow(returned, "number long, n_best long, count_sum long")
    return found.drop("a", "b", "times").join(scores, "number", "left").drop("number").fillna(0, ["n_best", "count_sum"])
