"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  A round finds the rank of
every adjacent pair by binary search over the sorted pair keys and merges each
word's lowest-ranked pair; words without a known pair leave the array.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from stratus.llm.words import slices

_REMEMBERED = 32 << 20  # bytes of chunks and their ids that a task remembers, about
_EACH = 250  # bytes that a chunk takes besides its characters and ids
# ASCII separators that Python's split() takes for white space and the tokenizer doesn't.
_NOT_WHITE = regex.compile("[\x1c-\x1f]")
_WHITE = regex.compile("[\x09-\x0d\x20\x85\xa0  -     　]+")


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tables of a lower-casing word tokenizer with byte-level symbols and a word-end suffix."""

    pattern: str
    special: dict[str, int]
    first: np.ndarray  # id of each byte inside a word
    last: np.ndarray  # id of each byte at a word's end
    keys: np.ndarray  # sorted pair keys
    ranks: np.ndarray
    merged: np.ndarray
    in_order: bool  # each symbol has one origin, before all merges that use it
    names: list[str]

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read the JSON text of a tokenizer file."""
        spec = json.loads(text)
        model, ids = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not end or spec["decoder"] or spec["post_processor"]:
            raise ValueError("not a lower-casing word tokenizer with a word-end suffix")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        a, b = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([ids[x + y] for x, y in pairs], np.int64)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        born = np.full(size, -1)
        born[made] = np.arange(len(made))
        keys = a << 32 | b
        order = np.argsort(keys)
        names = [""] * size
        for name, i in [*ids.items(), *special.items()]:
            names[i] = name
        one = len(np.unique(made)) == len(made) and bool((np.maximum(born[a], born[b]) < np.arange(len(made))).all())
        return cls(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], special,
                   np.array([ids[c] for c in byte_names()]), np.array([ids[c + end] for c in byte_names()]),
                   keys[order], order, made[order], one, names)


def merge(symbols: np.ndarray, word: np.ndarray, own: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words until no known pair is left.

    ``word`` numbers the word of each symbol, ascending.  Returns the final
    symbols and their words, in order.
    """
    def ranks(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(own.keys, keys), len(own.keys) - 1)
        known = own.keys[at] == keys
        return np.where(known, own.ranks[at], len(own.keys)), own.merged[at]

    done = []
    rank = np.full(len(symbols), len(own.keys))  # of each symbol with the next one in its word
    into = np.zeros(len(symbols), np.int64)
    spots = np.flatnonzero(word[:-1] == word[1:])
    while len(symbols):
        rank[spots], into[spots] = ranks(symbols[spots], symbols[spots + 1])
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(begins, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
        going = lowest < len(own.keys)
        done.append((word[~going], symbols[~going]))
        spots = np.flatnonzero(going & (rank == lowest))
        if not len(spots):
            break
        if own.in_order:  # all places of the pair at once; of overlapping ones every second
            fresh = np.flatnonzero(np.append(True, spots[1:] != spots[:-1] + 1))
            spots = spots[(spots - np.repeat(spots[fresh], np.diff(np.append(fresh, len(spots))))) % 2 == 0]
        else:
            spots = spots[np.append(True, word[spots[1:]] != word[spots[:-1]])]
        symbols[spots] = into[spots]
        rank[spots] = len(own.keys)
        going[spots + 1] = False
        merged = np.cumsum(going)[spots] - 1  # where the merged symbols will be
        symbols, word, rank, into = symbols[going], word[going], rank[going], into[going]
        near = np.concatenate([merged, merged[merged > 0] - 1])
        rank[near] = len(own.keys)
        spots = near[near < len(word) - 1]
        spots = spots[word[spots] == word[spots + 1]]
    words = np.concatenate([w for w, _ in done]) if done else word
    order = np.argsort(words, kind="stable")
    return np.concatenate([s for _, s in done])[order] if done else symbols, words[order]


@dataclass
class Encoder:
    """Encodes texts and remembers the ids of frequent chunks between white space."""

    own: Vocabulary
    known: dict[str, int] = field(default_factory=dict)
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    held: int = 0  # bytes

    def __post_init__(self) -> None:
        self.words = regex.compile(self.own.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.own.special)) + ")") if self.own.special else None

    def chunks(self, text: str) -> list[str]:
        """Normalised chunks between white space; special tokens stay as they are, after a blank."""
        if self.special and self.special.search(text):
            return [x for part in self.special.split(text) if part
                    for x in ([" " + part] if part in self.own.special else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # Each character is lowered by itself: no final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [x for x in _WHITE.split(text) if x] if _NOT_WHITE.search(text) else text.split()

    def learn(self, new: list[str]) -> None:
        """Encode chunks not seen before."""
        pieces, owner = [], []
        for i, chunk in enumerate(new):
            own = [chunk] if chunk.isalpha() or chunk[0] == " " else self.words.findall(chunk)
            pieces += own
            owner += [i] * len(own)
        special = np.array([self.own.special.get(p[1:], -1) if p[0] == " " else -1 for p in pieces], np.int64)
        raw = [b"\0" if p[0] == " " else p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.own.first[data] if len(data) else np.empty(0, np.int64)
        last = np.cumsum(sizes) - 1
        symbols[last] = np.where(special >= 0, special, self.own.last[data[last]]) if len(last) else 0
        symbols, word = merge(symbols, np.repeat(np.arange(len(pieces)), sizes), self.own)
        counts = np.bincount(np.array(owner, np.int64)[word], minlength=len(new)) if len(word) else np.zeros(len(new), np.int64)
        self.known.update(zip(new, range(len(self.offsets) - 1, len(self.offsets) - 1 + len(new)), strict=True))
        self.held += sum(map(len, new)) + 4 * len(symbols) + _EACH * len(new)
        self.ids = np.concatenate([self.ids, symbols.astype(np.int32)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; a null text has none."""
        chunks = [self.chunks(t) if t else [] for t in texts.to_pylist()]
        if self.held > _REMEMBERED:
            self.known, self.ids, self.offsets, self.held = {}, np.empty(0, np.int32), np.zeros(1, np.int64), 0
        if new := list(dict.fromkeys(c for own in chunks for c in own if c not in self.known)):
            self.learn(new)
        at = np.array([self.known[c] for own in chunks for c in own], np.int64)
        sizes = self.offsets[at + 1] - self.offsets[at]
        stops = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.offsets[at] - stops[:-1], sizes) + np.arange(stops[-1])]
        ends = np.append(0, np.cumsum([len(own) for own in chunks])).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(stops[ends], pa.int32()), pa.array(ids, pa.int32()))


def default_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def names_of(own: Vocabulary, ids: pa.Array) -> pa.Array:
    """Text of lists of token ids: the tokens' names, word ends included, joined by spaces."""
    ends, names = ids.offsets.to_pylist(), [own.names[i] for i in ids.values.to_pylist()]
    return pa.array([" ".join(names[start:end]) for start, end in zip(ends, ends[1:], strict=False)], pa.string())


def round_trip(documents: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add the columns ``tokens`` (ids of the whole text) and ``decoded`` (the text that they decode to).

    Null and empty texts have no tokens and decode to an empty text.  Columns
    that have these names already are replaced; all others stay as they are.
    The vocabulary file is read on the driver.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        spec = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary.parse(spec)
        encoder = Encoder(own)  # and what it remembers goes when the task ends
        for batch in batches:
            for part in slices(batch, text):
                ids = encoder.encode(part[text])
                yield pa.record_batch([*part.columns, ids, names_of(own, ids)], [*part.schema.names, "tokens", "decoded"])

    rows = documents.drop(*({"tokens", "decoded"} - {text}))
    kind = T.StructType([*rows.schema, T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(code, kind)
