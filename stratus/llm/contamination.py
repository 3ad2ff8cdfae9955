"""Find passages of benchmark items in documents.

The search follows Wu and Manber, with words in place of characters.  Every
window of an item is a pattern.  A table tells for each block of words how
far the end of any pattern is at least, so the scan skips the positions in
between.  Where the distance is zero, the patterns that end in that block are
looked up by its hash and compared with the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.tables import kept, text_column
from stratus.llm.words import NOT_ALPHANUMERIC, Words, ranges, split, whole, windows

WINDOW = 13
_LANE = 256  # positions that one lane of the scan walks through
_TABLE_BITS = 18
FOUND = "struct<n_words:bigint,hits:array<struct<first:int,last:int>>,items:array<string>>"


@dataclass
class Patterns:
    """All different patterns of one length, sorted by the hash of their last block.

    A pattern is a place in the items' text, so it takes some ten bytes however
    long it is.
    """

    length: int
    block: int
    shift: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each pattern's first word, as its position among the items' words
    owners: np.ndarray  # positions of the items that have it, pattern by pattern
    bounds: np.ndarray  # where each pattern's owners begin, and the end of all


@dataclass
class Benchmark:
    """The words of all items, and the patterns made of them."""

    words: Words
    hashes: np.ndarray
    names: list[str | None]
    patterns: list[Patterns]


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each position, a hash of the ``size`` words that end there; 0 for the first ones."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        out[size - 1:] = out[size - 1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - size + 1 + k]
    return out


def _cell(blocks: np.ndarray) -> np.ndarray:
    return (blocks * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)


def _same(left: Words, i: np.ndarray, right: Words, j: np.ndarray) -> np.ndarray:
    """Which of the words ``i`` of one text are letter by letter the words ``j`` of another."""
    sizes = left.ends[i] - left.starts[i]
    same = sizes == right.ends[j] - right.starts[j]
    own, sizes = np.flatnonzero(same), sizes[same]
    letters = left.data[ranges(left.starts[i[own]], sizes)] == right.data[ranges(right.starts[j[own]], sizes)]
    same[np.repeat(own, sizes)[~letters]] = False
    return same


def patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Benchmark:
    """The different windows of the items, by length; an item shorter than a window is one pattern."""
    words = split(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, True)
    hashes, more, text_of = words.hashes(), words.hashes(1), words.text_of()
    sizes = np.diff(words.bounds)
    found = []
    for n in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        first = whole(words, n)
        if n < window:
            first = first[sizes[text_of[first]] == n]
        size = min(3, n)
        blocks = _blocks(hashes, size)
        shift = np.full(1 << _TABLE_BITS, n - size + 1, np.uint8)
        for last in range(size - 1, n):
            np.minimum.at(shift, _cell(blocks[first + last]), np.uint8(n - 1 - last))
        # Equal windows, told by 128 bits, are one pattern with several owners.
        keys = [windows(words, own, n)[first] for own in (hashes, more)]
        ends, owners = blocks[first + n - 1], text_of[first].astype(np.int32)
        order = np.lexsort((owners, keys[1], keys[0], ends))
        new = np.append(True, np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0))
        own = new | np.append(True, owners[order[1:]] != owners[order[:-1]])
        which = order[new]
        found.append(Patterns(n, size, shift, ends[which], first[which].astype(np.int32), owners[order[own]],
                              np.append(np.flatnonzero(new[own]), own.sum())))
    return Benchmark(words, hashes, [name for name, _ in items], found)


def search(words: Words, hashes: np.ndarray, benchmark: Benchmark, own: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Last positions of all occurrences, and which pattern occurs there."""
    blocks = _blocks(hashes, own.block)
    cells = _cell(blocks)
    at = np.arange(own.length - 1, len(hashes), _LANE)
    stop = np.minimum(at + _LANE, len(hashes))
    spots = []
    while len(at):
        step = own.shift[cells[at]]
        spots.append(at[step == 0])
        at = at + np.maximum(step, 1)
        walking = at < stop
        at, stop = at[walking], stop[walking]
    ends = np.concatenate(spots) if spots else np.empty(0, np.int64)
    # The patterns that end in the same block.
    low, high = (np.searchsorted(own.ends, blocks[ends], side) for side in ("left", "right"))
    ends, which = np.repeat(ends, high - low), ranges(low, high - low)
    fits = ends - own.length + 1 >= words.bounds[np.searchsorted(words.bounds, ends, "right") - 1]
    ends, which = ends[fits], which[fits]
    for compare in (lambda i, j: hashes[i] == benchmark.hashes[j], lambda i, j: _same(words, i, benchmark.words, j)):
        for back in range(own.length):
            fits = compare(ends - back, own.first[which] + own.length - 1 - back)
            ends, which = ends[fits], which[fits]
    return ends, which


def find(texts: pa.Array, benchmark: Benchmark) -> pa.Array:
    """For each text: its words, the runs of words inside any occurrence, and the items that occur."""
    words = split(texts, NOT_ALPHANUMERIC, True)
    hashes = words.hashes()
    edges = np.zeros(len(words) + 1, np.int64)
    items: list[set[int]] = [set() for _ in range(len(texts))]
    for own in benchmark.patterns:
        if len(words) < own.length:
            continue
        ends, which = search(words, hashes, benchmark, own)
        np.add.at(edges, ends - own.length + 1, 1)
        np.add.at(edges, ends + 1, -1)
        # Each text's different patterns, so that a passage repeated in it looks up its owners once.
        spots = np.unique((np.searchsorted(words.bounds, ends, "right") - 1) * len(own.first) + which)
        for text, k in zip(*(x.tolist() for x in np.divmod(spots, len(own.first))), strict=True):
            items[text].update(own.owners[own.bounds[k]:own.bounds[k + 1]].tolist())
    hit = np.zeros(len(words) + 2, bool)
    hit[1:-1] = np.cumsum(edges)[:-1] > 0
    # Runs end where a text ends.
    begins, stops = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
    inner = words.bounds[(words.bounds > 0) & (words.bounds < len(words))]
    begins[inner] = hit[inner + 1]
    stops[inner - 1] = hit[inner]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    at = np.searchsorted(first, words.bounds)
    base = np.repeat(words.bounds[:-1], np.diff(at))
    runs = pa.StructArray.from_arrays([pa.array((first - base).astype(np.int32)),
                                       pa.array((last - base).astype(np.int32))], ["first", "last"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs),
         pa.array([sorted({benchmark.names[i] for i in x} - {None}) for x in items], pa.list_(pa.string()))], ["n_words", "hits", "items"])


def find_benchmark(documents: DataFrame, benchmark: DataFrame, name: str = "found", text: str = "text",
                   window: int = WINDOW, most_bytes: int = 8 << 20) -> DataFrame:
    """Add a struct column that tells which benchmark items occur in each document.

    ``n_words``: words of the document (runs of 0-9, a-z and non-ASCII after
    A-Z are lowered).  ``hits``: the runs of word positions that lie inside an
    occurrence of a window of any item.  ``items``: ids of the items with
    occurring windows, as sorted strings.  A null or empty text has no words
    and no hits; items without words never occur; an item without an id still
    hits.  Rows with the same item_id count as one item.

    The patterns travel to every task and take about ten times the room of
    their text.  Benchmarks over ``most_bytes`` of text are searched in several
    parts of that size.  The documents are written with each part's hits before
    the next, so that only one part is in memory, and the hits are merged in
    each row; documents are never shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // most_bytes) or 1
    out, names = documents, []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = documents.sparkSession.sparkContext.broadcast(patterns([tuple(row) for row in rows], window))
        names.append(name if parts == 1 else f"{name} part {part}")
        out = out.withColumn(names[-1], text_column(lambda x, own=shared: find(x, own.value), FOUND, F.col(text)))
        if parts == 1:
            return out
        out = kept(out, "benchmark part")
        shared.unpersist()
    spots = F.array_sort(F.array_distinct(F.flatten(F.array(*(
        F.flatten(F.transform(F.col(f"`{n}`.hits"), lambda r: F.sequence(r["first"], r["last"]))) for n in names)))))
    merged = F.struct(F.col(f"`{names[0]}`.n_words").alias("n_words"),
                      F.transform(spots, lambda i: F.struct(i.alias("first"), i.alias("last"))).alias("hits"),
                      F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"`{n}`.items") for n in names)))))
                      .alias("items"))
    return out.withColumn(name, merged).drop(*names)


def hit_words(found: str = "found"):
    """The number of a document's words inside occurrences."""
    return F.aggregate(F.col(f"{found}.hits"), F.lit(0).cast("bigint"),
                       lambda n, r: n + (r["last"] - r["first"] + 1))


def is_contaminated(found: str = "found"):
    """At least a twentieth of a document's words come from benchmark items."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))
