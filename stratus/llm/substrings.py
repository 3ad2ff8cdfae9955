"""Remove passages that an earlier document already has, found through a count-min sketch.

The first pass counts windows in a sketch whose cells can only overestimate.
Every part of the corpus makes its own, and they are merged cell by cell.  The
second pass groups exactly those windows that the sketch takes for repeated.
No repeated window is lost; a window counted too high only costs its grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from stratus.llm.tables import kept
from stratus.llm.words import WHITE, Words, mix, slices, split, whole, windows

WINDOW = 13
SKETCH_BITS = 28  # cells in each of the sketch's two rows, as a power of two
MOST_BROADCAST = 64 << 20  # bytes of cuts that may travel to every task
RUNS = "array<struct<first:int,last:int>>"
_BLANKS = b" \t\n\r\x0b\x0c"
_BLOCK_BITS = 22  # cells merged in one piece
_SALTS = (np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))


def anchors(words: Words, hashes: np.ndarray, window: int) -> np.ndarray:
    """For the window from each word on, the smallest hash of the half-length runs inside.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs.  So the sketch counts an anchor once for a stretch of windows, and
    its count is at least that of each of these windows.
    """
    run = (window + 1) // 2
    small = windows(words, hashes, run)
    steps, out = window - run + 1, small
    reach = 1
    while reach < steps:  # minimum over ``reach`` neighbours, doubled each time
        more = min(reach, steps - reach)
        out = np.minimum(out[:len(out) - more], out[more:])
        reach += more
    return out


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(values ^ _SALTS[row]) >> np.uint64(64 - bits)


def sketch(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """Cells that were counted at least twice, as one bit each, for both rows of the sketch.

    The result takes ``2 ** (bits - 2)`` bytes, whatever the corpus holds.
    """
    block = min(_BLOCK_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This part's counts: its cells, once for each time they were met, by block."""
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            values = np.concatenate(held)
            held.clear()
            blocks, cells = [], []
            for row in (0, 1):
                own = np.sort(_cells(values, row, bits))
                edges = np.searchsorted(own, np.arange((1 << (bits - block)) + 1, dtype=np.uint64) << np.uint64(block))
                for k in np.flatnonzero(np.diff(edges)):
                    blocks.append(row << (bits - block) | int(k))
                    cells.append((own[edges[k]:edges[k + 1]] & np.uint64((1 << block) - 1)).astype(np.uint32).tobytes())
            return pa.record_batch([pa.array(blocks, pa.int32()), pa.array(cells, pa.binary())], ["block", "cells"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part.column("text"), WHITE, False)
                at = whole(words, window)
                if len(at):
                    own, text = anchors(words, words.hashes(), window)[at], words.text_of()[at]
                    held.append(own[np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1]))])
                if sum(map(len, held)) > 1 << 21:
                    yield counted()
        if held:
            yield counted()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the parts' counts; all that matters is whether a cell reaches two."""
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(batch["block"].to_pylist(), batch["cells"], strict=True):
                cells = np.frombuffer(data.as_buffer(), np.uint32)
                if k not in once:
                    once[k], twice[k] = np.zeros(1 << block, bool), np.zeros(1 << block, bool)
                again = np.append(False, cells[1:] == cells[:-1]) | once[k][cells]
                twice[k][cells[again]] = True
                once[k][cells] = True
        for k, own in twice.items():
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([np.packbits(own).tobytes()])], ["block", "bits"])

    # About one block a task: merging one takes 8 MB, and tasks with many would fill an executor.
    parts = texts.mapInArrow(count, "block int, cells binary").repartition(2 << (bits - block), "block")
    out = np.zeros(2 << (bits - 3), np.uint8)
    size = 1 << (block - 3)
    for row in parts.mapInArrow(merge, "block int, bits binary").toLocalIterator():
        out[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def repeated(values: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Which values the sketch has counted at least twice."""
    out = np.ones(len(values), bool)
    for row in (0, 1):
        cells = _cells(values[out], row, bits)
        byte = table[(row << (bits - 3)) + (cells >> np.uint64(3)).astype(np.int64)]
        out[out] = (byte >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1
    return out


def earlier_passages(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                     bits: int = SKETCH_BITS) -> DataFrame:
    """Stretches of words that a document with a smaller key also has.

    Returns ``id`` and ``cuts``: sorted runs ``{first, last}`` of word
    positions, for documents that have any.  A word is in a run if some window
    of ``window`` words around it also starts in an earlier document.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(sketch(texts.select("text"), window, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows estimated repeated.

        Of those that are equal within a slice of texts, only the earliest
        document's can be the first of all and has to be grouped.  The others
        are settled here, so a passage that very many documents have reaches
        the shuffle once for each slice.
        """
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = split(part.column("text"), WHITE, False)
                hashes = words.hashes()
                at = whole(words, window)
                at = at[repeated(anchors(words, hashes, window)[at], shared.value, bits)] if len(at) else at
                if not len(at):
                    continue
                text = words.text_of()[at]
                ids = part.column("id").to_numpy()[text]
                keys = [windows(words, own, window)[at] for own in (hashes, words.hashes(1))]
                order = np.lexsort((at, ids, keys[1], keys[0]))
                a, b, ids, at, text = keys[0][order], keys[1][order], ids[order], at[order], text[order]
                groups = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                settled = ids > np.repeat(ids[groups], np.diff(np.append(groups, len(ids))))
                first = at - words.bounds[text]
                # Settled windows that follow each other make one run.
                late = np.flatnonzero(settled)
                late = late[np.argsort(at[late])]
                breaks = np.flatnonzero((np.diff(at[late], prepend=-2) != 1) | (np.diff(text[late], prepend=-1) != 0))
                begins, lengths = late[breaks], np.diff(np.append(breaks, len(late)))
                open_, n, m = ~settled, int((~settled).sum()), len(begins)
                yield pa.record_batch([
                    pa.array(np.append(a[open_], mix(ids[begins].astype(np.uint64))).view(np.int64)),
                    pa.array(np.append(b[open_].view(np.int64), first[begins])),
                    pa.array(np.append(ids[open_], ids[begins])),
                    pa.array(np.append(first[open_], first[begins]).astype(np.int32)),
                    pa.array((np.append(first[open_], first[begins] + lengths - 1) + window - 1).astype(np.int32)),
                    pa.array(np.repeat([False, True], [n, m]))], ["a", "b", "id", "first", "last", "settled"])

    found = texts.mapInArrow(suspects, "a long, b long, id long, first int, last int, settled boolean")
    same = Window.partitionBy("a", "b", "settled")
    late = found.withColumn("earliest", F.min("id").over(same)).where("settled or id > earliest")
    runs = late.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    return runs.withColumn("cuts", arrow_udf(_joined, RUNS)("cuts"))


def _joined(rows: pa.Array) -> pa.Array:
    """Sort each row's runs and merge those that overlap or touch."""
    out = []
    for row in rows:
        first, last = (row.values.field(k).to_numpy() for k in (0, 1))
        order = np.argsort(first, kind="stable")
        first, last = first[order], np.maximum.accumulate(last[order])
        breaks = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
        out.append([{"first": int(first[i]), "last": int(last[j])}
                    for i, j in zip(breaks, np.append(breaks[1:], len(first)) - 1, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))


def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Take runs of words out of texts; all white space around them stays."""
    parts = [pa.StructArray.from_arrays([texts[:0], *[pa.array([], pa.int64())] * 2], ["text", "n_words", "n_removed"])]
    for part in slices(pa.record_batch([texts, cuts], ["text", "cuts"]), "text"):
        words = split(part["text"], WHITE, False)
        counts, removed, kept_texts = np.diff(words.bounds), [], []
        for i, (text, runs) in enumerate(zip(part["text"], part["cuts"], strict=True)):
            runs = runs.as_py() or []
            removed.append(sum(r["last"] - r["first"] + 1 for r in runs))
            if runs:
                data = text.as_py().encode()
                base = words.starts[words.bounds[i]] - (len(data) - len(data.lstrip(_BLANKS)))
                edges = [0, *(x for r in runs for x in (words.starts[words.bounds[i] + r["first"]] - base,
                                                        words.ends[words.bounds[i] + r["last"]] - base)), len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            kept_texts.append(text if isinstance(text, str) else text.as_py())
        parts.append(pa.StructArray.from_arrays(
            [pa.array(kept_texts, texts.type), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"]))
    return pa.concat_arrays(parts)


def without_repeats(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                    name: str = "rest", bits: int = SKETCH_BITS) -> DataFrame:
    """Add a struct column with each text after earlier documents' passages are taken out.

    Words are runs of anything but ASCII white space.  A word goes if it lies
    in a window of ``window`` words that also starts in a document with a
    smaller key; this is judged on the input, not on what is left.  ``text`` is
    the rest with its own white space, ``n_words`` counts the input's words and
    ``n_removed`` those that went.  A null text stays null and has no words.  A
    document without a key keeps all its words and removes none elsewhere.
    Where a key occurs twice, its rows are one document's parts for the
    comparison, and the runs found in either are taken from both.
    """
    own = documents.where(F.col(key).isNotNull())
    cuts = kept(earlier_passages(own, window, key, text, bits), "cuts").toDF(f"{name} id", f"{name} cuts")
    # In Spark's rows a document takes about 64 bytes and each of its runs 32.
    size = cuts.agg(F.sum(64 + 32 * F.size(f"{name} cuts"))).first()[0] or 0
    few = size <= MOST_BROADCAST
    found = documents.join(F.broadcast(cuts) if few else cuts, F.col(key) == F.col(f"`{name} id`"), "left")
    rest = arrow_udf(_cut, "struct<text:string,n_words:bigint,n_removed:bigint>").asNondeterministic()
    return found.withColumn(name, rest(F.col(text), F.col(f"`{name} cuts`"))).drop(f"{name} cuts", f"{name} id")
