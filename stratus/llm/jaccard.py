"""Group documents whose sets of word n-grams are similar, by vertical partitioning.

The hashes of all n-grams have one global order.  Fragments are ranges of it,
and a document's set falls into one segment for each fragment.

*Candidates.*  Two sets that are similar enough differ in at most ``d``
n-grams, a number that follows from their sizes.  Cut into more than ``d``
fragments, they have some segments in common.  So only documents with an equal
segment can be linked, however frequent their single n-grams are.  A set leaves
out its most frequent segments, one fewer than it has in common with any similar
set: the rarest one that two similar sets share then stays in both.  Where few
documents have a segment, only pairs with enough equal segments stay candidates.

*Overlaps.*  For the documents of a candidate group, the overlap of each pair
is counted fragment by fragment and summed.  Large groups are cut into blocks
and each pair of blocks is a task of its own.

Similarity is exact: nothing is lost and nothing below the threshold links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stratus.llm.tables import components, kept, rows_at_least
from stratus.llm.words import WHITE, mix, slices, split, windows

CROWD = 16  # sets with an equal segment up to which each pair of them is looked at
BLOCK = 1024  # sets compared with each other in one task
MOST_BROADCAST = 2_000_000  # candidate sets' keys that may travel to every task


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text; a text of fewer words has one for the whole."""
    words = split(texts, WHITE, True)
    hashes = words.hashes()
    grams = windows(words, hashes, n)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:  # the factor keeps it apart from n-grams
            out.append(windows(words, hashes[a:b], b - a) * np.uint64(2 * (b - a) + 1))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def set_key(grams: np.ndarray) -> np.int64:
    """One number for a set; equal sets have equal numbers."""
    return mix(mix(grams).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]


class Fragments:
    """How many fragments sets of each size are cut into."""

    def __init__(self, percent: int) -> None:
        if percent < 50:
            raise ValueError("the threshold must be at least 50 percent")
        self.percent = percent
        # Sizes fall into classes so that similar sets are in the same class or the next.
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, -(-self.bounds[-1] * 100 // percent)))

    def classes(self, size: int) -> list[int]:
        """The classes in which a set of this size looks for partners."""
        own = int(np.searchsorted(self.bounds, size, "right")) - 1
        return [own, own + 1] if 100 * size >= self.percent * self.bounds[own + 1] else [own]

    def differ(self, kind: int) -> int:
        """In how many n-grams two similar sets of this class may differ at most."""
        return 2 * (self.bounds[kind + 1] - 1) * (100 - self.percent) // (100 + self.percent)

    def count(self, kind: int) -> tuple[int, int]:
        """The number of fragments, and how many of them a set may leave empty.

        With ``spare`` fragments more than needed, two similar sets have an
        equal segment that isn't empty, unless both leave more than ``spare``
        empty; such sets count their empty segments too.
        """
        differ = self.differ(kind)
        smallest = -(-self.bounds[kind] * self.percent // 100)
        empty = (differ + 1) * math.exp(-smallest / (differ + 1))
        spare = math.ceil(empty + 4 * math.sqrt(empty) + 1) if differ else 0
        return differ + 1 + spare, spare

    def segments(self, grams: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """For each class of a set, a hash for each segment, and how many of them any similar set has at least."""
        out = []
        for kind in self.classes(len(grams)):
            count, spare = self.count(kind)
            at = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            place = lambda x, kind=kind: mix(x + np.uint64(kind << 40))
            own = mix(np.add.reduceat(mix(grams), first) ^ place(at[first]))
            if count - len(first) > spare:
                own, common = np.append(own, place(np.setdiff1d(np.arange(count, dtype=np.uint64), at[first]))), 1
            else:
                largest = min(self.bounds[kind + 1] - 1, len(grams) * 100 // self.percent)
                common = len(first) - (len(grams) + largest) * (100 - self.percent) // (100 + self.percent)
            out.append((own.view(np.int64), common))
        return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray], fragments: int = 16) -> np.ndarray:
    """The number of common n-grams of each pair, counted in each fragment of the order and summed."""
    total = np.zeros((len(left), len(right)), np.float32)
    grams = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    common = np.intersect1d(*map(np.unique, grams), assume_unique=True)
    fragments = max(fragments, len(common) * max(map(len, (left, right))) >> 22)
    for part in np.array_split(common, fragments):
        if not len(part):
            continue
        tables = []
        for values, owner, side in zip(grams, owners, (left, right), strict=True):
            here = np.flatnonzero((values >= part[0]) & (values <= part[-1]))
            at = np.minimum(np.searchsorted(part, values[here]), len(part) - 1)
            known = part[at] == values[here]
            own = np.zeros((len(side), len(part)), np.float32)
            own[owner[here[known]], at[known]] = 1
            tables.append(own)
        total += tables[0] @ tables[1].T
    return total


def spanning(keys: list[np.ndarray], pairs: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what the pairs of positions in two lists of keys join, and no more than one for each key."""
    lowest: dict[int, int] = {}

    def root(x: int) -> int:
        while lowest.setdefault(x, x) != x:
            lowest[x] = x = lowest[lowest[x]]
        return x

    for i, j in pairs.tolist():
        a, b = root(int(keys[0][i])), root(int(keys[1][j]))
        lowest[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in list(lowest) if root(x) != x]


def linked_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each group.

    ``members``: ``candidates`` (the group), ``blocks`` (how many its sets are
    dealt to), ``node`` (the set's key; a set may come more than once) and
    ``grams``.  Every two blocks meet in one task, which returns only links that
    join its connected sets.
    """
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(found: pa.Table) -> pa.Table:
        own = found.combine_chunks()
        own = own.take(np.unique(own["node"].to_numpy(), return_index=True)[1]).combine_chunks()
        block, other = own["block"].to_numpy(), own["other"].to_numpy()
        nodes = own["node"].to_numpy()
        grams = [row.values.to_numpy().view(np.uint64) for row in own["grams"]]
        low = np.minimum(block, other).min()
        sides = [np.flatnonzero(block == low), np.flatnonzero(block == np.maximum(block, other).max())]
        left, right = ([grams[i] for i in side] for side in sides)
        links = []
        if left and right:
            common = overlaps(left, right).astype(np.int64)
            union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right]) - common
            links = spanning([nodes[side] for side in sides], np.argwhere(100 * common >= percent * union))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    keys = ["candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return dealt.groupBy(*keys).applyInArrow(compare, "a long, b long")


def similar_pairs(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with as many equal segments as similar sets of their sizes must have.

    ``shared``: ``segment``, ``node``, ``segments`` (how many the set has) and
    ``crowded`` (how many of these are too frequent to be in ``shared``).  Each
    fragment with unequal segments holds a difference, so all but as many as
    the two may differ in are equal.
    """
    own = shared.select("segment", "node", "segments", "crowded").join(
        nodes.where("node is not null").select("node", "n_shingles").distinct(), "node")
    low, high = (own.toDF(*(f"{side}_{c}" for c in own.columns)) for side in ("a", "b"))
    pairs = low.join(high, (F.col("a_segment") == F.col("b_segment")) & (F.col("a_node") < F.col("b_node"))
                     & (100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles")))
    most = F.floor((F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - percent) / (100 + percent) + 1e-9)
    least = F.least("a_segments", "b_segments") - most - F.least("a_crowded", "b_crowded")
    return pairs.groupBy(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_segments", "b_segments").agg(
        F.count("*").alias("n"), F.max(least).alias("least")).where("n >= least").select("a", "b")


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by Jaccard similarity of their sets of word n-grams.

    Words are runs of anything but ASCII white space, with A-Z lowered.  A text
    of fewer than ``n`` words has its whole sequence as the only n-gram; a null
    text or one without words has none and is linked with nothing.  Two
    documents link if their similarity is ``percent`` or more.

    Returns ``key``, ``n_shingles`` (the set's size) and ``component_id`` (the
    smallest key that links reach, its own included).  Keys are long integers.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    fragments = Fragments(percent)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = {set_key(x): x for x in shingle_sets(part.column("text"), n) if len(x)}
                own = [(node, *found) for node, x in sets.items() for found in fragments.segments(x)]
                sizes = [len(x) for _, x, _ in own]
                yield pa.record_batch({
                    "segment": np.concatenate([*(x for _, x, _ in own), np.empty(0, np.int64)]),
                    "node": np.repeat(np.array([node for node, *_ in own], np.int64), sizes),
                    "segments": np.repeat(np.array(sizes, np.int32), sizes),
                    "common": np.repeat(np.array([common for *_, common in own], np.int32), sizes)})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = shingle_sets(part.column("text"), n)
                yield pa.record_batch([
                    part.column("id"), pa.array([len(x) for x in own], pa.int64()),
                    pa.array([set_key(x) if len(x) else None for x in own], pa.int64())], ["id", "n_shingles", "node"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = {set_key(x): x.view(np.int64) for x in shingle_sets(part.column("text"), n) if len(x)}
                yield pa.record_batch([pa.array([*own], pa.int64()), pa.array([*own.values()], pa.list_(pa.int64()))], ["node", "grams"])

    nodes = kept(texts.mapInArrow(keys, "id long, n_shingles long, node long"), "set keys")
    same, own = Window.partitionBy("segment"), Window.partitionBy("node", "segments", "common")
    shared = texts.select("text").mapInArrow(segments, "segment long, node long, segments int, common int").withColumns(
        {"first": F.min("node").over(same), "last": F.max("node").over(same)}).where("first != last")
    shared = shared.drop("first", "last").distinct().withColumn("n", F.count("*").over(same)).withColumns(
        {"crowded": F.count_if(F.col("n") > CROWD).over(own), "place": F.row_number().over(own.orderBy(F.desc("n"), "segment"))})
    shared = kept(shared, "segments")
    # Where many sets have a segment, the smallest stands for all.
    crowds = shared.where((F.col("n") > CROWD) & (F.col("place") >= F.col("common"))).select(
        F.min("node").over(same).alias("a"), F.col("node").alias("b"))
    candidates = components(crowds.unionByName(similar_pairs(shared.where(F.col("n") <= CROWD), nodes, percent)))
    candidates = candidates.withColumnRenamed("component", "candidates")
    blocks = candidates.groupBy("candidates").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    candidates = kept(candidates.join(blocks, "candidates"), "candidates")
    few = not rows_at_least(candidates, MOST_BROADCAST)

    members = texts.select("text").mapInArrow(sets, "node long, grams array<long>").join(
        F.broadcast(candidates) if few else candidates, "node")
    groups = components(linked_sets(members, percent))
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    # Documents without words stay alone: their group is null, and they get their own id.
    first = nodes.where("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    return nodes.join(first, "group", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("first", "id").alias("component_id"))
