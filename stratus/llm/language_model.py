"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a symbol from the two words before it.  Symbols are the most
frequent words, the end of a text, and classes of all other words by their
endings.  Within a class the model predicts the word, too, if it has a vector;
the number of such words grows with the corpus.  Rarer words share what is left
of their class by their counts.  So every word has a probability, and all
probabilities sum to one.

The symbols, and the words of a large class, are split into groups with like
vectors, and the group is predicted first.  So the work for a word grows with
the root of its class.  Scores are normalised at each of these steps: they are
true probabilities, not the unnormalised ones that the training rests on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.tables import kept, summed
from stratus.llm.words import WHITE, Words, mix, slices, split

SYMBOLS = 512
WITHIN = 1536  # words with vectors within the classes, whatever the size of the corpus
GROWTH = 4  # and further ones, as a multiple of the square root of the corpus's tokens
LEARNERS = 700  # one learning task for as many units of that root
SEEN = 10  # times such a word must have occurred
GROUP = 64  # words that a group holds, unless the class has more than the square of it
PART = 1 << 21  # bytes of text scored at a time
SCORES = 1 << 16  # scores computed at a time, few enough for a core's cache
ENDINGS = 64  # classes for each kind of trailing punctuation
PUNCTUATION = b".,"  # the kinds; a third is anything else but letters, a fourth is none
SIZE = 24  # length of the vectors
NOISE = 32  # noise words drawn for each batch
BATCH = 4096
HEAD = 1 << 20  # words whose counts travel to every task; the others' are joined
ROUNDS = 3
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_CLASSES = 4 * ENDINGS
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens, each text closed by an end, and where each text's begin."""
    words = split(texts, WHITE, True)
    ends = words.bounds[1:] + np.arange(1, len(words.bounds))
    hashes = np.full(len(words) + len(texts), END, np.uint64)
    classes = np.full(len(hashes), -1, np.int16)
    inside = np.ones(len(hashes), bool)
    inside[ends - 1] = False
    hashes[inside] = words.hashes()
    classes[inside] = _classes(words)
    return hashes, classes, np.append(0, ends)


def _classes(words: Words) -> np.ndarray:
    """A word's class: its last two bytes before any punctuation mark, and that mark."""
    if not len(words):
        return np.empty(0, np.int16)
    last = words.data[words.ends - 1]
    kind = np.where(_LETTERS[last], 3, 2)
    for k, mark in enumerate(PUNCTUATION):
        kind[last == mark] = k
    at = np.maximum(words.ends - 1 - (kind < 3), words.starts)
    pair = words.data[at].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(at - 1, words.starts)]
    return (kind * ENDINGS + (mix(pair) % np.uint64(ENDINGS)).astype(np.int64)).astype(np.int16)


@dataclass
class Model:
    """The vocabulary, the corpus counts behind it and the vectors."""

    words: np.ndarray  # sorted hashes of the words that are symbols
    class_mass: np.ndarray  # log10 of what a class's counts are divided by
    bias: np.ndarray
    near: np.ndarray  # vectors of the word before, of the one before that, and of the predicted one
    far: np.ndarray
    target: np.ndarray
    noise: np.ndarray  # probability of each symbol in the corpus, and of each further word among these
    more: np.ndarray  # sorted hashes of the words with vectors within the classes
    more_class: np.ndarray
    more_mass: np.ndarray  # log10 of these words' counts plus one, by class
    group: np.ndarray  # of each symbol and each of these words
    group_class: np.ndarray  # the symbols together count as a class, too
    group_target: np.ndarray
    group_bias: np.ndarray
    past: dict[str, np.ndarray] = field(default_factory=dict)  # squared changes so far, by table

    def symbols(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Words have the first numbers, then classes, then the begin of a text."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words) + np.maximum(classes, 0))

    @property
    def top(self) -> int:
        """The number of symbols; words within the classes have the numbers from there on."""
        return len(self.bias) - len(self.more)

    def rows(self, hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The place of each token's own vectors: those of its symbol, if the word has none."""
        if not len(self.more):
            return symbols
        at = np.minimum(np.searchsorted(self.more, hashes), len(self.more) - 1)
        return np.where(self.more[at] == hashes, self.top + at, symbols)

    def contexts(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last and the last but one symbol or word before each."""
        begin = self.top - 1
        near = np.append(begin, symbols[:-1])
        near[bounds[:-1]] = begin
        far = np.append(begin, near[:-1])
        far[bounds[:-1]] = begin
        return near, far

    def train(self, near: np.ndarray, far: np.ndarray, symbols: np.ndarray, rate: float, seed: int) -> None:
        """One pass of noise-contrastive estimation; noise words are shared by a batch.

        ``symbols`` are either symbols or words within the classes, not both.
        """
        if not len(symbols):
            return
        rng = np.random.default_rng(seed)
        first = self.top if symbols[0] >= self.top else 0
        edges = np.cumsum(self.noise[first:] if first else self.noise[:self.top])
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        for at in range(0, len(symbols), BATCH):
            a, b, w = near[at:at + BATCH], far[at:at + BATCH], symbols[at:at + BATCH]
            other = first + np.minimum(np.searchsorted(edges, rng.random(NOISE) * edges[-1]), len(edges) - 1)
            query = self.near.take(a, 0)
            query += self.far.take(b, 0)
            wanted, drawn = self.target.take(w, 0), self.target[other]
            true = np.einsum("ij,ij->i", query, wanted) + self.bias[w] - log_noise[w]
            false = query @ drawn.T
            false += self.bias[other] - log_noise[other]
            miss = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            hits = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
            wanted *= miss[:, None]
            wanted += hits @ drawn
            noisy = hits.T @ query
            query *= miss[:, None]
            self._step("target", np.append(w, other), np.concatenate([query, noisy]), rate)
            self._step("bias", np.append(w, other), np.append(miss, hits.sum(0)), rate)
            self._step("near", a, wanted, rate)
            self._step("far", b, wanted, rate)

    def _step(self, name: str, rows: np.ndarray, by: np.ndarray, rate: float) -> None:
        """Add up the changes of each row and move it against the size of its changes so far (Adagrad)."""
        table = getattr(self, name)
        if name not in self.past:
            self.past[name] = np.ones(table.shape, np.float32)
        order = _order(rows)
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        change = np.add.reduceat(by.take(order, 0), first, axis=0)
        rows = rows[first]
        past = self.past[name].take(rows, 0) + change * change
        self.past[name][rows] = past
        change *= np.float32(rate)
        change /= np.sqrt(past, out=past)
        table[rows] += change

    def parameters(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.near, self.far, self.target, self.bias)])

    def set_parameters(self, values: np.ndarray) -> None:
        sizes = np.cumsum([self.near.size, self.far.size, self.target.size])
        self.near, self.far, self.target, self.bias = (
            x.astype(np.float32).reshape(-1, SIZE) if k < 3 else x.astype(np.float32) for k, x in enumerate(np.split(values, sizes)))

    def log_scores(self, symbols: np.ndarray, rows: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Log probability of each token's symbol, and of its word if that has a vector within the class."""
        query = self.near.take(near, 0)
        query += self.far.take(far, 0)
        out = self._log_shares(query, symbols)
        inner = np.flatnonzero(rows >= self.top)
        if len(inner):
            kinds = symbols[inner] - len(self.words)
            out[inner] += self._log_shares(query.take(inner, 0), rows[inner])
            out[inner] += (self.more_mass[kinds] - self.class_mass[kinds]) * np.log(10)
        return out

    def _log_shares(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log probability of each symbol among all symbols, or of each word among those of its class."""
        return (_log_shares(query, self.group[rows], self.group_class, self.group_target, self.group_bias)
                + _log_shares(query, rows, self.group, self.target, self.bias))

    def group_words(self) -> None:
        """Split the symbols and large classes into groups of words with like vectors.

        In a context, a group's score should be the log of its words' summed
        exponentials.  Its vector and bias are the tangent to that at the mean
        context, so they need no training.
        """
        mean = self.noise[:self.top] @ (self.near[:self.top] + self.far[:self.top])
        scores = self.target @ mean + self.bias
        classes = self.group_class[self.group]
        kinds, vectors, biases = [], [], []
        for kind in np.unique(classes):
            own = np.flatnonzero(classes == kind)
            for part in _alike(self.target[own].astype(float), max(GROUP, int(len(own) ** 0.5))):
                words = own[part]
                self.group[words] = len(kinds)
                high = scores[words].max()
                shares = np.exp(scores[words] - high)
                vector = shares @ self.target[words] / shares.sum()
                kinds.append(kind)
                vectors.append(vector)
                biases.append(high + np.log(shares.sum()) - vector @ mean)
        self.group_class = np.array(kinds)
        self.group_target, self.group_bias = np.array(vectors, np.float32), np.array(biases, np.float32)


def _alike(vectors: np.ndarray, most: int) -> list[np.ndarray]:
    """Deal vectors into parts of at most ``most``, by halving along the direction in which they differ most."""
    parts, done = [np.arange(len(vectors))], []
    while parts:
        part = parts.pop()
        if len(part) <= most:
            done.append(part)
            continue
        own = vectors[part] - vectors[part].mean(0)
        along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
        parts += np.array_split(part[np.argsort(along, kind="stable")], 2)
    return done


def _order(rows: np.ndarray) -> np.ndarray:
    """The stable order of row numbers below 2^32, sorted by 16 bits at a time, which numpy does in linear time."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    high = rows >> 16
    return order[np.argsort(high[order].astype(np.uint16), kind="stable")] if high.any() else order


def _log_shares(query: np.ndarray, items: np.ndarray, owners: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log probability of each item, in its context, among all items that have the same owner."""
    out = np.zeros(len(items), np.float32)
    members = np.argsort(owners, kind="stable")
    edges = np.searchsorted(owners[members], np.arange(owners.max() + 2))
    own = owners[items]
    order = _order(own)
    for asked in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
        among = members[edges[own[asked[0]]]:edges[own[asked[0]] + 1]]
        if len(among) > 1:
            vectors, plus, step = target[among], bias[among][:, None], max(1, SCORES // len(among))
            for at in range(0, len(asked), step):
                some = asked[at:at + step]
                scores = vectors @ query.take(some, 0).T
                scores += plus
                scores -= scores.max(0)
                chosen = scores[np.searchsorted(among, items[some]), np.arange(len(some))]
                out[some] = chosen - np.log(np.exp(scores, out=scores).sum(0))
    return out


def fresh_model(words: np.ndarray, word_counts: np.ndarray, class_counts: np.ndarray, class_kinds: np.ndarray,
                more: np.ndarray, more_class: np.ndarray, more_counts: np.ndarray) -> Model:
    """A model that predicts each symbol, and each word within a class, by its share of the corpus."""
    counts = np.concatenate([word_counts, class_counts, [0]]).astype(float) + 1
    noise = counts / counts.sum()
    noise[-1] = 1e-12
    noise = np.append(noise, (more_counts + 1.0) / (more_counts + 1.0).sum())
    more_mass = np.log10(np.maximum(np.bincount(more_class, more_counts + 1.0, _CLASSES), 1))
    rng = np.random.default_rng(7)
    near, far, target = (rng.normal(0, s, (len(noise), SIZE)).astype(np.float32) for s in (0.02, 0.02, 0.2))
    # One group for each class, until the vectors tell more.  The begin of a text, the last symbol, is never predicted.
    classes = np.concatenate([np.full(len(counts) - 1, _CLASSES), [_CLASSES + 1], more_class])
    kinds, group = np.unique(classes, return_inverse=True)
    return Model(words, np.log10(class_counts + class_kinds + 1.0), np.log(noise).astype(np.float32), near, far, target, noise,
                 more, more_class, more_mass, group, kinds, np.zeros((len(kinds), SIZE), np.float32), np.zeros(len(kinds), np.float32))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs: ``hash``, ``class`` (-1 for the end of a text) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            hashes, classes = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            own, first, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.record_batch([pa.array(own.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(n)],
                                   ["hash", "class", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(tokens(part.column("text"))[:2])
                if sum(len(x) for x, _ in held) > 1 << 21:
                    yield counted()
        if held:
            yield counted()

    found = texts.select("text").mapInArrow(count, "hash long, class int, n long")
    return found.groupBy("hash").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def train(texts: DataFrame, model: Model, tasks: int, rounds: int = ROUNDS, rate: float = 0.05) -> Model:
    """Train on every text once.

    In each round up to ``tasks`` tasks train on their share of the texts, and
    their parameters are averaged by the number of their tokens.
    """
    for turn in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> np.ndarray | None:
            own = Model(**{k: v.copy() for k, v in vars(shared.value).items() if k != "past"})
            seen = 0
            for batch in batches:
                for part in slices(batch, "text"):
                    hashes, classes, bounds = tokens(part.column("text"))
                    symbols = own.symbols(hashes, classes)
                    rows = own.rows(hashes, symbols)
                    near, far = own.contexts(rows, bounds)
                    own.train(near, far, symbols, rate / (1 + turn), seen)
                    inner = rows >= own.top
                    own.train(near[inner], far[inner], rows[inner], rate / (1 + turn), seen)
                    seen += len(symbols)
            return np.append(own.parameters() * seen, seen) if seen else None

        share = texts.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).select("text")
        total = summed(share.coalesce(tasks), learn, kind=np.float32)
        if total is not None:
            model.set_parameters(total[:-1] / total[-1])
    return model


def scored(documents: DataFrame, learn_from, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each whole text under the model and under plain word counts.

    Tokens are runs of anything but ASCII white space, with A-Z lowered, and one
    end for each text; a null text is an empty one.  The model learns from the
    rows for which the boolean column ``learn_from`` is true; if none is, all
    words are unseen.  Returns ``key``, ``n_tokens``, ``n_known`` (tokens that
    occur in those rows), ``train_tokens`` (their number there),
    ``base_score`` (each word by its count plus one) and ``score`` (the model's).
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                             F.coalesce(learn_from, F.lit(False)).alias("learn"))
    taught = texts.where("learn").select("id", "text")
    counts = kept(word_counts(taught), "word counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # Counts of the most frequent words go along with the model, as many as fit; rarer words are looked up by a join.
    steps = counts.groupBy("n").agg(F.count("*").alias("kinds")).orderBy(F.desc("n"))
    least, room = 1, HEAD
    for row in steps.toLocalIterator():
        room -= row["kinds"]
        if room < 0:
            least = row["n"] + 1
            break

    # The end of a text always is a symbol.
    ranked = counts.where("class >= 0").orderBy(F.desc("n"), "hash")
    frequent = ranked.limit(SYMBOLS - _CLASSES - 2).collect()
    ends = counts.where("class < 0").first()
    words = np.array([END.view(np.int64), *(r["hash"] for r in frequent)], np.int64).view(np.uint64)
    order = np.argsort(words)
    word_n = np.array([ends["n"] if ends else 0, *(r["n"] for r in frequent)])[order]
    symbols = spark.createDataFrame([(r["hash"],) for r in frequent], "hash long")
    others = counts.where("class >= 0").join(F.broadcast(symbols), "hash", "left_anti")
    class_n, class_kinds = np.zeros(_CLASSES), np.zeros(_CLASSES)
    for row in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        class_n[row["class"]], class_kinds[row["class"]] = row["n"], row["kinds"]
    inner = ranked.where(F.col("n") >= max(least, SEEN)).limit(len(frequent) + WITHIN + int(GROWTH * total ** 0.5)).toArrow()[len(frequent):]
    more = inner["hash"].to_numpy().view(np.uint64)
    by_hash = np.argsort(more)
    model = train(taught, fresh_model(words[order], word_n, class_n, class_kinds, more[by_hash],
                                      inner["class"].to_numpy()[by_hash], inner["n"].to_numpy()[by_hash]),
                  # So what tasks send grows with the corpus, as the vectors grow with its root, too.
                  max(8, int(total ** 0.5 / LEARNERS)))
    model.past = {}
    model.group_words()

    head = counts.where(F.col("n") >= least).select("hash", "n").toArrow()
    hashes, n = head["hash"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((model, hashes[order], n[order].astype(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, times = shared.value
        known, times = np.append(known, np.uint64(0)), np.append(times, 0)
        for batch in batches:
            for part in slices(batch, "text", PART):
                own, classes, bounds = tokens(part.column("text"))
                kinds, which = np.unique(own, return_inverse=True)  # looked up once each, and in order
                at = np.searchsorted(known[:-1], kinds)
                found = known[at] == kinds
                found &= at < len(known) - 1
                count, found = np.where(found, times[at], 0)[which], found[which]
                symbols = model.symbols(own, classes)
                places = model.rows(own, symbols)
                log = model.log_scores(symbols, places, *model.contexts(places, bounds)).astype(float) / np.log(10)
                share = np.log10(count + 1)
                rest = (symbols >= len(model.words)) & (places < model.top)
                log[rest] += share[rest] - model.class_mass[symbols[rest] - len(model.words)]
                rare = np.append(0, np.cumsum(~found))[bounds]
                yield pa.record_batch([
                    part.column("id"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(share, bounds[:-1])), pa.array(np.add.reduceat(log, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~found].view(np.int64)))],
                    ["id", "n_tokens", "known", "shares", "log", "rare"])

    kind = documents.select(F.col(key).alias("id")).schema["id"].dataType.simpleString()
    rows = texts.select("id", "text").mapInArrow(
        score, f"id {kind}, n_tokens long, known long, shares double, log double, rare array<long>")
    rows = kept(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    if least > 1:
        rare = rows.select("row", F.explode("rare").alias("hash")).join(counts.where(F.col("n") < least), "hash")
        rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra"))
        rows = rows.join(rare, "row", "left")
    else:
        rows = rows.withColumns({"more": F.lit(0), "extra": F.lit(0.0)})
    more, extra = F.coalesce("more", F.lit(0)), F.coalesce("extra", F.lit(0.0))
    return rows.select(
        F.col("id").alias(key), "n_tokens", (F.col("known") + more).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("shares") + extra - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        (F.col("log") + extra).alias("score"))
