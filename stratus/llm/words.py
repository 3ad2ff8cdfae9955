"""Split Arrow text columns into hashed words with numpy, many texts at a time.

Words are runs of bytes outside a separator set.  All separators used here
are ASCII, so splitting UTF-8 bytes equals splitting characters.  Each word
gets a 64-bit hash; two words with equal text have equal hashes in every
process, and a second lane of hashes gives 128 bits where an exact grouping
rests on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# After A-Z are lowered: everything in ASCII but 0-9 and a-z.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_PIECE = 1 << 18  # bytes hashed at a time, which keeps the 8-byte temporaries small
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), np.uint64)
_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B)  # odd, 3 modulo 8


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = [_powers(b, _PIECE) for b in _BASES]
_DOWN = [_powers(pow(b, -1, 1 << 64), _PIECE) for b in _BASES]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts, in order.  ``bounds[i]:bounds[i+1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """One 64-bit hash for each word."""
        codes, up, down = _BYTE_CODES[lane], _UP[lane], _DOWN[lane]
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            first = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, first + _PIECE - 1, "right")))
            size = int(self.ends[j - 1] - first)
            if size >= _PIECE:  # a single word longer than a piece
                out[i] = self._long(i, lane)
            else:
                sums = np.zeros(size + 1, np.uint64)
                np.cumsum(codes[self.data[first:first + size]] * up[:size], out=sums[1:])
                at = self.starts[i:j] - first
                out[i:j] = (sums[self.ends[i:j] - first] - sums[at]) * down[at]
            i = j
        return mix(out)

    def _long(self, i: int, lane: int) -> np.uint64:
        total, shift = 0, 1
        for at in range(int(self.starts[i]), int(self.ends[i]), _PIECE):
            part = self.data[at:min(at + _PIECE, int(self.ends[i]))]
            total += int((_BYTE_CODES[lane][part] * _UP[lane][:len(part)]).sum(dtype=np.uint64)) * shift
            shift = shift * pow(_BASES[lane], _PIECE, 1 << 64) % (1 << 64)
        return np.uint64(total % (1 << 64))

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split(texts: pa.Array, separators: np.ndarray, lower: bool) -> Words:
    """The words of each text; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each word on; see ``whole`` for which of them are in one text."""
    out = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[k:k + len(out)]
    return mix(out)


def whole(words: Words, n: int) -> np.ndarray:
    """Positions of the words from which ``n`` words follow within the same text."""
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words))
    return np.flatnonzero(left >= n)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or one row."""
    sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
