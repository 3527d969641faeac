"""Word hashing over Arrow text columns, vectorised with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Every word gets a 64-bit hash from prefix sums over the UTF-8 bytes, so a
batch is hashed without a Python loop over its words.  Texts are handled in
slices of about ``SLICE_BYTES``, which bounds the working memory of a task by
the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 13
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one scrambling)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = np.full(size, _ODD), np.full(size, _ODD_INVERSE)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
            if size > SLICE_BYTES + 1:  # a single very long text: don't keep its tables
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


@dataclass(frozen=True)
class ByteHashes:
    """Running hashes of some bytes, from which every part of them has its own."""

    total: np.ndarray
    down: np.ndarray

    def between(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the parts of ``length`` bytes from ``start``."""
        return mix((self.total[start + length] - self.total[start]) * self.down[start])


def byte_hashes(data: np.ndarray) -> ByteHashes:
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return ByteHashes(total, down)


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray  # per word: its first byte
    end: np.ndarray  # per word: one past its last byte
    first: np.ndarray
    hashes: np.ndarray
    strings: ByteHashes  # for the hashes of other parts of ``data``

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """Per word: its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)



def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and int64 text bounds of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``SLICE_TEXTS`` texts and about ``SLICE_BYTES``, one text at least."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, i + SLICE_TEXTS)
        yield i, j
        i = j


def sliced_words(column: pa.Array) -> Iterator[Words]:
    """The words of a string column, slice by slice."""
    data, bounds = text_bytes(column)
    for i, j in slices(bounds):
        yield hash_words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])


def hash_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of the texts in ``data``."""
    n = len(data)
    solid = np.zeros(n + 1, bool)
    solid[:n] = ~IS_SPACE[data]
    fresh = np.zeros(n + 1, bool)  # no word runs over the start of a text
    fresh[bounds] = True
    before = np.concatenate(([False], solid[:-1]))
    start = np.flatnonzero(solid & (~before | fresh))
    end = np.flatnonzero(before & (~solid | fresh))
    strings = byte_hashes(data)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), strings.between(start, end - start), strings)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word of each.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    hashes, first, counts = words.hashes, words.first, words.counts
    text = words.texts
    place = np.arange(len(hashes)) - first[text]
    left = counts[text] - place
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    factor = np.uint64(1)
    for k in range(size):
        factor = np.uint64((int(factor) * 0xD1342543DE82EF95 + 1) % (1 << 64)) | np.uint64(1)
        part = padded[k : k + len(hashes)] * factor
        total += np.where(left > k, part, np.uint64(k + 1)) if k else part
    whole = np.flatnonzero((left >= size) | (place == 0))
    return mix(total[whole]), whole
