"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions run inside Spark tasks on
the documents of one Arrow batch and never build a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes, which bounds the arrays.
BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

FACTOR = 0xD6E8FEB86659FD93
_BASE = 0x9E3779B97F4A7C15 | 5
_VALUE = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64, kept between calls."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + (1 << 18))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class Words:
    """The words of consecutive documents.

    ``data`` holds the bytes of all texts and ``offsets`` where each document
    begins; word i is ``data[starts[i]:ends[i]]``; the words of document d are
    those from ``first[d]`` up to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~SPACE[data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        full = offsets[1:] > offsets[:-1]
        before[offsets[:-1][full]] = False
        after[offsets[1:][full] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
        powers, inverse = _power_tables(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_VALUE[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def whole_windows(self, size: int) -> np.ndarray:
        """For each word, whether a window of ``size`` words from it stays in its document."""
        return np.arange(len(self.starts)) + size <= np.repeat(self.first[1:], self.counts)


def window_hashes(hashes: np.ndarray, size: int, factor: int = FACTOR) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes (one value per start, windows cut at the end left out)."""
    n = max(len(hashes) - size + 1, 0)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(factor)
        out += hashes[k : n + k]
    return mix(out)


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of the texts in blocks of whole documents: (number of the first document, words). Nulls count as empty."""
    at = 0
    for piece in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(piece):
            continue
        piece = pc.fill_null(piece, "").cast(pa.large_string())
        _, offsets, data = piece.buffers()
        offsets = np.frombuffer(offsets, np.int64)[piece.offset : piece.offset + len(piece) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(piece):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, side="right")) - 1)
            part = data[offsets[begin] : offsets[end]]
            yield at + begin, Words(LOWER[part] if lower else part, offsets[begin : end + 1] - offsets[begin])
            begin = end
        at += len(piece)


def sum_by_document(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of one value per word over each document."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[words.first[1:]] - total[words.first[:-1]]


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + size, n_words), -1)
    return np.cumsum(edge[:-1]) > 0
