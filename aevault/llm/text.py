"""Words, lines and their fingerprints over whole Arrow columns of text.

Words are runs of bytes other than the six ASCII blanks. Fingerprints are 64-bit: a
polynomial over random byte values, mixed so that every bit depends on every byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SEED = 20240229
_BYTES = np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.int64).astype(U64)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = U64(0xD6E8FEB86659FD93)
_SLICE = 1 << 19

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
LINE_ENDS = np.zeros(256, bool)
LINE_ENDS[10] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column and their n + 1 offsets; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Pieces:
    """Words or lines of a column of texts, in order: piece i of text d for first[d] <= i < first[d + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split(column, breaks: np.ndarray = BLANKS, lower: bool = False) -> Pieces:
    """The runs of bytes that are not in ``breaks``; ``lower`` maps A-Z to a-z first."""
    data, offsets = utf8(column)
    data = LOWER[data] if lower else data
    inside = ~breaks[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(starts)
    return Pieces(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def fingerprints(pieces: Pieces) -> np.ndarray:
    """A 64-bit fingerprint of each piece's bytes, computed in slices that fit the cache."""
    out = np.empty(len(pieces.start), U64)
    at = 0
    while at < len(out):
        low = pieces.start[at]
        to = max(at + 1, int(np.searchsorted(pieces.end, low + _SLICE, side="right")))
        n = int(pieces.end[to - 1] - low)
        power, inverse = _powers(n + 1)
        total = np.zeros(n + 1, U64)
        np.cumsum(_BYTES[pieces.data[low : low + n]] * power[:n], out=total[1:])
        s, e = pieces.start[at:to] - low, pieces.end[at:to] - low
        out[at:to] = (total[e] - total[s]) * inverse[s] + (e - s).astype(U64) * _STEP
        at = to
    return mix(out)


_cached: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _cached or len(_cached[0]) < n:
        size = max(n, _SLICE + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, U64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=U64))
        if n > 8 * _SLICE:  # a giant piece: do not keep its tables
            return tables[0], tables[1]
        _cached[:] = tables
    return _cached[0], _cached[1]


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each ``size`` consecutive values, and whether each lies within one text.

    The result has one entry per value; entry i covers values i to i + size - 1.
    """
    n = len(values)
    out = np.zeros(n, U64)
    for j in range(size):
        out *= _STEP
        out[: max(0, n - j)] += values[j:]
    inside = np.zeros(n, bool)
    lengths = np.diff(first)
    last = np.repeat(first[1:], lengths)
    inside[:] = np.arange(n) + size <= last
    return mix(out), inside


def runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the values from each ``start`` up to its ``end``."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(U64) * _STEP)


def shingle_sets(column, size: int = 5, lower: bool = True) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted fingerprints.

    A text of fewer words has one shingle, its whole word sequence; one without words none.
    """
    words = split(column, lower=lower)
    hashes = fingerprints(words)
    grams, inside = windows(hashes, words.first, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            whole, _ = windows(hashes[a:b], np.array([0, b - a]), int(b - a))
            out.append(mix(whole[:1] + U64(b - a)))
        else:
            out.append(np.zeros(0, U64))
    return out
