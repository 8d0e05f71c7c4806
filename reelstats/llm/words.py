"""Whole-column word arithmetic on Arrow text: no Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so multi-byte characters never split.  Words are
represented by 64-bit hashes; runs of words by a hash of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Text handled at a time; bounds the working memory unless one text is larger.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95
_WORDS_AT_ONCE = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOW = _powers(_BASE, 1 << 16)
_HIGH = _powers(pow(_BASE, 1 << 16, 1 << 64), 1 << 16)
_UPPER = slice(ord("A"), ord("Z") + 1)


class Text(NamedTuple):
    """The bytes of several texts and where each text starts (one more offset than texts)."""

    data: np.ndarray
    offsets: np.ndarray


class Pieces(NamedTuple):
    """Words (or lines) of several texts: first byte, end byte, hash, and each text's first piece."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Text]:
    """The column's texts (null: empty) in order, about ``most`` bytes at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Text(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Hashes of runs of bytes in ascending order; what lies between two runs must be 0 in ``table``."""
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _WORDS_AT_ONCE):
        s = starts[a : a + _WORDS_AT_ONCE]
        to = ends[a + len(s) - 1]
        rel = s - s[0]
        within = np.arange(to - s[0]) - np.repeat(rel, np.diff(np.append(rel, to - s[0])))
        power = _LOW[within & 0xFFFF]
        if len(within) and within.max() > 0xFFFF:
            power *= _HIGH[(within >> 16) & 0xFFFF]
        hashes[a : a + len(s)] = np.add.reduceat(table[data[s[0] : to]] * power, rel)
    return mix(hashes)


def pieces(text: Text, between: bytes = SPACES, lower: bool = False) -> Pieces:
    """Runs of bytes not in ``between``, with their hashes; ``lower`` treats A-Z as a-z."""
    data, offsets = text
    inside = np.ones(256, bool)
    inside[list(between)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    table = _BYTE.copy()
    if lower:
        table[_UPPER] = table[ord("a") : ord("z") + 1]
    table[list(between)] = 0
    return Pieces(starts, ends, hash_runs(data, starts, ends, table), np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words, by the run's first word."""
    length = len(hashes) - n + 1
    if length <= 0:
        return np.empty(0, np.uint64)
    out, done, size, part = np.zeros(length, np.uint64), 0, 1, hashes
    while n:
        if n & 1:
            out = out * np.uint64(pow(_STEP, size, 1 << 64)) + part[done : done + length]
            done += size
        n >>= 1
        if n:
            part = part[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + part[size:]
            size *= 2
    return mix(out)


def run_rows(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``n`` words: (the first words of those within one text, their texts)."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(len(rows)) - before[rows] + offsets[:-1][rows], rows


def by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values made different for each row, to find equal values within a row by sorting."""
    return mix(values + mix(rows.astype(np.uint64) + np.uint64(_BASE)))


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


class WordTable:
    """Values (one number of each of ``kinds``) by word hash, for the first words added.

    Each kind of number has an array of its own, so that adding words copies one at a time.
    """

    def __init__(self, most: int, kinds: Sequence[type]):
        self.most = most
        self.keys = np.empty(0, np.uint64)
        self.values = [np.empty(0, kind) for kind in kinds]

    def find(self, keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """(each kind's values of the keys, which keys are known); the values of the others are 0."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        at = at[known]
        found = [np.zeros(len(keys), column.dtype) for column in self.values]
        for values, column in zip(found, self.values, strict=True):
            values[known] = column[at]
        return found, known

    @property
    def full(self) -> bool:
        return len(self.keys) >= self.most

    def add(self, keys: np.ndarray, values: Sequence[np.ndarray]) -> None:
        """Remember new keys, given in ascending order."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        for i, new in enumerate(values):
            self.values[i] = np.insert(self.values[i], at, new)
