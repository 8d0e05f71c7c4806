"""Counting quotient filters for phrases: lossless counters in little space.

A phrase is a run of word numbers, packed into 64-bit lanes.  A permutation that
can be undone scatters the first lane evenly.  Its upper bits, the quotient, say
where in the filter a phrase stands; only the other bits, the remainder, are
stored, with the further lanes in full.  So nothing is lost, and sorted filters
of several shards merge into one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelstats.llm.words import mix

_ODD = 0x9E3779B97F4A7C15
_ODD_TOO = 0xD1342543DE82EF95
Lanes = list[np.ndarray]


class Packing(NamedTuple):
    """Phrases of ``length`` words with numbers of ``bits`` bits."""

    bits: int
    length: int

    @property
    def per_lane(self) -> int:
        return 64 // self.bits

    @property
    def width(self) -> int:
        """Bits of the first lane."""
        return min(self.per_lane, self.length) * self.bits

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.width) - 1)

    def pack(self, numbers: np.ndarray, starts: np.ndarray) -> Lanes:
        """The phrases that begin at ``starts``, with the first lane permuted."""
        lanes: Lanes = []
        for i in range(self.length):
            word = numbers[starts + i].astype(np.uint64)
            if i % self.per_lane:
                lanes[-1] = (lanes[-1] << np.uint64(self.bits)) | word
            else:
                lanes.append(word)
        first = lanes[0]
        for other in lanes[1:]:
            first = first + mix(other)
        first = (first * np.uint64(_ODD)) & self._mask
        first ^= first >> np.uint64((self.width + 1) // 2)
        lanes[0] = (first * np.uint64(_ODD_TOO)) & self._mask
        return lanes

    def unpack(self, lanes: Lanes) -> np.ndarray:
        """The word numbers, a row for each phrase."""
        first = (lanes[0] * np.uint64(pow(_ODD_TOO, -1, 1 << 64))) & self._mask
        first ^= first >> np.uint64((self.width + 1) // 2)
        first = first * np.uint64(pow(_ODD, -1, 1 << 64))
        for other in lanes[1:]:
            first = first - mix(other)
        lanes = [first & self._mask, *lanes[1:]]
        words = []
        for i in range(self.length):
            lane, held = i // self.per_lane, min(self.per_lane, self.length - i // self.per_lane * self.per_lane)
            shift = np.uint64((held - 1 - i % self.per_lane) * self.bits)
            words.append((lanes[lane] >> shift) & np.uint64((1 << self.bits) - 1))
        return np.stack(words, axis=1)


def tally(lanes: Lanes, counts: np.ndarray | None = None) -> tuple[Lanes, np.ndarray]:
    """Distinct phrases in the order of the filter, with their counts (each one, if none are given) added up."""
    if len(lanes) == 1 and counts is None:
        lanes = [np.sort(lanes[0])]
    else:
        order = np.lexsort(lanes[::-1])
        lanes = [lane[order] for lane in lanes]
        counts = None if counts is None else counts[order]
    n = len(lanes[0])
    new = np.ones(n, bool)
    new[1:] = np.any([lane[1:] != lane[:-1] for lane in lanes], axis=0)
    first = np.flatnonzero(new)
    totals = np.diff(np.append(first, n)) if counts is None else np.add.reduceat(counts, first) if n else counts
    return [lane[first] for lane in lanes], totals.astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then their second lowest and so on, as far as any number reaches."""
    size = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _values(planes: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if planes:
        held = np.frombuffer(planes, np.uint8).reshape(-1, n)
        out[:, : len(held)] = held.T
    return out.view("<u8").reshape(n)


class Filter(NamedTuple):
    """Phrases whose first lane has the same upper bits (``part``), by quotient: run lengths, remainders, counts."""

    part: int
    size: int
    slot_bits: int
    runs: bytes
    remainders: list[bytes]
    counts: bytes


def filters(packing: Packing, lanes: Lanes, counts: np.ndarray, part_bits: int) -> list[Filter]:
    """The tallied phrases as one filter for each part that has any."""
    part_bits = min(part_bits, packing.width)
    rest = packing.width - part_bits
    out = []
    parts = lanes[0] >> np.uint64(rest) if rest < 64 else np.zeros_like(lanes[0])
    edges = np.append(np.flatnonzero(np.append(True, parts[1:] != parts[:-1])), len(parts)) if len(parts) else []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        slot_bits = min(rest, int(b - a).bit_length())
        low = np.uint64(rest - slot_bits)
        within = lanes[0][a:b] & np.uint64((1 << rest) - 1)
        slots = within >> low
        runs = np.bincount(slots.astype(np.int64), minlength=1 << slot_bits)
        remainder = within & np.uint64((1 << int(low)) - 1)
        more = [_planes(lane[a:b]) for lane in lanes[1:]]
        out.append(Filter(int(parts[a]), int(b - a), slot_bits, _planes(runs), [_planes(remainder), *more], _planes(counts[a:b])))
    return out


def read_filter(packing: Packing, held: Filter, part_bits: int) -> tuple[Lanes, np.ndarray]:
    """The phrases and counts of a filter."""
    part_bits = min(part_bits, packing.width)
    rest = packing.width - part_bits
    runs = _values(held.runs, 1 << held.slot_bits).astype(np.int64)
    slots = np.repeat(np.arange(1 << held.slot_bits, dtype=np.uint64), runs)
    first = (slots << np.uint64(rest - held.slot_bits)) | _values(held.remainders[0], held.size)
    if rest < 64:
        first |= np.uint64(held.part << rest)
    more = [_values(planes, held.size) for planes in held.remainders[1:]]
    return [first, *more], _values(held.counts, held.size).astype(np.int64)
