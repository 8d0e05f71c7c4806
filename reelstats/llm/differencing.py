"""Karmarkar-Karp multiway differencing for dividing sizes into near-equal sets."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np


def divide(sizes: Sequence[int], ways: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal sizes into ``ways`` sets of near-equal sums: (set of each size, sum of each set).

    Each size starts as a partition of its own.  The two partial partitions with
    the largest imbalance are merged time and again, the fullest sets of one
    with the emptiest of the other, so that their imbalances cancel out.
    """
    if not len(sizes):
        return np.empty(0, np.int64), np.zeros(ways, np.int64)
    sums = []
    heap = []
    for i, size in enumerate(sizes):
        alone = np.zeros(ways, np.int64)
        alone[0] = size
        sums.append(alone)
        heap.append((-int(size) if ways > 1 else 0, i))
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        sums[a] = sums[b] = None
        sums.append(both[order])
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    # follow the merges back: where each partial partition's sets end up
    places = {len(sums) - 1: np.arange(ways)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        at = np.empty(ways, np.int64)
        at[order] = places.pop(node)
        places[a], places[b] = at, at[::-1]
    return np.array([places[i][0] for i in range(len(sizes))]), sums[-1]


def fill_windows(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``divide``, with the fewest sets, then one more as long as a sum exceeds ``capacity``.

    No sizes need no sets.
    """
    if not len(sizes):
        return divide(sizes, 0)
    # k sizes at most go into a set if each is over a (k + 1)th of the capacity
    large = np.asarray(sizes)
    ways = max(-(-int(large.sum()) // capacity), *(-(-int((large * (k + 1) > capacity).sum()) // k) for k in range(1, 9)))
    while True:
        places, sums = divide(sizes, ways)
        if sums.max() <= capacity:
            return places, sums
        ways += 1
