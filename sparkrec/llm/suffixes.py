"""Sort suffixes of a text by a mergesort that compares them through prefix hashes.

The common extension of two suffixes is found by binary search over hashes of their
prefixes, so a comparison takes a logarithmic number of steps, however much they share.
All comparisons of one merge step run at once as array operations.
"""

from __future__ import annotations

import numpy as np

from sparkrec.llm.textarrays import byte_prefix_hashes, powers


class Suffixes:
    """Suffixes ``data[start:start + length]``, compared by number."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.data, self.start, self.length = data, start, length
        self.prefix = byte_prefix_hashes(data)
        self.base, self.scale = self.prefix[start], powers(len(data) + 1)[1][start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of each pair."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = ((self.prefix[self.start[a] + middle] - self.base[a]) * self.scale[a]
                    == (self.prefix[self.start[b] + middle] - self.base[b]) * self.scale[b])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b (or is equal to it, where asked)."""
        shared = self.common(a, b)
        ended_a, ended_b = shared == self.length[a], shared == self.length[b]
        last = len(self.data) - 1
        less = (self.data[np.minimum(self.start[a] + shared, last)]
                < self.data[np.minimum(self.start[b] + shared, last)])
        return np.where(ended_a, ~ended_b | or_equal, ~ended_b & less)

    def order(self, group: np.ndarray) -> np.ndarray:
        """Suffix numbers sorted within each group; ``group`` is ascending."""
        n = len(group)
        order, place = np.arange(n), np.arange(n)
        first = np.searchsorted(group, group)
        end = np.searchsorted(group, group, "right")
        width, largest = 1, int((end - first).max()) if n else 0
        while width < largest:
            run = first + (place - first) // width * width
            odd = (run - first) // width % 2 == 1
            other = np.where(odd, run - width, run + width)
            # how many of the neighbouring run come before each suffix
            active = np.flatnonzero(other < end)
            low, high = other[active], np.minimum(other + width, end)[active]
            while len(at := np.flatnonzero(low < high)):
                middle = (low[at] + high[at]) >> 1
                earlier = self.before(order[middle], order[active[at]], odd[active[at]])
                low[at] = np.where(earlier, middle + 1, low[at])
                high[at] = np.where(earlier, high[at], middle)
            target = place.copy()
            target[active] += low - other[active] - np.where(odd[active], width, 0)
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, 2 * width
        return order
