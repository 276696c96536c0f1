"""Suffixes of a byte string, compared and sorted by means of prefix hashes."""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and its inverse, both modulo 2 ** 64, for i below ``size`` at least.

    The longest arrays so far are kept for each base.
    """
    if base not in POWERS or len(POWERS[base][0]) < size:
        with np.errstate(over="ignore"):
            up = np.full(size, base, np.uint64)
            down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            POWERS[base] = np.cumprod(up), np.cumprod(down)
    return POWERS[base]


class Suffixes:
    """Suffixes of ``data`` (bytes as an array), each cut off at a limit.

    The hash of any piece is a difference of two prefix hashes, so the common
    length of two suffixes is found by binary search, and comparing them takes
    a logarithmic number of steps. All methods work on whole arrays of suffixes.
    """

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        size = 1 << max(16, int(len(data)).bit_length())
        up, self.down = powers(base, size)
        self.data = np.append(data, np.uint8(0))
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.prefix[1:])

    def piece(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The polynomial hash of each piece; equal pieces have equal hashes."""
        return (self.prefix[start + length] - self.prefix[start]) * self.down[start]

    def common(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many leading bytes the suffixes at i and j share, ``most`` at most."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.piece(i, middle) == self.piece(j, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, i: np.ndarray, i_size: np.ndarray, j: np.ndarray, j_size: np.ndarray) -> np.ndarray:
        """Whether the suffix at i sorts before that at j."""
        most = np.minimum(i_size, j_size)
        n = self.common(i, j, most)
        return np.where(n < most, self.data[i + n] < self.data[j + n], i_size < j_size)

    def order(self, start: np.ndarray, size: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order of the suffixes within each group; groups are consecutive.

        A merge sort of all groups at once: each item finds its place in the run
        beside its own by binary search.
        """
        order = np.arange(len(start))
        first = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1))
        counts = np.diff(np.append(first, len(start)))
        first, end = np.repeat(first, counts), np.repeat(first + counts, counts)
        place = np.arange(len(start)) - first
        width = 1
        while width < counts.max():
            run = place // width
            right = run % 2 == 1
            low = first + np.where(right, run - 1, run + 1) * width
            high = np.minimum(low + width, end)
            low = begin = np.minimum(low, end)
            while (open_ := low < high).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + high[at]) // 2
                own, other = order[at], order[middle]
                less = self.before(start[other], size[other], start[own], size[own])
                more = self.before(start[own], size[own], start[other], size[other])
                passed = less | (right[at] & ~more)  # equal items keep their order
                low, high = low.copy(), high.copy()
                low[at[passed]] = middle[passed] + 1
                high[at[~passed]] = middle[~passed]
            to = first + run // 2 * 2 * width + place % width + (low - begin)
            merged = np.empty_like(order)
            merged[to] = order
            order, width = merged, width * 2
        return order
