"""Sorting suffixes of a text by hashed comparisons.

Hashes of all prefixes of a text give the hash of any part of it. Two suffixes are then
compared in a few steps: a binary search over lengths finds how far they agree, and the
next byte decides. All comparisons of a merge step run at once, as arrays.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from quarry.llm.shingles import mix

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 16


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, factor, "u8")
        steps[0] = 1
        out.append(np.cumprod(steps, dtype="u8"))
    return out[0], out[1]


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data`` (bytes as an array)."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers((len(data) >> 20) + 1 << 20)
        self.data = data
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum((data.astype("u8") + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every place on."""
        found = self.sums[length:] - self.sums[:len(self.sums) - length]
        return mix(found * self.inverse[:len(found)])

    def part(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def compare(self, one: np.ndarray, two: np.ndarray, long_one: np.ndarray, long_two: np.ndarray
                ) -> np.ndarray:
        """-1, 0 or 1 for each pair of suffixes, of which only the given lengths count."""
        most = np.minimum(long_one, long_two)
        length = np.zeros(len(one), "i8")
        for power in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << power
            live = np.flatnonzero(length + step <= most)
            a, b = one[live] + length[live], two[live] + length[live]
            length[live[self.part(a, a + step) == self.part(b, b + step)]] += step
        sign = np.sign(long_one - long_two)
        differ = np.flatnonzero(length < most)
        a, b = (self.data[x[differ] + length[differ]].astype("i8") for x in (one, two))
        sign[differ] = np.sign(a - b)
        return sign


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes at ``starts``, cut to ``lengths``, within each group.

    ``group`` rises. A merge sort from below: in each step every suffix finds by binary
    search how many of the neighbouring run go before it.
    """
    order = np.arange(len(starts))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(np.append(first, len(group)))
    begin, end = np.repeat(first, size), np.repeat(first + size, size)
    width, largest = 1, size.max(initial=0)
    while width < largest:
        live = np.flatnonzero(end - begin > width)
        run = (live - begin[live]) // width
        low = np.minimum(begin[live] + (run ^ 1) * width, end[live])
        high = np.minimum(low + width, end[live])
        ahead, mine = low.copy(), order[live]
        while len(open_ := np.flatnonzero(ahead < high)):
            middle = (ahead[open_] + high[open_]) // 2
            other, own = order[middle], mine[open_]
            sign = hashes.compare(starts[other], starts[own], lengths[other], lengths[own])
            # Equal suffixes keep their order: those of the left run stay ahead.
            before = (sign < 0) | ((sign == 0) & (run[open_] % 2 == 1))
            ahead[open_] = np.where(before, middle + 1, ahead[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = begin[live] + run // 2 * 2 * width
        order[merged + (live - begin[live]) % width + ahead - low] = mine
        width *= 2
    return order


def shared_starts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it, counted on the bytes themselves."""
    shared = np.zeros(len(starts), "i8")
    for k in range(1, len(starts), BLOCK):
        some = np.arange(k, min(k + BLOCK, len(starts)))
        most = np.minimum(lengths[some], lengths[some - 1])
        for at in range(int(most.max())):
            some = some[most > at]
            most = most[most > at]
            same = data[starts[some] + at] == data[starts[some - 1] + at]
            some, most = some[same], most[same]
            shared[some] += 1
    return shared
