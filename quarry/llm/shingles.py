"""Hashes of word shingles for many texts at once, with numpy.

Texts are joined to one byte buffer, cut at ASCII white space and hashed without a
Python loop over words. Only the letters A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PIECE_BYTES = 1 << 20     # texts hashed together
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\n\x0b\f\r")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.concatenate(
        [np.ones(1, "u8"), np.full(size, b, "u8")])) for b in (_BASE, inverse))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every word in a buffer that ends with white space.

    Prefix sums of byte * base ** position give the polynomial hash of each word as
    one difference; the power of its start is divided out.
    """
    raw = np.frombuffer(data, np.uint8)
    size = 1 << max(20, len(raw).bit_length())
    power, inverse = _powers(size)
    blank = _BLANK[raw]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((raw + np.uint64(1)) * power[:len(raw)], dtype="u8")
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return starts, mix((sums[ends - 1] - before) * inverse[starts])


def _grouped(texts: list[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(group[-1])
        if size >= PIECE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def shingle_sets(texts: list[str | None], size: int) -> Iterator[list[np.ndarray]]:
    """The distinct shingle hashes of each text, in lists that cover all texts in order.

    A text with fewer words than ``size`` has one shingle of all its words, and
    none without words.
    """
    for group in _grouped(texts):
        starts, words = word_hashes(b"\n".join([*group, b""]))
        limits = np.cumsum([0] + [len(g) + 1 for g in group])
        bounds = np.searchsorted(starts, limits)
        runs = np.zeros(max(len(words) - size + 1, 0), "u8")
        for k in range(size):
            runs = runs * np.uint64(_BASE) + words[k:k + len(runs)]
        runs = mix(runs)
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                own = np.sort(runs[a:b - size + 1])     # np.unique hashes, which takes longer
                sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
            else:
                short = np.array([b - a], "u8")[:b - a]
                for k in range(a, b):
                    short = short * np.uint64(_BASE) + words[k:k + 1]
                sets.append(mix(short))
        yield sets
