"""Texts of an Arrow batch as one run of UTF-8 bytes, without a Python object for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the end of the last.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, "i8")[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, "i8")
    whole = np.frombuffer(data, "u1") if data else np.zeros(0, "u1")
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_groups(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes, or one longer text."""
    at = 0
    while at < len(bounds) - 1:
        stop = max(int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1, at + 1)
        yield at, stop
        at = stop
