"""IPv6 addresses and ranges as 17-byte keys, which Spark orders like the numbers they hold.

A range runs from its first address to the one after its last; the extra byte leaves room
for the end of the address space.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 128
KEY_BYTES = BITS // 8 + 1
RANGE = T.StructType([T.StructField("first", T.BinaryType()), T.StructField("after", T.BinaryType()),
                      T.StructField("reason", T.StringType())])
BLOCKS = T.ArrayType(T.StructType([T.StructField("network", T.StringType()), T.StructField("prefix", T.IntegerType())]))


def _address(text: str) -> int:
    if "%" in text:                    # a zone holds on one machine only
        raise ValueError("bad_address")
    try:
        return int(ipaddress.IPv6Address(text))
    except ValueError:
        raise ValueError("bad_address") from None


def parse_range(text: str) -> tuple[int, int]:
    """First address and the one after the last of ``a``, ``a/m`` or ``a-b``.

    ValueError names what is wrong: bad_address, bad_mask or reversed.
    """
    if "/" in text:
        address, mask = text.split("/", 1)
        first = _address(address)
        if not (mask.isascii() and mask.isdigit() and len(mask) <= 3 and int(mask) <= BITS):
            raise ValueError("bad_mask")
        size = 1 << BITS - int(mask)
        return first - first % size, first - first % size + size
    first, dash, last = text.partition("-")
    low = _address(first)
    high = _address(last) if dash else low
    if high < low:
        raise ValueError("reversed")
    return low, high + 1


def address_text(value: int) -> str:
    """The shortest spelling: the longest run of two or more zero groups, the first if tied, as ::."""
    groups = [f"{value >> shift & 0xFFFF:x}" for shift in range(BITS - 16, -1, -16)]
    runs = [(end - start, -start) for start in range(8) for end in range(start + 2, 9)
            if set(groups[start:end]) == {"0"}]
    if not runs:
        return ":".join(groups)
    length, start = max(runs)
    return ":".join(groups[:-start]) + "::" + ":".join(groups[length - start:])


def covering_blocks(first: int, after: int) -> list[tuple[int, int]]:
    """The fewest aligned blocks (first address, prefix) that fill a range."""
    blocks = []
    while first < after:
        fits = (after - first).bit_length() - 1
        power = min(fits, (first & -first).bit_length() - 1) if first else fits
        blocks.append((first, BITS - power))
        first += 1 << power
    return blocks


@F.pandas_udf(RANGE)
def parse_ranges(lines: pd.Series) -> pd.DataFrame:
    """The range of each line, or the reason that it has none."""
    rows = []
    for line in lines:
        try:
            rows.append((*(v.to_bytes(KEY_BYTES, "big") for v in parse_range(line)), None))
        except ValueError as error:
            rows.append((None, None, str(error)))
    return pd.DataFrame(rows, columns=RANGE.names)


@F.pandas_udf(BLOCKS)
def cover_ranges(first: pd.Series, after: pd.Series) -> pd.Series:
    """The fewest blocks that fill each range."""
    return pd.Series([[{"network": f"{address_text(at)}/{prefix}", "prefix": prefix} for at, prefix in covering_blocks(
        int.from_bytes(a, "big"), int.from_bytes(b, "big"))] for a, b in zip(first, after)], dtype=object)


@F.pandas_udf(T.StringType())
def block_totals(blocks: pd.Series) -> pd.Series:
    """Addresses in (prefix, number of blocks) pairs, as decimal text."""
    return pd.Series([str(sum(int(b["n"]) << BITS - int(b["prefix"]) for b in some)) for some in blocks], dtype=object)
