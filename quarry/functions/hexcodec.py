"""Hex words and addresses as they appear in chain event logs.

A topic is a 32-byte word written as '0x' + 64 hex digits; addresses and
small integers are left-padded into it. Values up to 128 bits are rebuilt as
``decimal(38,0)`` from two 64-bit halves (``conv`` stops at 64 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x" + "0" * 40
TWO_POW_64 = 18446744073709551616


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_to_address(c) -> Column:
    """'0x' + the last 40 hex digits of a word, lower-case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(_col(c), -40, 40)))


def address_to_word(address: str) -> str:
    """Left-pad a '0x' address into a 32-byte topic word (lower-case)."""
    return "0x" + address.lower()[2:].rjust(64, "0")


def _digits(c) -> Column:
    """Hex digits without '0x' and without leading zeros ('' for zero)."""
    body = F.regexp_replace(F.lower(_col(c)), "^0x", "")
    return F.regexp_replace(body, "^0+", "")


def hex_to_decimal(c) -> Column:
    """An unsigned hex value as ``decimal(38,0)``; null when it does not fit
    (at or above 10^38) or is not hex."""
    d = _digits(c)
    padded = F.lpad(d, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(38,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(str(TWO_POW_64)).cast("decimal(38,0)")), lo)
    ok = (F.length(d) <= 32) & d.rlike("^[0-9a-f]*$")
    return F.when(ok, value)


def hex_to_long(c) -> Column:
    """An unsigned hex value that fits 63 bits as a long, else null."""
    d = _digits(c)
    return F.when((F.length(d) <= 15) & d.rlike("^[0-9a-f]*$"),
                  F.coalesce(F.conv(F.when(d == "", "0").otherwise(d), 16, 10).cast("long"),
                             F.lit(0).cast("long")))


def topic(c, i: int) -> Column:
    """topics[i] (0-based), null when absent."""
    return F.try_element_at(_col(c), F.lit(i + 1))
