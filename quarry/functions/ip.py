"""IP addresses and CIDR blocks as columns.

IPv4 values are unsigned 32-bit numbers in a ``long``. A block of either
family is ``struct<family:int, hi:long, lo:long, prefix:int>``: the address
as two signed 64-bit halves (IPv4 uses ``lo`` only) and the prefix length.
IPv4 text is parsed with built-in expressions; full IPv4/IPv6 block text
(compressed IPv6, validation) goes through an Arrow-batched pandas UDF around
the standard ``ipaddress`` module, a small per-row helper.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_TYPE = T.StructType([
    T.StructField("family", T.IntegerType()),
    T.StructField("hi", T.LongType()),
    T.StructField("lo", T.LongType()),
    T.StructField("prefix", T.IntegerType()),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def octets_to_long(o1: Column, o2: Column, o3: Column, o4: Column) -> Column:
    return (o1.cast("long") * 16777216 + o2.cast("long") * 65536 + o3.cast("long") * 256
            + o4.cast("long"))


def long_to_ipv4(c) -> Column:
    """Dotted text of an unsigned 32-bit value."""
    v = _col(c).cast("long")
    return F.concat_ws(".", *[F.call_function("shiftright", v, F.lit(s)).bitwiseAND(F.lit(255))
                              .cast("string") for s in (24, 16, 8, 0)])


def block_size(prefix, bits: int = 32) -> Column:
    """2^(bits - prefix) as a long."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(bits) - _col(prefix)).cast("int"))


def _to_signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _parse_block(text: str | None, addresses_only: bool):
    if text is None:
        return None
    t = text.strip()
    if not t or any(ch.isspace() for ch in t):
        return None
    try:
        if "/" in t:
            if addresses_only:
                return None
            net = ipaddress.ip_network(t, strict=False)
            addr, prefix = int(net.network_address), net.prefixlen
            family = net.version
        else:
            ip = ipaddress.ip_address(t)
            addr, family = int(ip), ip.version
            prefix = 32 if family == 4 else 128
    except ValueError:
        return None
    if family == 4:
        return {"family": 4, "hi": 0, "lo": addr, "prefix": prefix}
    return {"family": 6, "hi": _to_signed(addr >> 64), "lo": _to_signed(addr & ((1 << 64) - 1)),
            "prefix": prefix}


@F.pandas_udf(BLOCK_TYPE)
def _block_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [_parse_block(t, False) for t in texts]
    return _frame(rows)


@F.pandas_udf(BLOCK_TYPE)
def _address_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [_parse_block(t, True) for t in texts]
    return _frame(rows)


def _frame(rows) -> pd.DataFrame:
    out = pd.DataFrame({
        "family": pd.array([r["family"] if r else None for r in rows], dtype="Int32"),
        "hi": pd.array([r["hi"] if r else None for r in rows], dtype="Int64"),
        "lo": pd.array([r["lo"] if r else None for r in rows], dtype="Int64"),
        "prefix": pd.array([r["prefix"] if r else None for r in rows], dtype="Int32"),
    })
    return out


def parse_block(c) -> Column:
    """A trimmed address or CIDR (either family, host bits cleared) as a block;
    null (all fields) when the text is not exactly one valid block."""
    return _block_udf(_col(c))


def parse_address(c) -> Column:
    """A trimmed single IPv4 or IPv6 address as a /32 or /128 block, else null."""
    return _address_udf(_col(c))


def mask_halves(hi: Column, lo: Column, family: Column, prefix: Column) -> tuple[Column, Column]:
    """The address halves with host bits cleared for ``prefix``."""
    bits = F.when(family == 4, 32).otherwise(128)
    host = bits - prefix  # host bits, 0..128
    all_ones = F.lit(-1).cast("long")
    # lo keeps its top (64 - host) bits when host < 64, else nothing.
    lo_mask = F.when(host >= 64, F.lit(0).cast("long")) \
        .otherwise(F.call_function("shiftleft", all_ones, host.cast("int")))
    hi_host = host - 64
    hi_mask = F.when(hi_host <= 0, all_ones).when(hi_host >= 64, F.lit(0).cast("long")) \
        .otherwise(F.call_function("shiftleft", all_ones, hi_host.cast("int")))
    four = family == 4
    # IPv4: only lo carries the value; masking 32-bit values in a long.
    lo4 = F.when(prefix == 0, F.lit(0).cast("long")).otherwise(
        lo.bitwiseAND(F.call_function("shiftleft", all_ones, (F.lit(32) - prefix).cast("int"))).bitwiseAND(
            F.lit(0xFFFFFFFF).cast("long")))
    return (F.when(four, F.lit(0).cast("long")).otherwise(hi.bitwiseAND(hi_mask)),
            F.when(four, lo4).otherwise(lo.bitwiseAND(lo_mask)))


def block_text(block: Column) -> Column:
    """Text of an IPv4 block 'a.b.c.d/p'."""
    return F.concat(long_to_ipv4(block["lo"]), F.lit("/"), block["prefix"].cast("string"))


# An IPv4 octet as the ipaddress module accepts it: 0-255, no leading zeros.
_V4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_V4_TEXT = rf"^{_V4_OCTET}\.{_V4_OCTET}\.{_V4_OCTET}\.{_V4_OCTET}$"
_V4_CIDR = rf"^{_V4_OCTET}\.{_V4_OCTET}\.{_V4_OCTET}\.{_V4_OCTET}/([0-9]+)$"


def parse_ipv4_block(text: Column, addresses_only: bool = False) -> Column:
    """An IPv4 address or CIDR (host bits cleared) as a block, with built-ins;
    null for anything else (IPv6 included)."""
    is_addr = text.rlike(_V4_TEXT)
    is_cidr = F.lit(False) if addresses_only else text.rlike(_V4_CIDR)
    octs = [F.regexp_extract(text, _V4_CIDR, i + 1).cast("long") for i in range(4)]
    addr_octs = [F.regexp_extract(text, _V4_TEXT, i + 1).cast("long") for i in range(4)]
    prefix_text = F.regexp_extract(text, _V4_CIDR, 5)
    prefix = F.when(is_addr, F.lit(32)).otherwise(
        F.when(F.length(prefix_text) <= 3, prefix_text.try_cast("int")))
    value = F.when(is_addr, octets_to_long(*addr_octs)).otherwise(octets_to_long(*octs))
    host = F.call_function("shiftleft", F.lit(1).cast("long"),
                           (F.lit(32) - F.coalesce(prefix, F.lit(32))).cast("int"))
    ok = is_addr | (is_cidr & prefix.isNotNull() & (prefix <= 32))
    return F.when(ok, F.struct(F.lit(4).alias("family"), F.lit(0).cast("long").alias("hi"),
                               (value - F.pmod(value, host)).alias("lo"),
                               prefix.cast("int").alias("prefix")))
