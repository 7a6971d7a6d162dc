"""Event data in the chain's standard argument encoding, read back as text.

Arguments lie one after another in 32-byte words. One of varying size (text, bytes,
lists, or groups that hold such) has an offset in its place and follows further on.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = 32
_LIST = re.compile(r"(.+)\[(\d*)\]$")
# A value of one word: address, truth value, number or bytes of a fixed size.
SINGLE = re.compile(r"(address|bool|u?int\d*|bytes\d+)$")


def members(kinds: str) -> list[str]:
    """The types in a comma-separated list, in which groups stand in brackets."""
    out, depth = [""], 0
    for char in kinds:
        depth += (char == "(") - (char == ")")
        if char == "," and not depth:
            out.append("")
        else:
            out[-1] += char
    return [kind for kind in out if kind]


def _fixed_size(kind: str) -> int | None:
    """Bytes that a value takes in place; None if its size varies."""
    many = _LIST.match(kind)
    if many:
        size = _fixed_size(many[1])
        return None if size is None or not many[2] else int(many[2]) * size
    if kind.startswith("("):
        sizes = [_fixed_size(k) for k in members(kind[1:-1])]
        return None if None in sizes else sum(sizes)
    return WORD if SINGLE.match(kind) else None


def _number(data: bytes, at: int) -> int:
    if at + WORD > len(data):
        raise ValueError("short_data")
    return int.from_bytes(data[at:at + WORD], "big")


def _value(kind: str, data: bytes, at: int):
    many = _LIST.match(kind)
    if many:
        count = int(many[2]) if many[2] else _number(data, at)
        if count * WORD > len(data):
            raise ValueError("short_data")
        return _values([many[1]] * count, data, at if many[2] else at + WORD)
    if kind.startswith("("):
        return _values(members(kind[1:-1]), data, at)
    number = _number(data, at)
    if kind in ("string", "bytes"):
        found = data[at + WORD:at + WORD + number]
        if len(found) < number:
            raise ValueError("short_data")
        return found.decode() if kind == "string" else "0x" + found.hex()
    if not SINGLE.match(kind):
        raise ValueError("unknown_type")
    if kind == "bool":
        return number != 0
    if kind.startswith("int") and number >> 255:
        return number - (1 << 256)
    if kind.startswith(("int", "uint")):
        return number
    word = data[at:at + WORD]
    return "0x" + (word[12:] if kind == "address" else word[:int(kind[5:])]).hex()


def _values(kinds: list[str], data: bytes, start: int) -> list:
    out, at = [], start
    for kind in kinds:
        size = _fixed_size(kind)
        out.append(_value(kind, data, at if size is not None else start + _number(data, at)))
        at += WORD if size is None else size
    return out


def argument_texts(kinds: str, data: str) -> list[str]:
    """Each argument as text, lists and groups as JSON; ValueError names what is wrong."""
    try:
        raw = bytes.fromhex(data.removeprefix("0x"))
    except ValueError:
        raise ValueError("bad_hex") from None
    try:
        found = _values(members(kinds), raw, 0)
    except UnicodeDecodeError:
        raise ValueError("bad_text") from None
    return [value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            for value in found]


DECODED = T.StructType([T.StructField("texts", T.ArrayType(T.StringType())),
                        T.StructField("problem", T.StringType())])


@F.pandas_udf(DECODED)
def decode_arguments(kinds: pd.Series, data: pd.Series) -> pd.DataFrame:
    """Texts of the arguments, or the problem that kept them from being read."""
    texts, problems = [], []
    for kind, value in zip(kinds, data):
        try:
            texts.append(None if kind is None else argument_texts(kind, value or ""))
            problems.append(None)
        except ValueError as error:
            texts.append(None)
            problems.append(str(error))
    return pd.DataFrame({"texts": texts, "problem": problems})
