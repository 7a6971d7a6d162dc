"""Column helpers for typed text: years, id lists, arrays and words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Related ids in an entity row are joined by this literal.
ID_DELIMITER = "&&&"
ID_LENGTH = 32
YEAR_FLOOR = 1900


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_text(c, floor: int = YEAR_FLOOR) -> Column:
    """Integer before the first '-' after trimming spaces; null, empty,
    unparseable or earlier than ``floor`` gives ``floor``."""
    head = F.substring_index(F.trim(_col(c)), "-", 1)
    year = head.try_cast("int")
    return F.when(year.isNull() | (year < floor), F.lit(floor)).otherwise(year)


def split_tokens(c, delimiter: str = ID_DELIMITER) -> Column:
    """Split on a literal delimiter, keeping empty tokens (like ``str.split``)."""
    return F.split(_col(c), re.escape(delimiter), -1)


def split_ids(c, delimiter: str = ID_DELIMITER, length: int = ID_LENGTH) -> Column:
    """Tokens of exactly ``length`` characters, in order, repeats kept."""
    return F.filter(split_tokens(c, delimiter), lambda t: F.length(t) == length)


def id_suffixes(ids, n: int = 16) -> Column:
    """The last ``n`` characters of each id in an array."""
    return F.transform(_col(ids), lambda t: F.substring(t, -n, n))


def clean_array(c, mode: str = "blank") -> Column:
    """Null or empty elements become '' (``mode='blank'``) or are removed."""
    arr = _col(c)
    if mode == "blank":
        return F.transform(arr, lambda x: F.coalesce(x, F.lit("")))
    if mode == "remove":
        return F.filter(arr, lambda x: x.isNotNull() & (x != ""))
    raise ValueError(f"unknown mode {mode!r}")


def words(c) -> Column:
    """Lower-case words: split at every character that is not a letter or digit."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", -1), lambda w: w != "")
