"""Joins to lookup tables, on keys of which one may hold a third of all rows.

Spark splits the partitions of such keys at run time (``spark.sql.adaptive.skewJoin``),
null keys included, and broadcasts the lookup table only where its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str],
            how: str = "inner", null_safe: list[bool] | None = None) -> DataFrame:
    """``big`` joined to ``small`` on big_keys == small_keys; ``null_safe`` marks key
    pairs compared with <=>."""
    parts = [F.col(a).eqNullSafe(F.col(b)) if safe else F.col(a) == F.col(b)
             for a, b, safe in zip(big_keys, small_keys, null_safe or [False] * len(big_keys))]
    return big.join(small, reduce(lambda x, y: x & y, parts), how)
