"""User functions over rows and batches, on the Arrow (pandas) path.

These are the hooks for logic that built-in expressions cannot state. Each
runs per Arrow batch inside tasks; nothing passes through the driver.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable, cols: list[str], return_type: T.DataType | str,
             name: str) -> DataFrame:
    """Add ``name`` = fn(value) (one column) or fn(row dict) (several), vectorised
    per batch through a pandas UDF."""
    if len(cols) == 1:
        @F.pandas_udf(return_type)
        def apply_one(s: pd.Series) -> pd.Series:
            return s.map(lambda v: None if v is None else fn(v))
        return df.withColumn(name, apply_one(F.col(cols[0])))

    @F.pandas_udf(return_type)
    def apply_row(frame: pd.DataFrame) -> pd.Series:
        return pd.Series([fn(r) for r in frame.to_dict("records")])
    return df.withColumn(name, apply_row(F.struct(*cols)))


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch; it may return any number of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def map_with_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str,
                    value: str, fn: Callable, return_type: T.DataType | str, name: str
                    ) -> DataFrame:
    """Add ``name`` = fn(value looked up by key, row value).

    The row count stays: of a repeated lookup key the largest value counts. Unknown and
    null keys look up null.
    """
    table = lookup.groupBy(F.col(lookup_key).alias("__lk")).agg(F.max(value).alias("__lv"))

    @F.pandas_udf(return_type)
    def apply(k: pd.Series, v: pd.Series) -> pd.Series:
        return pd.Series([fn(a, b) for a, b in zip(v, k)])
    return (df.join(table, F.col(key) == F.col("__lk"), "left")
            .withColumn(name, apply(F.col(key), F.col("__lv"))).drop("__lk", "__lv"))
