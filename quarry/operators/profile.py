"""Column profiles: narrowest types, null and small-domain reports, summaries.

Each profile unpivots the table into (column, value) pairs and aggregates per
column. The aggregates combine map-side, so the shuffle carries one partial
result per column and partition, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)

# Strict bounds for narrowing: a value must lie strictly inside (lo, hi).
INT_BOUNDS = [("byte", -128, 127), ("short", -32768, 32767),
              ("int", -2147483648, 2147483647)]
FLOAT32_MAX = 3.4028e38


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _clean(df: DataFrame, name: str):
    c = F.col(name)
    if not _is_floating(df.schema[name].dataType):
        return c
    # Adding zero turns -0.0 into 0.0, which equals it but differs as text.
    return F.when(~F.isnan(c), c + F.lit(0.0).cast(df.schema[name].dataType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def melt(df: DataFrame, names: list[str], value_type: str) -> DataFrame:
    """(column, value) pairs, NaN as null, values cast to one type.

    ``pos`` keeps the column's position so results can follow table order.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("column"),
                               _clean(df, n).cast(value_type).alias("value"))
                      for i, n in enumerate(names)])
    return df.select(F.inline(pairs))


def downcast_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The narrowest numeric type holding each column's observed range.

    The stored type decides the family. Columns of whole numbers pick byte, short, int or
    long under strict bounds, and keep their type if they have no value. All others pick
    float when inside the float32 range or without a value, else double. Null and NaN are
    ignored.
    """
    names = columns or numeric_columns(df)
    stats = (melt(df, names, "double").groupBy("pos", "column")
             .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    lo, hi = F.col("min_value"), F.col("max_value")
    whole = F.lit("long")
    for name, a, b in reversed(INT_BOUNDS):
        whole = F.when((lo > a) & (hi < b), F.lit(name)).otherwise(whole)
    new_type = F.when(lo.isNull() | ((lo > -FLOAT32_MAX) & (hi < FLOAT32_MAX)), "float").otherwise("double")
    for name in names:
        stored = df.schema[name].dataType
        if isinstance(stored, T.IntegralType):
            kept = stored.typeName().replace("integer", "int")
            new_type = F.when(F.col("column") == name, F.when(lo.isNull(), kept).otherwise(whole)).otherwise(new_type)
    return stats.orderBy("pos").select("column", "min_value", "max_value",
                                       new_type.alias("new_type"))


def profile_columns(df: DataFrame, max_distinct: int = 2) -> DataFrame:
    """Columns with nulls (NaN counts as null) and the values of small domains.

    Distinct values are counted exactly with a two-level aggregate: distinct
    (column, value) pairs first, then a count per column. Small domains keep
    their values, sorted by value and shown as text.
    """
    names = df.columns
    typed = {f.name: f.dataType for f in df.schema.fields}
    nulls = (melt(df, names, "string").groupBy("pos", "column")
             .agg(F.count_if(F.col("value").isNull()).alias("n_null")))
    # Per column, distinct values; numbers sort by value, text by text.
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), _clean(df, n).cast("string").alias("value"),
                               (_clean(df, n).cast("double") if isinstance(typed[n], NUMERIC_TYPES)
                                else F.lit(None).cast("double")).alias("num"))
                      for i, n in enumerate(names)])
    distinct = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                .groupBy("pos", "value").agg(F.min("num").alias("num")))
    counts = distinct.groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = nulls.join(counts, "pos", "left").withColumn(
        "n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)))
    small = out.where((F.col("n_null") > 0) | (F.col("n_distinct") <= max_distinct))
    values = (distinct.join(counts.where(F.col("n_distinct") <= max_distinct), "pos", "left_semi")
              .groupBy("pos")
              .agg(F.array_sort(F.collect_list(F.struct("num", "value"))).alias("__vals")))
    small = small.join(values, "pos", "left").withColumn(
        "small_values",
        F.when(F.col("n_distinct") <= max_distinct,
               F.coalesce(F.transform("__vals", lambda s: s["value"]),
                          F.array().cast("array<string>"))))
    return small.orderBy("pos").select("column", "n_null", "n_distinct", "small_values")


def describe_table(df: DataFrame, columns: list[str] | None = None,
                   accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles use ``percentile_approx`` (a mergeable sketch, rank error about
    1/accuracy of n), so the pass stays map-side combined at any size.
    """
    names = columns or numeric_columns(df)
    v = F.col("value")
    stats = (melt(df, names, "double").groupBy("pos", "column")
             .agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                  F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                  F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("__q"),
                  F.max(v).alias("max")))
    return stats.orderBy("pos").select(
        F.col("column").alias("metric"), "count", "mean", "std", "min",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q75"), "max")


def shortest_unique_suffix(df: DataFrame, key: str, lengths: tuple[int, ...] = (16, 24, 32)
                           ) -> DataFrame:
    """For each candidate length, whether the key's last n characters stay distinct.

    ``chosen`` is the smallest unique length, or null when none is.
    """
    keys = df.select(key).distinct()
    aggs = [F.count(F.lit(1)).alias("n_keys")]
    aggs += [F.count_distinct(F.substring(F.col(key), -n, n)).alias(f"n__{n}") for n in lengths]
    wide = keys.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("length"), F.col("n_keys").alias("n_keys"),
                              F.col(f"n__{n}").alias("n_suffixes")) for n in lengths])
    chosen = F.array_min(F.filter(F.array(*[F.struct(F.lit(n).alias("l"),
                                                    (F.col(f"n__{n}") == F.col("n_keys"))
                                                    .alias("u")) for n in lengths]),
                                  lambda s: s["u"]))["l"]
    long = wide.select(F.inline(F.transform(rows, lambda s: s.withField("chosen", chosen))))
    return (long.withColumn("unique", F.col("n_suffixes") == F.col("n_keys"))
            .select("length", "n_keys", "n_suffixes", "unique", "chosen"))
