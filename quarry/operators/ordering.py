"""Dense row numbers and ranks inside groups, without one task per group.

A window ``row_number() over (partition by year order by value)`` sends each
group to a single task; with ten years of data that is ten tasks for the whole
table. Here rows are range-partitioned on (group, order) instead, so a large
group — or a value shared by a third of the rows — spreads over many
partitions. Each partition numbers its rows locally; a small table of
per-partition counts (at most partitions + groups rows) turns local positions
into positions within the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_on
from quarry.session import materialize

_PID = "__rn_pid"
_POS = "__rn_pos"


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    """Null-safe equality of ``cols`` between two aliased sides of a self-join."""
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def row_number_in_group(df: DataFrame, group_cols: list[str], order: list[Column],
                        name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group under ``order``.

    ``order`` must make the order total (end it with a unique key) for the
    numbering to be deterministic. Null group keys form their own group.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    # Without an explicit count AQE may coalesce small range partitions; they
    # stay contiguous, so partition ids still follow the sort order.
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    # Position inside the partition follows the sort order of the stage.
    tagged = (ranged
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    stats = (tagged.groupBy(_PID, *group_cols)
             .agg(F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__n")))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = stats.drop("__n")
    # stats has at most (partitions + groups) rows; AQE broadcasts it when small.
    joined = tagged.alias("t").join(
        stats.alias("s"), _null_safe_on("t", "s", [_PID, *group_cols]),
        "inner")
    out = joined.select(
        "t.*",
        (F.col("s.__before") + F.col(f"t.{_POS}") - F.col("s.__first") + 1).alias(name))
    return out.drop(_PID, _POS)


def rank_in_group(df: DataFrame, group_cols: list[str], value_col: str,
                  tiebreak: list[str], asc_name: str = "rank_asc",
                  desc_name: str = "rank_desc", total_name: str = "total") -> DataFrame:
    """Competition ranks of ``value_col`` in each group, both directions.

    ``rank_asc`` = 1 + values strictly smaller, ``rank_desc`` = 1 + values
    strictly larger, ``total`` = non-null values in the group. Null values get
    null ranks and do not count. One ascending numbering gives both: ties take
    the lowest and highest row number of their value.
    """
    if not group_cols:
        grouped = df.withColumn("__all", F.lit(0))
        out = rank_in_group(grouped, ["__all"], value_col, tiebreak, asc_name, desc_name,
                            total_name)
        return out.drop("__all")
    valued = df.where(F.col(value_col).isNotNull())
    numbered = row_number_in_group(
        valued, group_cols, [F.col(value_col).asc()] + [F.col(c).asc() for c in tiebreak],
        name="__rn")
    ties = (numbered.groupBy(*group_cols, value_col)
            .agg(F.min("__rn").alias("__lo"), F.max("__rn").alias("__hi")))
    totals = numbered.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(total_name))
    ranks = (ties.alias("k").join(totals.alias("g"),
                                  _null_safe_on("k", "g", group_cols),
                                  "inner")
             .select(*[F.col(f"k.{c}") for c in group_cols], F.col(f"k.{value_col}"),
                     F.col("k.__lo").alias(asc_name),
                     (F.col(f"g.{total_name}") - F.col("k.__hi") + 1).alias(desc_name),
                     F.col(f"g.{total_name}")))
    # One rank row per (group, value).
    side = ranks.select(*[F.col(c).alias(f"__k_{c}") for c in group_cols],
                        F.col(value_col).alias("__k_value"), asc_name, desc_name, total_name)
    out = join_on(df, side, [*group_cols, value_col],
                  [*[f"__k_{c}" for c in group_cols], "__k_value"], "left",
                  null_safe=[True] * len(group_cols) + [False])
    return out.select(*df.columns, asc_name, desc_name, total_name)
