"""Values carried forward along an order, without one task for each group.

Rows are range-partitioned by group and order, so a token with a third of all transfers,
or a table without groups, spreads over many partitions. Each partition looks back within
itself; what it would need from earlier partitions comes from a table with one row for
each partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

PART = "__part"


def spread(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` stored in ranges of (group, order), numbered in column ``__part``."""
    return materialize(df.repartitionByRange(*group, *order).withColumn(PART, F.spark_partition_id()), "ranges")


def _within(group: list[str], order: list[str]) -> Window:
    return Window.partitionBy(PART, *group).orderBy(*order)


def _from_parts(rows: DataFrame, group: list[str], ends: list[Column], carried: dict[str, Column]) -> DataFrame:
    """``rows`` with columns that look at the other partitions of their group.

    ``ends`` summarise each partition's part of a group; ``carried`` are window
    expressions over these summaries, in order of the partitions.
    """
    parts = rows.groupBy(PART, *group).agg(*ends)
    return rows.join(parts.select(PART, *group, *[c.alias(name) for name, c in carried.items()]), [PART, *group])


def last_before(spread_rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` in an earlier row of the group, else null.

    ``order`` is total within a group and never null; groups are never null.
    """
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    here = F.last(value, ignorenulls=True).over(
        _within(group, order).rowsBetween(Window.unboundedPreceding, -1))
    end = F.max_by(F.struct(value), F.when(F.col(value).isNotNull(), F.struct(*order)))
    joined = _from_parts(spread_rows, group, [end.alias("__end")],
                         {"__carried": F.last("__end", ignorenulls=True).over(earlier)})
    return joined.select(*spread_rows.columns, F.coalesce(here, F.col("__carried")[value]).alias(name))


def greatest_before(spread_rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the earlier rows of the group, null for the first row."""
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    here = F.max(value).over(_within(group, order).rowsBetween(Window.unboundedPreceding, -1))
    joined = _from_parts(spread_rows, group, [F.max(value).alias("__most")],
                         {"__carried": F.max("__most").over(earlier)})
    return joined.select(*spread_rows.columns, F.greatest(here, "__carried").alias(name))


def number_and_next(spread_rows: DataFrame, group: list[str], order: list[str], value: str,
                    number: str, following: str) -> DataFrame:
    """Add each row's number in its group, from 1, and the next row's ``value``, else null.

    Only a group's first ``value`` can be null.
    """
    parts = Window.partitionBy(*group).orderBy(PART)
    joined = _from_parts(
        spread_rows, group,
        [F.count(F.lit(1)).alias("__n"), F.min_by(value, F.struct(*order)).alias("__first")],
        {"__ahead": F.coalesce(F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
         "__next": F.lead("__first").over(parts)})
    here = _within(group, order)
    return joined.select(
        *spread_rows.columns, (F.col("__ahead") + F.row_number().over(here)).cast("int").alias(number),
        F.coalesce(F.lead(value).over(here), F.col("__next")).alias(following))


def union_ranges(ranges: DataFrame, group: list[str], first: str, after: str) -> DataFrame:
    """Overlapping and adjoining ranges of each group joined: (group, ``first``, ``after``).

    A range runs from ``first`` up to, but without, ``after``; any type that Spark orders
    will do. Where a range begins beyond all earlier ones, a new joined range begins, and
    the one before ends with the greatest end so far.
    """
    rows = spread(ranges.select(*group, first, after).distinct(), group, [first, after])
    begins = greatest_before(rows, group, [first, after], after, "__ended") \
        .where(F.col("__ended").isNull() | (F.col(first) > F.col("__ended")))
    ends = number_and_next(begins, group, [first, after], "__ended", "__number", "__end")
    last = rows.groupBy(*group).agg(F.max(after).alias("__last"))
    return ends.join(last, group).select(*group, first, F.coalesce("__end", "__last").alias(after))


def as_of_join(rows: DataFrame, values: DataFrame, time: str, group: list[str], take: list[str],
               tie: list[str]) -> DataFrame:
    """``rows`` with columns ``take`` of the latest row of ``values`` at or before their time.

    Both have the columns ``time`` and ``group``; ``tie`` orders values of one time, the
    greatest being the latest. Every row stays, once for each time it occurs, with nulls
    where there is no such value or its own time or group is null. Column names of
    ``rows`` and ``take`` differ.
    """
    usable = F.col(time).isNotNull()
    for name in group:
        usable = usable & F.col(name).isNotNull()
    keys = [*group, time]
    left = rows.select(*keys, F.lit(1).alias("__side"), *[
        F.lit(None).cast(values.schema[c].dataType).alias(f"__tie_{c}") for c in tie],
        F.struct(*rows.columns).alias("__row"), F.lit(None).cast(values.select(F.struct(*take)).schema[0].dataType)
        .alias("__value"))
    right = values.where(usable).select(*keys, F.lit(0).alias("__side"), *[
        F.col(c).alias(f"__tie_{c}") for c in tie], F.lit(None).cast(left.schema["__row"].dataType).alias("__row"),
        F.struct(*take).alias("__value"))
    order = [time, "__side", *[f"__tie_{c}" for c in tie]]
    both = spread(left.where(usable).unionByName(right), group, order)
    found = last_before(both, group, order, "__value", "__found").where(F.col("__side") == 1)
    columns = ["__row.*", *[F.col("__found")[c].alias(c) for c in take]]
    return found.select(*columns).unionByName(left.where(~usable).withColumn(
        "__found", F.col("__value")).select(*columns))
