"""Union of integer intervals per group, with bounded work per task.

The value space is cut into fixed buckets of 2^bucket_bits values. Each
interval is clipped into the buckets it spans, and the pieces of one
(group, bucket) are merged with window functions: a window partition holds
only the distinct pieces inside one bucket, so a group holding a third of all
intervals still spreads over as many tasks as it has buckets. Merged pieces
that touch a bucket edge (at most two per bucket) are then chained across
buckets per group; all other pieces are already final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^20 values per bucket: for IPv4 that is 4096 buckets of a /12 each.
DEFAULT_BUCKET_BITS = 20


def _merge(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent (lo, hi) rows within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    prev = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    start = (prev.isNull() | (F.col("lo") > prev + 1)).cast("int")
    marked = df.withColumn("__start", start)
    island = F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("__island", island).groupBy(*keys, "__island")
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("__island"))


def union_intervals(df: DataFrame, group: str, lo: str = "lo", hi: str = "hi",
                    bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Merge overlapping and adjacent [lo, hi] intervals (inclusive) per group.

    Returns (group, lo, hi) of the maximal merged intervals; null bounds are
    ignored. Values must be non-negative.
    """
    size = 1 << bucket_bits
    base = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.col(group).alias("g"), F.col(lo).cast("long").alias("lo"),
        F.col(hi).cast("long").alias("hi"))
    first_b = F.floor(F.col("lo") / size).cast("long")
    last_b = F.floor(F.col("hi") / size).cast("long")
    pieces = base.select("g", "lo", "hi", F.explode(F.sequence(first_b, last_b)).alias("b")) \
        .select("g", "b", F.greatest("lo", F.col("b") * size).alias("lo"),
                F.least("hi", (F.col("b") + 1) * size - 1).alias("hi")).distinct()
    merged = _merge(pieces, ["g", "b"])
    touches = (F.col("lo") == F.col("b") * size) | (F.col("hi") == (F.col("b") + 1) * size - 1)
    inner = merged.where(~touches).select("g", "lo", "hi")
    # At most two edge pieces per bucket and group: a small window per group.
    chained = _merge(merged.where(touches).select("g", "lo", "hi"), ["g"])
    return inner.unionByName(chained).select(F.col("g").alias(group), "lo", "hi")
