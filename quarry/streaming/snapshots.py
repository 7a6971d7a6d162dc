"""Progress snapshots emitted as clock ticks arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import schedule as sch
from quarry.streaming.batches import read_attempts, write_attempt

SNAPSHOT_COLUMNS = ["tick", "chain", "chain_label", "name", "class_field", "total", "active",
                    "stage"]


def snapshot_at(stakes: DataFrame, tick: int) -> DataFrame:
    """The summary for one tick: current progress in active hours, else what is next."""
    at = F.lit(tick).cast("long")
    if (tick % 86400) // 3600 in sch.ACTIVE_HOURS:
        out = sch.allocate_progress(stakes, at)
    else:
        out = sch.upcoming_counts(stakes, at).withColumn("class_field", F.lit(None).cast("string"))
    return out.withColumn("tick", F.col("at")).select(*SNAPSHOT_COLUMNS)


def start_snapshot_stream(ticks: DataFrame, stakes: DataFrame, out_dir: str,
                          tick_col: str = "tick", trigger: dict | None = None) -> StreamingQuery:
    """For every tick that arrives, write that tick's snapshot.

    Ticks are few per micro-batch; each one is its own snapshot, computed by a
    Spark job over the whole stakes table.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        values = sorted(r[0] for r in batch.select(tick_col).distinct().collect()
                        if r[0] is not None)
        if not values:
            return
        frames = [snapshot_at(stakes, int(t)) for t in values]
        write_attempt(reduce(DataFrame.unionByName, frames), f"{out_dir}/snapshots", batch_id)

    writer = ticks.writeStream.foreachBatch(emit).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every snapshot written so far, one attempt per micro-batch."""
    out = read_attempts(spark, f"{out_dir}/snapshots")
    return out.select(*SNAPSHOT_COLUMNS)
