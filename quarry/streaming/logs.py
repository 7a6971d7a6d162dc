"""Archive log records from many producers into daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.logs import archive_lines

MAX_RECORDS_PER_FILE = 100000


def start_log_archive(records: DataFrame, out_dir: str, min_level: int = 20,
                      max_records: int = MAX_RECORDS_PER_FILE, trigger: dict | None = None
                      ) -> tuple[StreamingQuery, StreamingQuery]:
    """Write formatted lines partitioned by UTC+8 day; skipped records apart.

    Both outputs use the file sink, whose commit log makes each micro-batch
    appear exactly once, also after a restart.
    """
    kept, skipped = archive_lines(records, min_level=min_level)
    trig = trigger or {"availableNow": True}
    lines = (kept.writeStream.format("parquet").partitionBy("day")
             .option("maxRecordsPerFile", max_records)
             .option("checkpointLocation", f"{out_dir}/checkpoint/lines")
             .trigger(**trig).start(f"{out_dir}/lines"))
    rejects = (skipped.writeStream.format("parquet")
               .option("checkpointLocation", f"{out_dir}/checkpoint/skipped")
               .trigger(**trig).start(f"{out_dir}/skipped"))
    return lines, rejects


def archived_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines")


def skipped_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/skipped")
