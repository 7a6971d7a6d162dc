"""Session set-up and the shared storage folder jobs write to.

Jobs that write tables or cut lineage use the folder named by the session's
``spark.checkpoint.dir``; on a cluster that is shared storage every executor
can reach. A default is set only when the session has none (local runs, tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: AQE re-plans joins and splits skewed
# partitions at run time; the session zone is UTC so epoch maths is stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set here only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    Every run gets its own folder, so a job never overwrites a path that
    another run (or a reader of an earlier run) still uses.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/quarry-output/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage: write the rows once as Parquet under the shared checkpoint
    folder and read them back.

    Used where a plan is read twice and must give the same rows both times
    (range partitioning samples its bounds, so a re-run could differ). One job
    computes the rows; an executor lost later re-reads files instead of
    recomputing the lineage. (An eager ``checkpoint()`` would compute the plan
    twice: once to count it, once to save it.)
    """
    spark = df.sparkSession
    path = output_dir(spark, f"materialized-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
