"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure. Each run writes a new attempt
folder; readers keep one attempt per batch, so nothing is deleted and nothing
is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_attempt(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_attempts(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All batches under ``root``, one attempt each (the first by name)."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        every = reader.parquet(root) if schema is None else \
            spark.read.option("basePath", root).parquet(root)
    except AnalysisException:
        return None
    if "attempt" not in every.columns:
        return every
    chosen = every.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return every.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


def complete_copy(spark: SparkSession, root: str) -> str:
    """The first folder under ``root`` with a success mark, or else the first unused name."""
    number = 0
    while path_exists(spark, f"{root}/copy-{number}") and not path_exists(spark, f"{root}/copy-{number}/_SUCCESS"):
        number += 1
    return f"{root}/copy-{number}"


def stored_once(df: DataFrame, root: str) -> str:
    """The folder under ``root`` that holds a complete copy of ``df``, written by the first call.

    A copy that was stopped halfway has no success mark: it stays aside and another is made.
    """
    path = complete_copy(df.sparkSession, root)
    if not path_exists(df.sparkSession, path):
        df.write.parquet(path)
    return path


def with_batches(spark: SparkSession, start: str, batches: str) -> DataFrame:
    """The rows of ``start`` and of every batch written since."""
    first = spark.read.parquet(start)
    if not path_exists(spark, batches):
        return first
    return first.unionByName(spark.read.schema(first.schema).parquet(batches).select(first.columns))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
