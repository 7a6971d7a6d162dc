"""Load the project's Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def from_records(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A table from local rows with an explicit schema (small inputs only)."""
    return spark.createDataFrame(rows, schema)
