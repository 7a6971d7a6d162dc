"""Database tables through JDBC: partitioned reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table, split into ``partitions`` range reads on ``partition_col``
    when given (the schema comes from the database)."""
    if partition_col:
        return spark.read.jdbc(url, table, column=partition_col, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def bulk_append(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows in batches of ``batch_size`` inserts per round trip."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append",
                                                 properties=properties or {})
