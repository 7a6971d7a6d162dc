"""Empty tables that copy another table's shape, with their keys recorded."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEYS_METADATA = "quarry.keys"


def clone_table_schema(df: DataFrame, path: str, not_null: list[str] | None = None,
                       primary_key: list[str] | None = None,
                       unique_keys: list[list[str]] | None = None) -> DataFrame:
    """Write an empty Parquet table with ``df``'s columns and types.

    ``not_null`` columns are declared non-nullable; the primary and unique keys
    are stored in the column metadata of the written schema, so they travel
    with the table. Copies no rows. Returns the new table, read back.
    """
    not_null = set(not_null or [])
    keys = {"primary_key": primary_key or [], "unique": unique_keys or []}
    fields = []
    for f in df.schema.fields:
        meta = dict(f.metadata)
        if f.name in (primary_key or []) or any(f.name in u for u in keys["unique"]):
            meta[KEYS_METADATA] = json.dumps(keys)
        fields.append(T.StructField(f.name, f.dataType, f.name not in not_null, meta))
    schema = T.StructType(fields)
    spark = df.sparkSession
    empty = spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
    empty.write.parquet(path)
    # File reads report every column nullable; the written files keep the
    # declared nullability, and the rows read back carry the declared schema.
    return spark.createDataFrame(spark.read.schema(schema).parquet(path).rdd, schema)


def recorded_keys(df: DataFrame) -> dict:
    """The keys a cloned table carries in its column metadata."""
    for f in df.schema.fields:
        if KEYS_METADATA in f.metadata:
            return json.loads(f.metadata[KEYS_METADATA])
    return {"primary_key": [], "unique": []}
