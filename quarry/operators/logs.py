"""Log records pushed by many producers: fields, archive lines, hourly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as js
from quarry.functions.time import epoch_local_date, epoch_text

# Fields a log line needs; records without them are skipped.
REQUIRED_FIELDS = ["created", "levelno", "levelname", "module", "lineno", "msg"]
INFO = 20


def parse_record(payload: Column) -> Column:
    """The fields of a log payload as a struct (null when not a JSON object)."""
    v = js.parse_object(payload)
    return F.when(v.isNotNull(), F.struct(
        F.try_variant_get(v, "$.created", "double").alias("created"),
        F.try_variant_get(v, "$.levelno", "int").alias("levelno"),
        F.try_variant_get(v, "$.levelname", "string").alias("levelname"),
        F.try_variant_get(v, "$.module", "string").alias("module"),
        F.try_variant_get(v, "$.lineno", "int").alias("lineno"),
        F.try_variant_get(v, "$.msg", "string").alias("msg")))


def archive_lines(records: DataFrame, payload_col: str = "payload", min_level: int = INFO,
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept lines, skipped records) for a batch or streaming frame of records.

    A line reads ``[YYYY-MM-DD HH:MM:SS,mmm module:lineno LEVEL] msg`` in UTC+8,
    the line number right-aligned to three places; ``day`` is the UTC+8 date.
    """
    keep = keep or ["rec_id"]
    parsed = records.select(*keep, parse_record(F.col(payload_col)).alias("r"))
    complete = F.col("r").isNotNull()
    for f in REQUIRED_FIELDS:
        complete = complete & F.col(f"r.{f}").isNotNull()
    good = parsed.where(complete)
    skipped = parsed.where(~complete).select(*keep, F.lit("unparseable").alias("reason"))
    created = F.col("r.created")
    secs = F.floor(created).cast("long")
    # As decimals: the binary fraction of .488 lies just below it.
    exact = created.cast("decimal(20,6)")
    millis = F.floor((exact - F.floor(exact)) * 1000).cast("int")
    lineno = F.col("r.lineno").cast("string")
    padded = F.when(F.length(lineno) >= 3, lineno).otherwise(F.lpad(lineno, 3, " "))
    line = F.concat(F.lit("["), epoch_text(secs, millis=millis), F.lit(" "), F.col("r.module"),
                    F.lit(":"), padded, F.lit(" "), F.col("r.levelname"), F.lit("] "),
                    F.col("r.msg"))
    kept = good.where(F.col("r.levelno") >= min_level).select(
        *keep, epoch_local_date(secs).alias("day"), F.col("r.levelname").alias("levelname"),
        F.col("r.module").alias("module"), line.alias("line"))
    return kept, skipped


def extend_time_series(counts: DataFrame, keys: list[str], time_col: str, value_col: str,
                       until: Column, step_seconds: int = 3600) -> DataFrame:
    """One row per key and every step from its first point to ``until``; gaps 0.

    The spine is built per key with ``sequence`` (its size is the output size)
    and left-joined to the counts.
    """
    firsts = counts.groupBy(*keys).agg(F.min(time_col).alias("__first"))
    spine = firsts.select(*keys, F.explode(F.sequence(
        F.col("__first"), until, F.expr(f"INTERVAL {step_seconds} SECONDS"))).alias(time_col))
    out = spine.join(counts, [*keys, time_col], "left")
    return out.select(*keys, time_col, F.coalesce(F.col(value_col), F.lit(0)).cast("long")
                      .alias(value_col))


def hourly_counts(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Records per module and UTC hour (timestamps), for parseable records."""
    v = js.parse_object(F.col(payload_col))
    created = F.try_variant_get(v, "$.created", "double")
    module = F.try_variant_get(v, "$.module", "string")
    # A JSON string "123" is not a number: require the variant's own type.
    is_num = F.schema_of_variant(F.try_variant_get(v, "$.created", "variant")).isin(
        "BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT") | \
        F.schema_of_variant(F.try_variant_get(v, "$.created", "variant")).startswith("DECIMAL")
    is_str = F.schema_of_variant(F.try_variant_get(v, "$.module", "variant")) == "STRING"
    hour = F.timestamp_seconds((F.floor(created / 3600) * 3600).cast("long"))
    picked = records.select(module.alias("module"), hour.alias("hour"), is_num.alias("__n"),
                            is_str.alias("__s")).where("__n AND __s")
    return picked.groupBy("module", "hour").agg(F.count(F.lit(1)).alias("n"))
