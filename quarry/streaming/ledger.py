"""Streaming ledger ingest and live token owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import changes as ch
from quarry.operators import ledger as lg
from quarry.streaming.batches import complete_copy, path_exists, stored_once, with_batches


def start_ledger_ingest(logs: DataFrame, stored: DataFrame, state_dir: str,
                        contracts: list[str], transfer_topic: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append decoded transfers from a stream of landed logs to the ledger, once each.

    On first start the stored ledger and each contract's saved position (its
    highest stored block) are written under ``state_dir``. Every micro-batch
    decodes its logs, keeps those of tracked contracts above the saved
    position, drops keys already in the ledger (so a replayed batch adds
    nothing) and appends the rest with fresh ids; the highest block read per
    contract is recorded as progress.
    """
    spark = logs.sparkSession
    ledger_dir = f"{state_dir}/ledger"
    from quarry.plans.ledger import saved_positions
    start_dir = stored_once(stored, f"{state_dir}/start")
    base_dir = stored_once(saved_positions(spark.read.parquet(start_dir)), f"{state_dir}/base_positions")
    key = ["transactionHash", "logIndex"]

    def ingest(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        positions = s.read.parquet(base_dir)
        current = with_batches(s, start_dir, ledger_dir)
        decoded = lg.decode_transfers(batch, contracts, transfer_topic, keep_ingested=True)
        fresh = decoded.join(F.broadcast(positions), "contract") \
            .where(F.col("blockNumber") > F.col("position")).drop("position")
        fresh = fresh.select(*[F.col(c).cast(current.schema[c].dataType) if c in current.columns
                               else F.col(c) for c in fresh.columns])
        added = ch.rows_to_insert(current, fresh, key, ["ingested_at", "blockNumber", "contract"])
        added.write.mode("append").parquet(f"{ledger_dir}/batch={batch_id}")
        read_upto = decoded.groupBy("contract").agg(F.max("blockNumber").alias("position"))
        read_upto.write.mode("append").parquet(f"{state_dir}/progress/batch={batch_id}")

    writer = logs.writeStream.foreachBatch(ingest).option(
        "checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ledger_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger the ingest stream maintains."""
    return with_batches(spark, complete_copy(spark, f"{state_dir}/start"), f"{state_dir}/ledger")


def saved_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Highest block read so far per contract (the advanced position)."""
    base = spark.read.parquet(complete_copy(spark, f"{state_dir}/base_positions"))
    if path_exists(spark, f"{state_dir}/progress"):
        read = spark.read.parquet(f"{state_dir}/progress").drop("batch")
        base = base.unionByName(read)
    return base.groupBy("contract").agg(F.max("position").alias("position"))


_LAST = ["transactionHash", "from", "to", "blockNumber", "logIndex"]


def start_owner_stream(logs: DataFrame, stored: DataFrame, state_dir: str,
                       contracts: list[str], transfer_topic: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest transfer per token as logs arrive.

    Each log key counts once: within a micro-batch the earliest landed copy
    (ties broken by content, as in batch decoding), across batches the first
    batch that saw it, and never a key the stored ledger already has. The keys
    seen so far and the per-token latest rows of every batch are kept under
    ``state_dir``; updates are written before keys, so a replayed batch either
    repeats identical updates (harmless to a maximum) or finds its keys seen.
    """
    spark = logs.sparkSession
    seen_dir, updates_dir = f"{state_dir}/seen", f"{state_dir}/updates"
    key = ["transactionHash", "logIndex"]
    start_dir = stored_once(stored.select(*key).dropna().distinct(), f"{state_dir}/start")

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        decoded = lg.decode_transfers(batch, contracts, transfer_topic)
        seen = with_batches(s, start_dir, seen_dir)
        fresh = decoded.join(seen, key, "left_anti")
        latest = fresh.groupBy("contract", "token_id").agg(
            F.max_by(F.struct(*_LAST), F.struct("blockNumber", "logIndex")).alias("last"))
        latest.write.mode("append").parquet(f"{updates_dir}/batch={batch_id}")
        fresh.select(*key).write.mode("append").parquet(f"{seen_dir}/batch={batch_id}")

    writer = logs.writeStream.foreachBatch(step).option(
        "checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def owner_state(spark: SparkSession, stored: DataFrame, state_dir: str,
                custodians: dict[str, list[str]]) -> DataFrame:
    """Current owners over the stored ledger plus everything the stream saw.

    Latest-transfer choices merge associatively, so the stored ledger's and
    the stream's latest rows combine with one more ``max_by``; repeated update
    rows from replayed batches change nothing.
    """
    base = stored.select(F.lower("contract").alias("contract"), "token_id",
                         F.struct("transactionHash", F.lower("from").alias("from"),
                                  F.lower("to").alias("to"),
                                  F.col("blockNumber").cast("long").alias("blockNumber"),
                                  "logIndex").alias("last"))
    if path_exists(spark, f"{state_dir}/updates"):
        updates = spark.read.parquet(f"{state_dir}/updates").drop("batch")
        base = base.unionByName(updates)
    last = base.groupBy("contract", "token_id").agg(
        F.max_by("last", F.struct(F.col("last.blockNumber"), F.col("last.logIndex"))).alias("l"))
    flat = last.select("contract", "token_id", F.col("l.transactionHash").alias("transactionHash"),
                       F.col("l.from").alias("from"),
                       F.col("l.to").alias("to"), F.col("l.blockNumber").alias("blockNumber"),
                       F.col("l.logIndex").alias("logIndex"))
    return lg.current_owner(flat, custodians).select(
        "contract", "token_id", "owner", F.col("last_block").cast("long").alias("last_block"),
        "last_log_index")
