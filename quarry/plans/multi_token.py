"""Holdings of the multi-token collection, from the logs in the chain's blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ledger as lg
from quarry.plans.chain import MULTI_TOKEN_COLLECTION, TRANSFER_BATCH_TOPIC, TRANSFER_SINGLE_TOPIC, URI_TOPIC
from quarry.session import output_dir
from quarry.sources.tables import read_table

_SIDES = [("operator", "address", True), ("from", "address", True), ("to", "address", True)]
LAYOUTS = [
    {"topic0": TRANSFER_SINGLE_TOPIC, "name": "TransferSingle",
     "inputs": [*_SIDES, ("id", "uint256", False), ("value", "uint256", False)]},
    {"topic0": TRANSFER_BATCH_TOPIC, "name": "TransferBatch",
     "inputs": [*_SIDES, ("ids", "uint256[]", False), ("values", "uint256[]", False)]},
    {"topic0": URI_TOPIC, "name": "URI", "inputs": [("value", "string", False), ("id", "uint256", True)]}]


def collection_logs(blocks: DataFrame, collection: str) -> DataFrame:
    """The complete logs of one collection in ``blocks``, each once, as first landed."""
    logs = blocks.select(F.col("number").alias("blockNumber"), F.inline("logs")).dropna()
    return lg.dedupe_logs(logs.where((F.lower("address") == collection) & ~F.exists("topics", lambda t: t.isNull())))


def multi_token_holdings_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each account holds of the collection's tokens, with each token's newest link.

    Writes the decoded logs, those set aside (``rejected``: transactionHash, logIndex and
    reason) and the holdings under ``out_dir``, and returns the holdings read back.
    """
    out_dir = out_dir or output_dir(spark, "multi_token_holdings")
    logs = collection_logs(read_table(spark, base_dir, "blocks", ["number", "logs"]), MULTI_TOKEN_COLLECTION)
    lg.multi_token_changes(lg.decode_events(logs, lg.event_layouts(spark, LAYOUTS))) \
        .write.parquet(f"{out_dir}/decoded")
    changes = spark.read.parquet(f"{out_dir}/decoded")
    changes.where("problem IS NOT NULL").select("transactionHash", "logIndex", F.col("problem").alias("reason")) \
        .write.parquet(f"{out_dir}/rejected")
    lg.multi_token_holdings(changes.where("problem IS NULL")).write.parquet(f"{out_dir}/holdings")
    return spark.read.parquet(f"{out_dir}/holdings")
