"""Owners, accounts and collections over time, from the ledger and the chain's blocks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hexcodec import ZERO_ADDRESS
from quarry.operators import ledger as lg
from quarry.plans.chain import COLLECTION_A, CUSTODIANS
from quarry.session import output_dir
from quarry.sources.tables import read_table


def owner_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequence of owners of every token in the stored ledger."""
    return lg.owner_history(read_table(spark, base_dir, "transfers"), CUSTODIANS)


OWNER_HISTORY_CTE = f"""
cust(contract, account) AS (VALUES {", ".join(
    f"('{c}', '{a}')" for c, accounts in CUSTODIANS.items() for a in accounts)}),
moves AS (SELECT lower(contract) AS contract, token_id, blockNumber AS b, logIndex AS l, id,
            lower("from") AS f, lower("to") AS t FROM transfers
          WHERE token_id IS NOT NULL AND blockNumber IS NOT NULL AND logIndex IS NOT NULL
            AND "from" IS NOT NULL AND "to" IS NOT NULL),
owned AS (SELECT *, CASE WHEN (contract, t) IN (SELECT (contract, account) FROM cust)
                     AND (contract, f) NOT IN (SELECT (contract, account) FROM cust)
                     AND f <> '{ZERO_ADDRESS}' THEN f ELSE t END AS owner FROM moves),
begun AS (SELECT * FROM (SELECT *, lag(owner) OVER (PARTITION BY contract, token_id ORDER BY b, l, id) AS before
                         FROM owned) WHERE owner IS DISTINCT FROM before),
history AS (SELECT contract, token_id, row_number() OVER w AS seq, owner, b AS from_block, l AS from_log_index,
              lead(b) OVER w AS to_block, id
            FROM begun WINDOW w AS (PARTITION BY contract, token_id ORDER BY b, l, id))"""

OWNER_HISTORY_SQL = f"""WITH {OWNER_HISTORY_CTE}
SELECT contract, token_id, CAST(seq AS INTEGER) AS seq, owner, from_block, from_log_index, to_block FROM history
"""


def account_activity_range(spark: SparkSession, base_dir: str, account: str = CUSTODIANS[COLLECTION_A][0],
                           start: datetime = datetime(2025, 9, 1), stop: datetime = datetime(2025, 10, 1),
                           first_block: int | None = None, last_block: int | None = None) -> DataFrame:
    """Transactions that touch an account between two times, or between two blocks if given."""
    blocks = read_table(spark, base_dir, "blocks", ["number", "mined_at"])
    first, last = lg.block_range(blocks, start, stop)
    return lg.account_activity_range(
        read_table(spark, base_dir, "raw_logs"), blocks, account,
        first if first_block is None else first_block, last if last_block is None else last_block)


_ACCOUNT = CUSTODIANS[COLLECTION_A][0]
ACCOUNT_ACTIVITY_RANGE_SQL = f"""
WITH r AS (SELECT min(number) FILTER (WHERE mined_at >= '2025-09-01') AS lo,
             max(number) FILTER (WHERE mined_at <= '2025-10-01') AS hi FROM blocks),
t AS (SELECT transactionHash, blockNumber, logIndex, lower(address) AS a, [x FOR x IN [
        CASE WHEN lower(address) = '{_ACCOUNT}' THEN 'emitter' END,
        CASE WHEN lower(right(topics[2], 40)) = '{_ACCOUNT[2:]}' THEN 'from' END,
        CASE WHEN lower(right(topics[3], 40)) = '{_ACCOUNT[2:]}' THEN 'to' END] IF x IS NOT NULL] AS roles
      FROM raw_logs, r WHERE blockNumber BETWEEN lo AND hi),
g AS (SELECT transactionHash, min(blockNumber) AS blockNumber, count(DISTINCT logIndex) AS n_logs,
        list_sort(list_distinct(flatten(list(roles)))) AS roles, list_sort(list_distinct(list(a))) AS contracts
      FROM t WHERE len(roles) > 0 GROUP BY 1)
SELECT transactionHash, blockNumber, mined_at, n_logs, roles, contracts
FROM g LEFT JOIN blocks ON number = blockNumber
"""


def collection_growth_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per collection and day: transfers that day, tokens in existence and their holders.

    Writes the ownerships and the report under ``out_dir`` and returns the report read back.
    """
    out_dir = out_dir or output_dir(spark, "collection_growth")
    owner_history(spark, base_dir).write.parquet(f"{out_dir}/ownerships")
    report = lg.collection_growth(
        read_table(spark, base_dir, "transfers"), spark.read.parquet(f"{out_dir}/ownerships"),
        read_table(spark, base_dir, "blocks", ["number", "mined_at"]))
    report.write.parquet(f"{out_dir}/growth")
    return spark.read.parquet(f"{out_dir}/growth")


COLLECTION_GROWTH_JOB_SQL = f"""WITH {OWNER_HISTORY_CTE},
days AS (SELECT CAST(d AS DATE) AS day, (SELECT max(number) FROM blocks WHERE mined_at <= d + INTERVAL 1 DAY) AS last_block
         FROM (SELECT unnest(generate_series(date_trunc('day', min(mined_at) - INTERVAL 1 DAY),
                                             date_trunc('day', max(mined_at)), INTERVAL 1 DAY)) AS d FROM blocks)),
reached AS (SELECT contract, day, last_block, lag(last_block) OVER (PARTITION BY contract ORDER BY day) AS before
            FROM days, (SELECT contract, min(b) AS first FROM moves GROUP BY 1) WHERE last_block >= first)
SELECT contract, day, last_block,
  (SELECT count(*) FROM moves m WHERE m.contract = r.contract AND m.b <= r.last_block
     AND (r.before IS NULL OR m.b > r.before)) AS n_transfers,
  (SELECT count(*) FROM history h WHERE h.contract = r.contract AND owner <> '{ZERO_ADDRESS}'
     AND from_block <= r.last_block AND (to_block IS NULL OR to_block > r.last_block)) AS n_tokens,
  (SELECT count(DISTINCT owner) FROM history h WHERE h.contract = r.contract AND owner <> '{ZERO_ADDRESS}'
     AND from_block <= r.last_block AND (to_block IS NULL OR to_block > r.last_block)) AS n_holders
FROM reached r
"""
