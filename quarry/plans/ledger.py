"""Ledger jobs: landed chain logs, the stored transfer ledger and token state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hexcodec import ZERO_ADDRESS, address_to_word
from quarry.operators import changes as ch
from quarry.operators import ledger as lg
from quarry.plans.chain import APPROVAL_FOR_ALL_TOPIC, APPROVAL_TOPIC, COLLECTION_A, \
    COLLECTION_B, CUSTODIANS, TRANSFER_TOPIC
from quarry.session import output_dir
from quarry.sources.tables import read_table

TRACKED = [COLLECTION_A, COLLECTION_B]
TOKEN_KEY = ["contract", "token_id"]
TRANSFER_COLUMNS = ["id", "contract", "transactionHash", "logIndex", "event", "transactionIndex",
                    "blockNumber", "from", "to", "token_id"]


def _write_read(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    path = output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current owner of every token in the stored ledger."""
    return lg.current_owner(read_table(spark, base_dir, "transfers"), CUSTODIANS)


def decode_transfer_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed Transfer logs of the tracked collections as typed ledger rows."""
    logs = read_table(spark, base_dir, "raw_logs")
    return lg.decode_transfers(logs, TRACKED, TRANSFER_TOPIC).select(
        "contract", "transactionHash", "logIndex", "transactionIndex", "blockNumber", "event",
        "from", "to", "token_id")


def _sql_const(name: str) -> str:
    return "'" + name + "'"


_DECODED_CTE = f"""
WITH d AS (
  SELECT lower(address) AS contract, transactionHash, logIndex, transactionIndex, blockNumber,
         'Transfer' AS event, '0x' || lower(right(topics[2], 40)) AS "from",
         '0x' || lower(right(topics[3], 40)) AS "to",
         CAST(('0x' || right(topics[4], 15))::BIGINT AS INTEGER) AS token_id, ingested_at,
         row_number() OVER (PARTITION BY transactionHash, logIndex ORDER BY ingested_at, lower(address), blockNumber, transactionIndex, data, topics) AS k
  FROM raw_logs
  WHERE lower(address) IN ({_sql_const(COLLECTION_A)}, {_sql_const(COLLECTION_B)})
    AND len(topics) = 4 AND lower(topics[1]) = {_sql_const(TRANSFER_TOPIC)}),
dec AS (SELECT * EXCLUDE (k) FROM d WHERE k = 1)
"""

DECODE_TRANSFER_EVENTS_SQL = _DECODED_CTE + """
SELECT contract, transactionHash, logIndex, transactionIndex, blockNumber, event, "from", "to", token_id
FROM dec
"""


def normalize_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed logs once each, lower-cased, topics split into columns."""
    return lg.normalize_logs(read_table(spark, base_dir, "raw_logs"))


NORMALIZE_LOG_FIELDS_SQL = """
SELECT transactionHash, logIndex, lower(address) AS address, lower(topics[1]) AS topic0,
  lower(topics[2]) AS topic1, lower(topics[3]) AS topic2, lower(topics[4]) AS topic3,
  CAST(len(topics) AS INTEGER) AS n_topics, lower(data) AS data,
  CAST((length(data) - 2) // 2 AS INTEGER) AS data_bytes, blockNumber, first_ingested_at, copies
FROM (SELECT *, min(ingested_at) OVER w AS first_ingested_at, count(*) OVER w AS copies,
        row_number() OVER (w ORDER BY ingested_at, lower(address), blockNumber, transactionIndex,
                           data, topics) AS k
      FROM raw_logs WINDOW w AS (PARTITION BY transactionHash, logIndex)) WHERE k = 1
"""


def scan_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer logs of both collections in the middle half of the block range."""
    logs = read_table(spark, base_dir, "raw_logs")
    lo_all, hi_all = logs.agg(F.min("blockNumber"), F.max("blockNumber")).first()
    if lo_all is None:
        return logs
    span = hi_all - lo_all
    lo, hi = lo_all + span // 4, lo_all + 3 * span // 4
    return lg.scan_logs(logs, TRACKED, lo, hi, TRANSFER_TOPIC)


SCAN_LOGS_SQL = f"""
WITH b AS (SELECT min(blockNumber) AS mn, max(blockNumber) AS mx FROM raw_logs),
r AS (SELECT mn + (mx - mn) // 4 AS lo, mn + 3 * (mx - mn) // 4 AS hi FROM b),
s AS (SELECT l.*, row_number() OVER (PARTITION BY transactionHash, logIndex ORDER BY ingested_at, lower(address), blockNumber, transactionIndex, data, topics) AS k
      FROM raw_logs l, r
      WHERE lower(address) IN ({_sql_const(COLLECTION_A)}, {_sql_const(COLLECTION_B)})
        AND blockNumber BETWEEN r.lo AND r.hi AND lower(topics[1]) = {_sql_const(TRANSFER_TOPIC)})
SELECT lower(address) AS address, topics, data, blockNumber, transactionHash, transactionIndex,
       logIndex, ingested_at FROM s WHERE k = 1
"""


def current_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner of each token from its latest stored transfer, through custody."""
    return owners(spark, base_dir)


def _custody_sql() -> str:
    rows = ", ".join(f"('{c}', '{a}')" for c, accts in CUSTODIANS.items() for a in accts)
    return f"cust(contract, account) AS (VALUES {rows})"


CURRENT_OWNER_CTE = f"""
{_custody_sql()},
lt AS (SELECT contract, token_id,
         struct_pack(f := lower("from"), t := lower("to"), b := blockNumber, l := logIndex) AS x
       FROM (SELECT *, lower(contract) AS contract, row_number() OVER (
               PARTITION BY lower(contract), token_id
               ORDER BY blockNumber DESC NULLS LAST, logIndex DESC NULLS LAST, id DESC) AS k
             FROM transfers) WHERE k = 1),
co AS (SELECT contract, token_id,
         CASE WHEN EXISTS (SELECT 1 FROM cust c WHERE c.contract = lt.contract AND c.account = x.t)
               AND NOT EXISTS (SELECT 1 FROM cust c WHERE c.contract = lt.contract AND c.account = x.f)
               AND x.f IS NOT NULL AND x.f <> '{ZERO_ADDRESS}'
              THEN x.f ELSE x.t END AS owner,
         x.b AS last_block, x.l AS last_log_index FROM lt)
"""

CURRENT_OWNER_SQL = "WITH " + CURRENT_OWNER_CTE + "SELECT * FROM co"


def collection_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection: minted, transfers, holders, burned and first block."""
    transfers = read_table(spark, base_dir, "transfers")
    return lg.collection_stats(transfers, lg.current_owner(transfers, CUSTODIANS))


COLLECTION_STATS_SQL = "WITH " + CURRENT_OWNER_CTE + f""",
b AS (SELECT lower(contract) AS contract,
        count(DISTINCT CASE WHEN lower("from") = '{ZERO_ADDRESS}' THEN token_id END) AS minted,
        count(*) AS n_transfers, min(blockNumber) AS first_block FROM transfers GROUP BY 1),
o AS (SELECT contract, count(DISTINCT CASE WHEN owner <> '{ZERO_ADDRESS}' THEN owner END) AS holders,
        count(*) FILTER (WHERE owner = '{ZERO_ADDRESS}') AS burned FROM co GROUP BY 1)
SELECT b.contract, minted, n_transfers, coalesce(holders, 0) AS holders, coalesce(burned, 0) AS burned,
       first_block FROM b LEFT JOIN o USING (contract)
"""


def holder_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders of each collection with the ids and names of their tokens."""
    return lg.holder_inventory(owners(spark, base_dir), read_table(spark, base_dir, "tokens"))


HOLDER_INVENTORY_SQL = "WITH " + CURRENT_OWNER_CTE + f""",
n AS (SELECT lower(contract) AS contract, token_id, name FROM tokens),
h AS (SELECT co.contract, co.owner, co.token_id, n.name FROM co LEFT JOIN n USING (contract, token_id)
      WHERE co.owner <> '{ZERO_ADDRESS}')
SELECT contract, owner, count(*) AS n_tokens,
  list(token_id ORDER BY token_id NULLS LAST, name NULLS FIRST) AS token_ids,
  list(name ORDER BY token_id NULLS LAST, name NULLS FIRST) AS names
FROM h GROUP BY contract, owner
"""


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net fungible token flow per account and contract over the landed logs."""
    return lg.account_balances(read_table(spark, base_dir, "raw_logs"), TRANSFER_TOPIC)


_AMOUNT_SQL = """
  CASE WHEN length(ltrim(substr(lower(data), 3), '0')) <= 32 THEN
    (('0x' || substr(lpad(ltrim(substr(lower(data), 3), '0'), 32, '0'), 1, 16))::UBIGINT::DOUBLE * 18446744073709551616.0
     + ('0x' || substr(lpad(ltrim(substr(lower(data), 3), '0'), 32, '0'), 17, 16))::UBIGINT::DOUBLE) END"""

_AMOUNT_EXACT_SQL = """
  (('0x' || substr(lpad(ltrim(substr(lower(data), 3), '0'), 32, '0'), 1, 16))::UBIGINT::HUGEINT * 18446744073709551616::HUGEINT
   + ('0x' || substr(lpad(ltrim(substr(lower(data), 3), '0'), 32, '0'), 17, 16))::UBIGINT::HUGEINT)"""

ACCOUNT_BALANCES_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transactionHash, logIndex ORDER BY ingested_at, lower(address), blockNumber, transactionIndex, data, topics) AS k FROM raw_logs)
           WHERE k = 1 AND len(topics) = 3 AND lower(topics[1]) = '{TRANSFER_TOPIC}'),
a AS (SELECT lower(address) AS contract, topics, {_AMOUNT_SQL} AS approx, data FROM l),
b AS (SELECT contract, topics, approx IS NOT NULL AND approx < 1e38 AS ok,
        CASE WHEN approx IS NOT NULL AND approx < 1e38 THEN {_AMOUNT_EXACT_SQL} END AS amount FROM a),
p AS (SELECT *, lower(right(topics[3], 40)) AS t, lower(right(topics[2], 40)) AS f FROM b),
legs AS (SELECT contract, '0x' || t AS account, CASE WHEN t = f THEN 0 ELSE amount END AS delta, ok FROM p
         UNION ALL
         SELECT contract, '0x' || f, -amount, ok FROM p WHERE t <> f)
SELECT contract, account, CAST(coalesce(sum(CASE WHEN ok THEN delta END), 0) AS DECIMAL(38,0)) AS balance,
       count(*) AS n_logs, count(*) FILTER (WHERE NOT ok) AS skipped
FROM legs WHERE account <> '{ZERO_ADDRESS}' GROUP BY contract, account
"""


def account_activity(spark: SparkSession, base_dir: str,
                     account: str = CUSTODIANS[COLLECTION_A][0]) -> DataFrame:
    """Landed logs touching one account, grouped by transaction."""
    return lg.account_activity(read_table(spark, base_dir, "raw_logs"), account) \
        .select("transactionHash", "blockNumber", "n_logs", "roles", "contracts")


ACCOUNT_ACTIVITY_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transactionHash, logIndex ORDER BY ingested_at, lower(address), blockNumber, transactionIndex, data, topics) AS k FROM raw_logs) WHERE k = 1),
t AS (SELECT transactionHash, blockNumber, lower(address) AS a,
        lower(address) = '{CUSTODIANS[COLLECTION_A][0]}' AS em,
        coalesce(ends_with(lower(topics[2]), '{CUSTODIANS[COLLECTION_A][0][2:]}'), false) AS fr,
        coalesce(ends_with(lower(topics[3]), '{CUSTODIANS[COLLECTION_A][0][2:]}'), false) AS tt
      FROM l)
SELECT transactionHash, max(blockNumber) AS blockNumber, count(*) AS n_logs,
  list_sort(list_distinct(flatten(list([x FOR x IN [CASE WHEN em THEN 'emitter' END,
       CASE WHEN fr THEN 'from' END, CASE WHEN tt THEN 'to' END] IF x IS NOT NULL])))) AS roles,
  list_sort(list_distinct(list(a))) AS contracts
FROM t WHERE em OR fr OR tt GROUP BY transactionHash
"""


def last_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stored transfer of every token in the token table."""
    tokens = read_table(spark, base_dir, "tokens").select(
        F.lower("contract").alias("contract"), "token_id")
    last = lg.latest_transfer(read_table(spark, base_dir, "transfers"))
    return tokens.join(last, TOKEN_KEY, "left").select(
        "contract", "token_id", "transactionHash", "blockNumber",
        F.lower("from").alias("from"), F.lower("to").alias("to"))


LAST_TRANSFER_SQL = """
WITH lt AS (SELECT contract, token_id,
         struct_pack(h := transactionHash, b := blockNumber, f := lower("from"), t := lower("to")) AS x
       FROM (SELECT *, lower(contract) AS contract, row_number() OVER (
               PARTITION BY lower(contract), token_id
               ORDER BY blockNumber DESC NULLS LAST, logIndex DESC NULLS LAST, id DESC) AS k
             FROM transfers) WHERE k = 1)
SELECT lower(k.contract) AS contract, k.token_id, x.h AS transactionHash, x.b AS blockNumber,
       x.f AS "from", x.t AS "to"
FROM tokens k LEFT JOIN lt ON lt.contract = lower(k.contract) AND lt.token_id = k.token_id
"""


def first_metadata_per_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first metadata fetch of each token, and how many fetches it had."""
    m = read_table(spark, base_dir, "token_metadata").withColumn("contract", F.lower("contract"))
    order = F.struct(F.col("fetched_at").isNull(), "fetched_at", F.col("uri").isNull(), "uri")
    return (m.groupBy(*TOKEN_KEY)
            .agg(F.min_by(F.struct("uri", "fetched_at"), order).alias("__r"),
                 F.count(F.lit(1)).alias("n_fetches"))
            .select(*TOKEN_KEY, "__r.uri", "__r.fetched_at", "n_fetches"))


FIRST_METADATA_PER_TOKEN_SQL = """
SELECT contract, token_id, uri, fetched_at, n_fetches FROM (
  SELECT lower(contract) AS contract, token_id, uri, fetched_at,
    count(*) OVER (PARTITION BY lower(contract), token_id) AS n_fetches,
    row_number() OVER (PARTITION BY lower(contract), token_id
                       ORDER BY fetched_at ASC NULLS LAST, uri ASC NULLS LAST) AS k
  FROM token_metadata) WHERE k = 1
"""


def new_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens in the ledger that the token table does not have yet."""
    seen = read_table(spark, base_dir, "transfers").select(
        F.lower("contract").alias("contract"), "token_id").where(F.col("token_id").isNotNull())
    known = read_table(spark, base_dir, "tokens").select(
        F.lower("contract").alias("contract"), "token_id")
    return seen.subtract(known)


NEW_TOKEN_IDS_SQL = """
SELECT lower(contract) AS contract, token_id FROM transfers WHERE token_id IS NOT NULL
EXCEPT SELECT lower(contract), token_id FROM tokens
"""


def topic_array_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed logs whose topics hold all of one set or any of another."""
    logs = read_table(spark, base_dir, "raw_logs")
    need_all = [TRANSFER_TOPIC, address_to_word(CUSTODIANS[COLLECTION_A][0])]
    need_any = [address_to_word(a) for accts in CUSTODIANS.values() for a in accts]
    topics = F.transform("topics", lambda x: F.lower(x))
    has_all = F.forall(F.array(*[F.lit(v) for v in need_all]),
                       lambda v: F.array_contains(topics, v))
    has_any = F.arrays_overlap(topics, F.array(*[F.lit(v) for v in need_any]))
    has_any = F.coalesce(has_any, F.lit(False))
    return logs.select("transactionHash", "logIndex", "ingested_at",
                       has_all.alias("has_all"), has_any.alias("has_any")) \
        .where(F.col("has_all") | F.col("has_any"))


def _topic_sets_sql() -> str:
    need_all = [TRANSFER_TOPIC, address_to_word(CUSTODIANS[COLLECTION_A][0])]
    need_any = [address_to_word(a) for accts in CUSTODIANS.values() for a in accts]
    def lst(xs):
        return "[" + ", ".join(f"'{x}'" for x in xs) + "]"
    return f"""
SELECT * FROM (SELECT transactionHash, logIndex, ingested_at,
  list_has_all(list_transform(topics, lambda x: lower(x)), {lst(need_all)}) AS has_all,
  coalesce(list_has_any(list_transform(topics, lambda x: lower(x)), {lst(need_any)}), false) AS has_any
FROM raw_logs) WHERE has_all OR has_any
"""


TOPIC_ARRAY_FILTER_SQL = _topic_sets_sql()


def insert_ignore_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next ledger: stored rows plus decoded logs whose key is new.

    Writes the next ledger table and returns it read back.
    """
    stored = read_table(spark, base_dir, "transfers")
    decoded = lg.decode_transfers(read_table(spark, base_dir, "raw_logs"), TRACKED,
                                  TRANSFER_TOPIC, keep_ingested=True)
    nxt = ch.insert_ignore(stored, decoded, ["transactionHash", "logIndex"],
                           ["ingested_at", "blockNumber", "contract"])
    path = output_dir(spark, "ledger_next")
    nxt.write.parquet(path)
    return spark.read.parquet(path).select(
        "id", "contract", "transactionHash", "logIndex",
        F.col("blockNumber").cast("long").alias("blockNumber"), "from", "to", "token_id")


INSERT_IGNORE_TRANSFERS_SQL = _DECODED_CTE + """
SELECT id, contract, transactionHash, logIndex, blockNumber::BIGINT AS blockNumber, "from", "to", token_id
FROM transfers
UNION ALL
SELECT (SELECT max(id) FROM transfers) + row_number() OVER (ORDER BY transactionHash, logIndex),
       contract, transactionHash, logIndex, blockNumber, "from", "to", token_id
FROM dec WHERE NOT EXISTS (SELECT 1 FROM transfers t WHERE t.transactionHash = dec.transactionHash
                                                   AND t.logIndex = dec.logIndex)
"""


def saved_positions(transfers: DataFrame) -> DataFrame:
    """The scan position of each tracked contract: its highest stored block."""
    return (transfers.groupBy(F.lower("contract").alias("contract"))
            .agg(F.max("blockNumber").cast("long").alias("position")))


def sync_ledger(stored: DataFrame, logs: DataFrame, positions: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """One sync step: decoded transfers above each contract's saved position,
    appended once each. Returns (next ledger, next positions).

    The position table is one row per tracked contract, so the join with it is
    a broadcast of a few rows.
    """
    positions = positions if positions is not None else saved_positions(stored)
    # The lowest saved position, as a literal, reaches the Parquet scan: row
    # groups of older blocks are skipped before any decoding.
    floor = positions.agg(F.min("position")).first()[0]
    if floor is not None:
        logs = logs.where(F.col("blockNumber") > F.lit(int(floor)))
    decoded = lg.decode_transfers(logs, TRACKED, TRANSFER_TOPIC, keep_ingested=True)
    fresh = decoded.join(F.broadcast(positions), "contract", "inner") \
        .where(F.col("blockNumber") > F.col("position")).drop("position")
    fresh = fresh.select(*[F.col(c).cast(stored.schema[c].dataType) if c in stored.columns
                           else F.col(c) for c in fresh.columns])
    nxt = ch.insert_ignore(stored, fresh, ["transactionHash", "logIndex"],
                           ["ingested_at", "blockNumber", "contract"])
    read_upto = fresh.groupBy("contract").agg(F.max("blockNumber").cast("long").alias("__hi"))
    next_positions = positions.join(read_upto, "contract", "left").select(
        "contract", F.greatest("position", F.coalesce("__hi", "position")).alias("position"))
    return nxt, next_positions


def ledger_sync_job(spark: SparkSession, base_dir: str, state_dir: str | None = None
                    ) -> DataFrame:
    """Append landed transfers after each tracked contract's saved block.

    Writes the next ledger and the next positions under ``state_dir`` (a new
    folder per run when not given) and returns the ledger read back. A second
    run over its own output adds nothing.
    """
    state_dir = state_dir or output_dir(spark, "ledger_sync")
    stored = read_table(spark, base_dir, "transfers")
    nxt, positions = sync_ledger(stored, read_table(spark, base_dir, "raw_logs"))
    nxt.write.parquet(f"{state_dir}/transfers")
    positions.write.parquet(f"{state_dir}/positions")
    return spark.read.parquet(f"{state_dir}/transfers").select(*TRANSFER_COLUMNS)


LEDGER_SYNC_JOB_SQL = _DECODED_CTE + """,
pos AS (SELECT lower(contract) AS contract, max(blockNumber) AS position FROM transfers GROUP BY 1),
fresh AS (SELECT dec.* FROM dec JOIN pos USING (contract) WHERE dec.blockNumber > pos.position
            AND NOT EXISTS (SELECT 1 FROM transfers t WHERE t.transactionHash = dec.transactionHash
                                                        AND t.logIndex = dec.logIndex))
SELECT id, contract, transactionHash, logIndex, event, transactionIndex, blockNumber, "from", "to", token_id
FROM transfers
UNION ALL
SELECT (SELECT max(id) FROM transfers) + row_number() OVER (ORDER BY transactionHash, logIndex),
       contract, transactionHash, logIndex, event, transactionIndex, blockNumber::INTEGER, "from", "to", token_id
FROM fresh
"""


def block_at_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day, the last block at or before its midnight."""
    blocks = read_table(spark, base_dir, "blocks").select(
        F.col("number").alias("blockNumber"), F.col("mined_at").alias("ts"))
    return lg.block_at_time(blocks, "ts").select("day", "block", "block_time")


# Event layouts the ledger decodes: fungible and per-collection Transfer, Approval
# and ApprovalForAll (argument name, type, indexed).
EVENT_LAYOUTS = [
    {"topic0": TRANSFER_TOPIC, "name": "Transfer",
     "inputs": [("from", "address", True), ("to", "address", True), ("value", "uint256", False)]},
    {"topic0": TRANSFER_TOPIC, "name": "Transfer", "contract": COLLECTION_A,
     "inputs": [("from", "address", True), ("to", "address", True),
                ("tokenId", "uint256", True)]},
    {"topic0": TRANSFER_TOPIC, "name": "Transfer", "contract": COLLECTION_B,
     "inputs": [("from", "address", True), ("to", "address", True),
                ("tokenId", "uint256", True)]},
    {"topic0": APPROVAL_TOPIC, "name": "Approval",
     "inputs": [("owner", "address", True), ("spender", "address", True),
                ("value", "uint256", False)]},
    {"topic0": APPROVAL_FOR_ALL_TOPIC, "name": "ApprovalForAll",
     "inputs": [("owner", "address", True), ("operator", "address", True),
                ("approved", "bool", False)]},
]


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed log of a known event (once each) with its arguments as a name -> text map.

    Logs that don't hold their event's arguments have none, but the problem that was found.
    """
    known = lg.pick_layout(read_table(spark, base_dir, "raw_logs"), lg.event_layouts(spark, EVENT_LAYOUTS))
    out = lg.decode_picked(lg.dedupe_logs(known))
    return out.select("transactionHash", "logIndex", F.lower("address").alias("contract"),
                      "blockNumber", "event", "args", "problem")


# The ledger a stream of every landed log builds equals one batch sync.
STREAM_LEDGER_SQL = ('SELECT contract, transactionHash, logIndex, blockNumber, "from", "to", '
                     'token_id FROM (' + LEDGER_SYNC_JOB_SQL + ')')
