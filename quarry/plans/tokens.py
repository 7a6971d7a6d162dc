"""Token table maintenance: owners from the ledger, inserts, audits, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hexcodec import ZERO_ADDRESS
from quarry.operators import changes as ch
from quarry.operators import ledger as lg
from quarry.plans.chain import COLLECTION_A, COLLECTION_B, CUSTODIANS, TRANSFER_TOPIC
from quarry.plans.ledger import CURRENT_OWNER_CTE, TOKEN_KEY, TRACKED, TRANSFER_COLUMNS
from quarry.session import output_dir
from quarry.sources.api_pages import flatten_pages
from quarry.sources.catalog import clone_table_schema as clone_schema
from quarry.sources.tables import read_table


def _tokens_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with a lower-case key column ``__c`` for matching on (contract, token_id)."""
    return read_table(spark, base_dir, "tokens").withColumn("__c", F.lower("contract"))


def _owner_source(spark: SparkSession, base_dir: str) -> DataFrame:
    owners = lg.current_owner(read_table(spark, base_dir, "transfers"), CUSTODIANS)
    return owners.select(F.col("contract").alias("__c"), "token_id", "owner")


def _write_read(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    path = output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert ledger-derived owners into the token table; write the next table."""
    tokens = _tokens_keyed(spark, base_dir)
    source = _owner_source(spark, base_dir).withColumn("contract", F.col("__c"))
    nxt = ch.upsert(tokens, source, ["__c", "token_id"], ["owner"])
    return _write_read(nxt.drop("__c"), spark, "tokens_upserted")


UPSERT_TOKENS_SQL = "WITH " + CURRENT_OWNER_CTE + """,
k AS (SELECT t.*, lower(t.contract) AS c FROM tokens t),
upd AS (SELECT k.id, k.contract, k.token_id,
          CASE WHEN co.contract IS NOT NULL THEN co.owner ELSE k.owner END AS owner,
          k.name, k."class", k."type", k.status, k.total_reward
        FROM k LEFT JOIN co ON co.contract = k.c AND co.token_id IS NOT DISTINCT FROM k.token_id),
ins AS (SELECT (SELECT max(id) FROM tokens) + row_number() OVER (ORDER BY co.contract, co.token_id) AS id,
          co.contract, co.token_id, co.owner, NULL::VARCHAR AS name, NULL::VARCHAR AS "class",
          NULL::VARCHAR AS "type", NULL::VARCHAR AS status, NULL::DOUBLE AS total_reward
        FROM co WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.c = co.contract AND k.token_id IS NOT DISTINCT FROM co.token_id))
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""


def update_owner_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners from the ledger where a token has transfers; others unchanged."""
    tokens = _tokens_keyed(spark, base_dir)
    nxt = ch.update_from(tokens, _owner_source(spark, base_dir), ["__c", "token_id"], ["owner"])
    return nxt.select("id", "contract", "token_id", "owner")


UPDATE_OWNER_FROM_SQL = "WITH " + CURRENT_OWNER_CTE + """
SELECT t.id, t.contract, t.token_id, CASE WHEN co.contract IS NOT NULL THEN co.owner ELSE t.owner END AS owner
FROM tokens t LEFT JOIN co ON co.contract = lower(t.contract) AND co.token_id = t.token_id
"""


def update_owner_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners from a per-row lookup of the ledger owner; no match gives null."""
    tokens = _tokens_keyed(spark, base_dir)
    nxt = ch.update_from(tokens, _owner_source(spark, base_dir), ["__c", "token_id"], ["owner"],
                         correlated=True)
    return nxt.select("id", "contract", "token_id", "owner")


UPDATE_OWNER_CORRELATED_SQL = "WITH " + CURRENT_OWNER_CTE + """
SELECT t.id, t.contract, t.token_id,
  (SELECT co.owner FROM co WHERE co.contract = lower(t.contract) AND co.token_id = t.token_id) AS owner
FROM tokens t
"""


def delete_burned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens left after deleting those whose ledger owner is the zero address."""
    tokens = _tokens_keyed(spark, base_dir)
    owners = _owner_source(spark, base_dir).withColumnRenamed("owner", "__owner")
    joined = tokens.join(owners, ["__c", "token_id"], "left")
    kept = ch.delete_where(joined, F.col("__owner") == ZERO_ADDRESS)
    return kept.select("id", "contract", "token_id", "owner")


DELETE_BURNED_TOKENS_SQL = "WITH " + CURRENT_OWNER_CTE + f"""
SELECT t.id, t.contract, t.token_id, t.owner
FROM tokens t LEFT JOIN co ON co.contract = lower(t.contract) AND co.token_id = t.token_id
WHERE NOT coalesce(co.owner = '{ZERO_ADDRESS}', false)
"""


def update_status_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """List tokens held by a custody account: idle or unknown status becomes 'listed'."""
    tokens = read_table(spark, base_dir, "tokens")
    held = lg.custodian_check(F.lower("contract"), F.lower("owner"), CUSTODIANS)
    pred = held & (F.col("status").isNull() | (F.col("status") == "idle"))
    nxt = ch.update_where(tokens, pred, {"status": F.lit("listed")}, "changed")
    return nxt.select("id", "owner", "status", "changed")


def _custody_values() -> str:
    return ", ".join(f"('{c}', '{a}')" for c, accts in CUSTODIANS.items() for a in accts)


UPDATE_STATUS_WHERE_SQL = f"""
WITH cust(contract, account) AS (VALUES {_custody_values()}),
t AS (SELECT id, owner, status,
        EXISTS (SELECT 1 FROM cust c WHERE c.contract = lower(tokens.contract)
                AND c.account = lower(tokens.owner)) AS held FROM tokens)
SELECT id, owner, CASE WHEN held AND (status IS NULL OR status = 'idle') THEN 'listed' ELSE status END AS status,
       held AND (status IS NULL OR status = 'idle') AS changed
FROM t
"""


def clone_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """An empty copy of the token table with its keys recorded; returns it read back."""
    tokens = read_table(spark, base_dir, "tokens")
    return clone_schema(tokens, output_dir(spark, "tokens_schema"),
                        not_null=["id", "contract", "token_id"], primary_key=["id"],
                        unique_keys=[["contract", "token_id"]])


def get_or_create_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match fetched tokens to the token table; write the next table with the missing ones."""
    tokens = read_table(spark, base_dir, "tokens")
    cands = (read_table(spark, base_dir, "token_metadata")
             .select(F.lower("contract").alias("contract"), "token_id").distinct())
    known = tokens.select(F.lower("contract").alias("contract"), "token_id", "id")
    matched = cands.join(known, TOKEN_KEY, "inner").withColumn("created", F.lit(False))
    missing = cands.join(known, TOKEN_KEY, "left_anti")
    created = ch.next_ids(missing, tokens, TOKEN_KEY).withColumn("created", F.lit(True))
    result = matched.unionByName(created.select(*TOKEN_KEY, "id", "created"))
    result = _write_read(result, spark, "token_matches")
    inserts = result.where("created").select(
        *[F.col(c) if c in ("id", "contract", "token_id")
          else F.lit(None).cast(tokens.schema[c].dataType).alias(c) for c in tokens.columns])
    tokens.unionByName(inserts).write.parquet(output_dir(spark, "tokens_created"))
    return result.select(*TOKEN_KEY, "id", "created")


GET_OR_CREATE_TOKENS_SQL = """
WITH c AS (SELECT DISTINCT lower(contract) AS contract, token_id FROM token_metadata),
k AS (SELECT lower(contract) AS contract, token_id, id FROM tokens)
SELECT c.contract, c.token_id, k.id, false AS created FROM c JOIN k USING (contract, token_id)
UNION ALL
SELECT c.contract, c.token_id,
  (SELECT max(id) FROM tokens) + row_number() OVER (ORDER BY c.contract, c.token_id) AS id, true
FROM c WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.contract = c.contract AND k.token_id = c.token_id)
"""


def owner_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored owners that differ from the ledger; writes the repaired table."""
    tokens = _tokens_keyed(spark, base_dir)
    owners = _owner_source(spark, base_dir)
    joined = tokens.join(owners.withColumnRenamed("owner", "derived_owner"),
                         ["__c", "token_id"], "left")
    diff = joined.where(~F.lower("owner").eqNullSafe(F.col("derived_owner"))).select(
        F.col("__c").alias("contract"), "token_id", F.col("owner").alias("stored_owner"),
        "derived_owner")
    repaired = ch.update_from(tokens, owners, ["__c", "token_id"], ["owner"]).drop("__c")
    repaired.write.parquet(output_dir(spark, "tokens_reconciled"))
    return diff


OWNER_RECONCILE_SQL = "WITH " + CURRENT_OWNER_CTE + """
SELECT lower(t.contract) AS contract, t.token_id, t.owner AS stored_owner, co.owner AS derived_owner
FROM tokens t LEFT JOIN co ON co.contract = lower(t.contract) AND co.token_id = t.token_id
WHERE lower(t.owner) IS DISTINCT FROM co.owner
"""


def decode_token_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each metadata fetch decoded: name, description and the SVG text nodes."""
    meta = read_table(spark, base_dir, "token_metadata")
    out = lg.decode_token_metadata(meta)
    return out.select("contract", "token_id", "fetched_at", "ok", "meta_name",
                      "meta_description", "texts")


def token_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add ledger tokens missing from the table (with metadata), refresh owners."""
    tokens = read_table(spark, base_dir, "tokens")
    transfers = read_table(spark, base_dir, "transfers")
    seen = transfers.select(F.lower("contract").alias("contract"), "token_id") \
        .where(F.col("token_id").isNotNull()).distinct()
    known = tokens.select(F.lower("contract").alias("contract"), "token_id")
    new = seen.join(known, TOKEN_KEY, "left_anti")
    meta = lg.decode_token_metadata(read_table(spark, base_dir, "token_metadata")) \
        .where("ok").withColumn("contract", F.lower("contract"))
    latest = meta.groupBy(*TOKEN_KEY).agg(
        F.max_by(F.struct("meta_name", "meta_description", "texts"),
                 F.struct("fetched_at", "uri")).alias("__m"))
    is_a = F.col("contract") == COLLECTION_A
    is_b = F.col("contract") == COLLECTION_B
    enriched = new.join(latest, TOKEN_KEY, "left").select(
        *TOKEN_KEY, F.lit(None).cast("string").alias("owner"),
        F.when(is_a, F.col("__m.meta_description")).alias("name"),
        F.when(is_a, F.col("__m.meta_name")).alias("class"),
        F.when(is_b, F.try_element_at(F.col("__m.texts"), F.lit(1))).alias("type"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("total_reward"))
    inserted = ch.next_ids(enriched, tokens, TOKEN_KEY).select(*tokens.columns)
    grown = tokens.unionByName(inserted).withColumn("__c", F.lower("contract"))
    owners = lg.current_owner(transfers, CUSTODIANS).select(
        F.col("contract").alias("__c"), "token_id", "owner")
    refreshed = ch.update_from(grown, owners, ["__c", "token_id"], ["owner"]).drop("__c")
    return _write_read(refreshed, spark, "tokens_refreshed")


# A token as the paged API returns it; its number is decimal text.
TOKEN_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in (
    "token_id", "contract_type", "owner_of", "metadata")])


def api_page_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens on every saved API page; pages without any come out flagged."""
    pages = read_table(spark, base_dir, "saved_pages", ["page_id", "contract", "body"])
    flat = flatten_pages(pages.where("contract IS NOT NULL"), "body", TOKEN_RECORD, ["page_id", "contract"])
    return flat.select(
        "page_id", F.lower("contract").alias("contract"), "page", F.col("token_id").try_cast("long").alias("token_id"),
        "contract_type", F.lower("owner_of").alias("owner"), "metadata", "total_result", "missing_result")
