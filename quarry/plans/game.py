"""Game API jobs over ships (tokens), detection rounds and stakes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import compact_number, decimal_product, round_half_up
from quarry.functions.time import LOCAL_OFFSET_TEXT, epoch_local_date, epoch_text
from quarry.operators import relational as rel
from quarry.operators import schedule as sch
from quarry.plans.chain import COLLECTION_A, CUSTODIANS
from quarry.sources.tables import read_table

# The first round the page API accepts.
MIN_ROUND = 20


def ships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection A tokens: the ships."""
    return read_table(spark, base_dir, "tokens").where(F.lower("contract") == COLLECTION_A)


def detection_page_query(spark: SparkSession, base_dir: str, round_no: int = 20, page: int = 1,
                         size: int = 10) -> DataFrame:
    """One page of a round's detections with ship names, local times and total."""
    if round_no < MIN_ROUND:
        raise ValueError(f"round must be at least {MIN_ROUND}, got {round_no}")
    dets = read_table(spark, base_dir, "detections").where(F.col("round") == round_no)
    rows, total = rel.paginate(dets, [F.col("id").asc()], page, size)
    names = read_table(spark, base_dir, "tokens", ["id", "name"]).withColumnRenamed("id", "__tid")
    shown = rows.join(names, rows["ship_id"] == names["__tid"], "left")
    return shown.select("id", "ship_id", F.col("name").alias("ship"), "round", "chain",
                        epoch_text("start_time").alias("start_time"),
                        epoch_text("end_time").alias("end_time"), "total_earning",
                        F.lit(total).cast("long").alias("total"))


DETECTION_PAGE_QUERY_SQL = """
WITH d AS (SELECT * FROM detections WHERE round = 20),
p AS (SELECT * FROM d ORDER BY id LIMIT 10 OFFSET 0)
SELECT p.id, p.ship_id, t.name AS ship, p.round, p.chain,
  strftime(to_timestamp(p.start_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS start_time,
  strftime(to_timestamp(p.end_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS end_time,
  p.total_earning, (SELECT count(*) FROM d) AS total
FROM p LEFT JOIN tokens t ON t.id = p.ship_id
"""


def ship_ranking_filter(spark: SparkSession, base_dir: str,
                        address: str | None = CUSTODIANS[COLLECTION_A][0],
                        statuses: tuple[str, ...] = ("staked", "listed"), search: str = ""
                        ) -> DataFrame:
    """Ships filtered by owner, statuses and search words; empty ones skipped."""
    spec = {"address": ("iexact", "owner"), "status": ("in", "status"),
            "search": ("words", "name")}
    out = rel.apply_filter_set(ships(spark, base_dir), spec,
                               {"address": address, "status": list(statuses), "search": search})
    return out.select("id", "token_id", "owner", "name", "status")


SHIP_RANKING_FILTER_SQL = f"""
SELECT id, token_id, owner, name, status FROM tokens
WHERE lower(contract) = '{COLLECTION_A}' AND lower(owner) = '{CUSTODIANS[COLLECTION_A][0]}'
  AND status IN ('staked', 'listed')
"""


def full_text_search(spark: SparkSession, base_dir: str, query: str = "Kalo 7") -> DataFrame:
    """Tokens whose owner, name and token id hold every word of the query."""
    tokens = read_table(spark, base_dir, "tokens")
    return rel.full_text_search(tokens, ["owner", "name", "token_id"], query) \
        .select("id", "token_id")


FULL_TEXT_SEARCH_SQL = r"""
SELECT id, token_id FROM tokens
WHERE list_has_all(
  regexp_split_to_array(lower(concat_ws(' ', owner, name, CAST(token_id AS VARCHAR))), '[^\p{L}\p{Nd}]+'),
  ['kalo', '7'])
"""


def my_ships_filter(spark: SparkSession, base_dir: str, requests: list[dict] | None = None) -> DataFrame:
    """An owner's ships by address, statuses and a round in which they were detected.

    Each request gives any of ``address``, ``statuses`` and ``round``; what it leaves out
    imposes nothing. Every ship comes once for each request that it meets.
    """
    address = CUSTODIANS[COLLECTION_A][0]
    requests = requests or [
        {"address": address}, {"statuses": ["staked", "listed"], "round": 20},
        {"address": address, "statuses": ["idle", "staked", "listed"], "round": 20}]
    spec = {"address": ("iexact", "owner"), "statuses": ("in", "status")}
    rounds = {"round": (read_table(spark, base_dir, "detections", ["ship_id", "round"]), "ship_id", "id", "round")}
    found = [rel.apply_filter_set(ships(spark, base_dir), spec, request, related=rounds).select(
        F.lit(number).alias("request"), "id", "token_id", "owner", "name", "status")
        for number, request in enumerate(requests, 1)]
    return reduce(DataFrame.unionByName, found)


MY_SHIPS_FILTER_SQL = f"""
WITH s AS (SELECT *, lower(owner) = '{CUSTODIANS[COLLECTION_A][0]}' AS mine,
             EXISTS (SELECT 1 FROM detections d WHERE d.ship_id = t.id AND d.round = 20) AS seen
           FROM tokens t WHERE lower(contract) = '{COLLECTION_A}')
SELECT r AS request, id, token_id, owner, name, status FROM s, range(1, 4) q(r)
WHERE CASE r WHEN 1 THEN mine WHEN 2 THEN status IN ('staked', 'listed') AND seen
           ELSE mine AND status IN ('idle', 'staked', 'listed') AND seen END
"""


def rounds_for_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds in which the first owner's ships were detected on chain 1."""
    tokens = read_table(spark, base_dir, "tokens")
    first = tokens.where(F.col("owner").isNotNull()).agg(
        F.lower(F.min_by("owner", "id")).alias("__x"))
    # A one-row side: broadcast and equi-joined on the lower-case owner.
    owned = tokens.join(F.broadcast(first), F.lower(tokens["owner"]) == first["__x"], "inner") \
        .select(F.col("id").alias("ship_id"))
    dets = read_table(spark, base_dir, "detections").where(F.col("chain") == 1)
    return dets.join(owned, "ship_id", "left_semi").select("round").distinct()


ROUNDS_FOR_OWNER_SQL = """
WITH x AS (SELECT lower(owner) AS o FROM tokens WHERE owner IS NOT NULL ORDER BY id LIMIT 1)
SELECT DISTINCT round FROM detections
WHERE chain = 1 AND ship_id IN (SELECT id FROM tokens WHERE lower(owner) = (SELECT o FROM x))
"""


def ships_with_detections(spark: SparkSession, base_dir: str, round_no: int = 20) -> DataFrame:
    """Ships detected in a round, each with its whole detection list."""
    tokens = read_table(spark, base_dir, "tokens")
    dets = read_table(spark, base_dir, "detections")
    hit = dets.where(F.col("round") == round_no).select(F.col("ship_id").alias("id"))
    picked = tokens.join(hit, "id", "left_semi").select("id", "token_id", "name")
    return rel.nest_related(picked, dets, "id", "ship_id",
                            ["id", "round", "start_time", "total_earning"], ["id"], "dets")


SHIPS_WITH_DETECTIONS_SQL = """
SELECT t.id, t.token_id, t.name,
  (SELECT list(struct_pack(id := d.id, round := d.round, start_time := d.start_time,
                           total_earning := d.total_earning) ORDER BY d.id)
   FROM detections d WHERE d.ship_id = t.id) AS dets
FROM tokens t WHERE EXISTS (SELECT 1 FROM detections d WHERE d.ship_id = t.id AND d.round = 20)
"""


def ships_never_detected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection A tokens with no detection at all."""
    dets = read_table(spark, base_dir, "detections").select(F.col("ship_id").alias("id"))
    return ships(spark, base_dir).join(dets, "id", "left_anti").select("id", "token_id")


SHIPS_NEVER_DETECTED_SQL = f"""
SELECT id, token_id FROM tokens t WHERE lower(contract) = '{COLLECTION_A}'
  AND NOT EXISTS (SELECT 1 FROM detections d WHERE d.ship_id = t.id)
"""


def ship_ids_not_in_round(spark: SparkSession, base_dir: str, round_no: int = 20) -> DataFrame:
    """Token ids NOT IN the ships of a round, with SQL's null rule."""
    ids = read_table(spark, base_dir, "tokens", ["id"]).distinct()
    s = read_table(spark, base_dir, "detections").where(F.col("round") == round_no) \
        .select("ship_id")
    return rel.not_in(ids, "id", s, "ship_id")


SHIP_IDS_NOT_IN_ROUND_SQL = """
SELECT DISTINCT id FROM tokens WHERE id NOT IN (SELECT ship_id FROM detections WHERE round = 20)
"""


def latest_detection_per_ship(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest detection of each ship (by start time, then id)."""
    dets = read_table(spark, base_dir, "detections").where(F.col("ship_id").isNotNull())
    out = rel.latest_per_key(dets, ["ship_id"], ["start_time", "id"])
    return out.select("ship_id", "id", "round", "chain", "start_time", "end_time", "total_earning")


LATEST_DETECTION_PER_SHIP_SQL = """
SELECT ship_id, id, round, chain, start_time, end_time, total_earning FROM (
  SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY start_time DESC NULLS LAST, id DESC) AS k
  FROM detections WHERE ship_id IS NOT NULL) WHERE k = 1
"""


def round_chain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round and chain: detections, known earnings and their mean."""
    dets = read_table(spark, base_dir, "detections")
    return dets.groupBy("round", "chain").agg(
        F.count(F.lit(1)).alias("n"), F.count("total_earning").alias("n_earning"),
        F.avg("total_earning").alias("mean_earning"))


ROUND_CHAIN_SUMMARY_SQL = """
SELECT round, chain, count(*) AS n, count(total_earning) AS n_earning, avg(total_earning) AS mean_earning
FROM detections GROUP BY round, chain
"""


def top_ships_by_reward(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k tokens with the highest total reward."""
    tokens = read_table(spark, base_dir, "tokens", ["id", "total_reward"])
    out = rel.top_k(tokens, [F.col("total_reward").desc_nulls_last(), F.col("id").asc()], k)
    return out.select("rank", "id", "total_reward")


TOP_SHIPS_BY_REWARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_reward DESC NULLS LAST, id) AS INTEGER) AS rank, id, total_reward
FROM tokens ORDER BY total_reward DESC NULLS LAST, id LIMIT 10
"""


def detection_time_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection times as UTC+8 text with and without the offset suffix."""
    dets = read_table(spark, base_dir, "detections", ["id", "start_time", "end_time"])
    return dets.select("id", epoch_text("start_time", suffix=LOCAL_OFFSET_TEXT).alias("start_text"),
                       epoch_text("end_time", suffix=LOCAL_OFFSET_TEXT).alias("end_text"),
                       epoch_text("start_time").alias("start_naive"),
                       epoch_local_date("start_time").alias("day"))


DETECTION_TIME_TEXT_SQL = """
SELECT id,
  strftime(to_timestamp(start_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' +08:00' AS start_text,
  strftime(to_timestamp(end_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' +08:00' AS end_text,
  strftime(to_timestamp(start_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS start_naive,
  CAST(to_timestamp(start_time + 28800) AT TIME ZONE 'UTC' AS DATE) AS day
FROM detections
"""


def earning_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earnings rounded half up, multiplied by the round, and shown compactly."""
    dets = read_table(spark, base_dir, "detections", ["id", "round", "total_earning"])
    return dets.select("id", round_half_up("total_earning", 1, "decimal(20,1)").alias("half_up_1"),
                       round_half_up("total_earning", 0, "decimal(20,0)").alias("half_up_0"),
                       decimal_product("total_earning", "round").alias("product"),
                       compact_number("total_earning", 1).alias("compact"))


EARNING_ROUNDING_SQL = """
WITH x AS (SELECT id, round, CAST(CAST(total_earning AS VARCHAR) AS DECIMAL(38,18)) AS x FROM detections)
SELECT id, CAST(round(x, 1) AS DECIMAL(20,1)) AS half_up_1, CAST(round(x, 0) AS DECIMAL(20,0)) AS half_up_0,
  CAST(round(x * CAST(round AS DECIMAL(18,0)), 0) AS DECIMAL(30,0)) AS product,
  CASE WHEN round_even(x, 1) = floor(round_even(x, 1)) THEN CAST(CAST(round_even(x, 1) AS DECIMAL(38,0)) AS VARCHAR)
       ELSE CAST(CAST(round_even(x, 1) AS DECIMAL(38,1)) AS VARCHAR) END AS compact
FROM x
"""


def _first_start(stakes: DataFrame) -> int:
    """When the stake with the lowest id starts; without stakes any time will do."""
    return stakes.agg(F.min_by("start_time", "id")).first()[0] or 0


def stake_progress(spark: SparkSession, base_dir: str, offset: int = 10800) -> DataFrame:
    """Activation progress per chain three hours after the first stake starts."""
    stakes = read_table(spark, base_dir, "stakes")
    at = _first_start(stakes) + offset
    out = sch.allocate_progress(stakes, F.lit(at).cast("long"))
    if not (at % 86400) // 3600 in sch.ACTIVE_HOURS:
        out = out.limit(0)
    return out.select("chain", "chain_label", "name", "class_field", "total", "active", "stage")


def upcoming_stakes(spark: SparkSession, base_dir: str, offset: int = -3600) -> DataFrame:
    """Per chain and name, stakes starting after an hour before the first stake."""
    stakes = read_table(spark, base_dir, "stakes")
    at = _first_start(stakes) + offset
    out = sch.upcoming_counts(stakes, F.lit(at).cast("long"))
    return out.select("chain", "chain_label", "name", "total", "active", "stage")


UPCOMING_STAKES_SQL = """
WITH a AS (SELECT start_time - 3600 AS t0 FROM stakes ORDER BY id LIMIT 1)
SELECT chain, CASE WHEN chain = 0 THEN '97' ELSE '98' END AS chain_label, name, count(*) AS total,
  CAST(0 AS BIGINT) AS active, 'next' AS stage
FROM stakes WHERE start_time > (SELECT t0 FROM a) GROUP BY chain, name
"""


def stake_range_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes containing [S+1h, S+2h), and those not extending left of it."""
    stakes = read_table(spark, base_dir, "stakes")
    s = _first_start(stakes)
    lo, hi = s + 3600, s + 7200
    c = rel.range_contains(F.col("start_time"), F.col("end_time"), lo, hi)
    n = rel.range_not_left_of(F.col("start_time"), F.col("end_time"), lo)
    return stakes.select("id", c.alias("contains"), n.alias("not_left")) \
        .where(F.col("contains") | F.col("not_left"))


STAKE_RANGE_FILTER_SQL = """
WITH a AS (SELECT start_time + 3600 AS lo, start_time + 7200 AS hi FROM stakes ORDER BY id LIMIT 1),
f AS (SELECT id, end_time > start_time AND start_time <= a.lo AND a.hi <= end_time AS contains,
        end_time > start_time AND start_time >= a.lo AS not_left FROM stakes, a)
SELECT * FROM f WHERE contains OR not_left
"""


def chain_labels(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("98",)) -> DataFrame:
    """Stakes with their chain label, filtered to the given labels."""
    stakes = read_table(spark, base_dir, "stakes", ["id", "chain"])
    out = stakes.withColumn("label", sch.chain_label(F.col("chain")))
    return out.where(F.col("label").isin(list(keep)))


CHAIN_LABELS_SQL = """
SELECT * FROM (SELECT id, chain, CASE WHEN chain = 0 THEN '97' ELSE '98' END AS label FROM stakes)
WHERE label IN ('98')
"""


def token_predicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyday predicates: membership, inclusive range, contains, and a band."""
    tokens = read_table(spark, base_dir, "tokens")
    cond = (F.col("status").isin("idle", "staked") & F.col("total_reward").between(10, 100)
            & F.lower("name").contains("or"))
    out = tokens.where(F.coalesce(cond, F.lit(False)))
    return out.select("id", "status", "total_reward",
                      F.when(F.col("total_reward") >= 50, "high").otherwise("low").alias("band"),
                      F.greatest("total_reward", F.lit(20.0)).alias("floored"))


TOKEN_PREDICATES_SQL = """
SELECT id, status, total_reward, CASE WHEN total_reward >= 50 THEN 'high' ELSE 'low' END AS band,
  greatest(total_reward, 20.0) AS floored
FROM tokens WHERE status IN ('idle', 'staked') AND total_reward BETWEEN 10 AND 100
  AND contains(lower(name), 'or')
"""


def detection_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table totals over detections."""
    dets = read_table(spark, base_dir, "detections", ["round", "total_earning"])
    return dets.agg(F.count(F.lit(1)).alias("n_rows"), F.count("total_earning").alias("n_earning"),
                    F.sum("total_earning").alias("sum_earning"),
                    F.max("total_earning").alias("max_earning"), F.max("round").alias("max_round"))


DETECTION_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(total_earning) AS n_earning, sum(total_earning) AS sum_earning,
  max(total_earning) AS max_earning, max(round) AS max_round FROM detections
"""


def rows_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections as JSON text with UTC+8 times; nulls kept as JSON null."""
    dets = read_table(spark, base_dir, "detections")
    doc = F.struct("id", "ship_id", "round", "chain",
                   epoch_text("start_time").alias("start_time"),
                   epoch_text("end_time").alias("end_time"), "total_earning")
    return dets.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


DETECTION_JSON_SCHEMA = ("id long, ship_id long, round int, chain int, start_time string, "
                         "end_time string, total_earning double")


def json_to_rows(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Parse the JSON written by :func:`rows_to_json` back into detection rows."""
    from quarry.functions.time import local_text_to_epoch
    parsed = docs.select(F.from_json(doc_col, DETECTION_JSON_SCHEMA).alias("d")).select("d.*")
    return parsed.withColumns({"start_time": local_text_to_epoch("start_time"),
                               "end_time": local_text_to_epoch("end_time")})


def customer_part_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which parts each customer bought: orders and line items as the bridge."""
    li = read_table(spark, base_dir, "lineitem", ["l_orderkey", "l_partkey"])
    orders = read_table(spark, base_dir, "orders", ["o_orderkey", "o_custkey"])
    # Aggregate the bridge before touching the dimension tables: one row per pair.
    pairs = (li.join(orders, li["l_orderkey"] == orders["o_orderkey"])
             .groupBy(F.col("o_custkey").alias("c_custkey"), F.col("l_partkey").alias("p_partkey"))
             .agg(F.count(F.lit(1)).alias("n_lines")))
    cust = read_table(spark, base_dir, "customer", ["c_custkey"])
    part = read_table(spark, base_dir, "part", ["p_partkey", "p_name"])
    return pairs.join(cust, "c_custkey", "left_semi").join(part, "p_partkey") \
        .select("c_custkey", "p_partkey", "p_name", "n_lines")


CUSTOMER_PART_LINKS_SQL = """
SELECT c.c_custkey, p.p_partkey, p.p_name, count(*) AS n_lines
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey JOIN lineitem l ON l.l_orderkey = o.o_orderkey
JOIN part p ON p.p_partkey = l.l_partkey GROUP BY c.c_custkey, p.p_partkey, p.p_name
"""


STAKE_PROGRESS_SQL = """
WITH s AS (SELECT start_time + 10800 AS t0 FROM stakes ORDER BY id LIMIT 1),
act AS (SELECT st.*, s.t0 FROM stakes st, s
        WHERE st.start_time <= s.t0 AND s.t0 < st.end_time
          AND ((s.t0 % 86400) // 3600) IN (3,4,5,6,7,8,10,11,12,13,14,15,17,18,19,20,21,22)),
g AS (SELECT chain, name, class_field, count(*) AS total FROM act GROUP BY chain, name, class_field),
c AS (SELECT chain, arg_min(start_time, id) AS st0, count(*) AS all_n, max(t0) AS t0 FROM act GROUP BY chain),
o AS (SELECT g.*, c.st0, c.all_n, c.t0,
        coalesce(sum(total) OVER (PARTITION BY g.chain ORDER BY
          CASE class_field WHEN 'Warden' THEN 1 WHEN 'Raider' THEN 2 WHEN 'Scout' THEN 3
                           WHEN 'Titan' THEN 4 ELSE 5 END, name NULLS LAST, class_field NULLS LAST
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM g JOIN c USING (chain))
SELECT chain, CASE WHEN chain = 0 THEN '97' ELSE '98' END AS chain_label, name, class_field, total,
  CAST(least(total, greatest(0, floor(all_n * ((t0 - st0) / 6 / 3600)) + 1 - earlier)) AS BIGINT) AS active,
  'current' AS stage
FROM o
"""
