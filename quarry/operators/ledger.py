"""Token transfer ledger: decode landed logs, derive owners, summarise.

Landed logs may arrive twice (the same row, or re-fetched later); every
operator here keys a log by (transactionHash, logIndex) and keeps it once.
"Latest" choices are ``max_by`` aggregates, which combine map-side, so a token
or account holding a third of the events does not pile up in one task.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.abi import SINGLE, decode_arguments
from quarry.functions.hexcodec import ZERO_ADDRESS, hex_to_decimal, hex_to_long, topic, \
    word_to_address
from quarry.operators import scans
from quarry.session import materialize

LOG_KEY = ["transactionHash", "logIndex"]


def custodian_check(contract: Column, account: Column, custodians: dict[str, list[str]]
                    ) -> Column:
    """True when ``account`` is a custody account of ``contract`` (lower-case)."""
    if not custodians:
        return F.lit(False)
    lookup = F.create_map(*[x for k, v in custodians.items()
                            for x in (F.lit(k.lower()), F.array(*[F.lit(a.lower()) for a in v]))])
    return F.coalesce(F.array_contains(F.try_element_at(lookup, contract), account), F.lit(False))


def landing_order(logs: DataFrame) -> Column:
    """Earliest landed first; equal landing times fall back to the content."""
    extra = [c for c in ("address", "blockNumber", "transactionIndex", "data", "topics")
             if c in logs.columns]
    return F.struct(F.col("ingested_at"), *[F.lower(c) if c == "address" else F.col(c)
                                             for c in extra])


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """One row per (transactionHash, logIndex): the earliest landed copy."""
    cols = [c for c in logs.columns if c not in LOG_KEY]
    chosen = (logs.groupBy(*LOG_KEY)
              .agg(F.min_by(F.struct(*cols), landing_order(logs)).alias("__row")))
    return chosen.select(*LOG_KEY, "__row.*").select(*logs.columns)


def scan_logs(logs: DataFrame, addresses: list[str], from_block: int, to_block: int,
              event_topic: str | None = None) -> DataFrame:
    """Logs of given contracts in an inclusive block range, optionally one event.

    The block range filter reaches the Parquet scan; a table partitioned by a
    block bucket would prune whole files here.
    """
    addr = F.lower(F.col("address"))
    cond = (F.col("blockNumber") >= from_block) & (F.col("blockNumber") <= to_block) & \
        addr.isin([a.lower() for a in addresses])
    if event_topic:
        cond = cond & (F.lower(topic("topics", 0)) == event_topic.lower())
    picked = logs.where(cond)
    return dedupe_logs(picked).withColumn("address", F.lower("address")).select(*logs.columns)


def normalize_logs(logs: DataFrame) -> DataFrame:
    """One row per log: lower-case hex, topics split into columns, copy count."""
    first = (logs.groupBy(*LOG_KEY)
             .agg(F.min_by(F.struct("address", "topics", "data", "blockNumber"),
                           landing_order(logs)).alias("__r"),
                  F.min("ingested_at").alias("first_ingested_at"),
                  F.count(F.lit(1)).alias("copies")))
    r = F.col("__r")
    data = F.lower(r["data"])
    return first.select(
        *LOG_KEY, F.lower(r["address"]).alias("address"),
        *[F.lower(topic(r["topics"], i)).alias(f"topic{i}") for i in range(4)],
        F.size(r["topics"]).cast("int").alias("n_topics"), data.alias("data"),
        ((F.length(data) - 2) / 2).cast("int").alias("data_bytes"),
        r["blockNumber"].alias("blockNumber"), "first_ingested_at", "copies")


def decode_transfers(logs: DataFrame, contracts: list[str], transfer_topic: str,
                     keep_ingested: bool = False, dedupe: bool = True) -> DataFrame:
    """Transfer logs of the given contracts as typed ledger rows.

    Four topics: the event, from, to and the token id. One row per log key,
    the earliest landed copy (``dedupe=False`` keeps every copy, for
    consumers to whom repeats do not matter).
    """
    t = F.col("topics")
    picked = logs.where(F.lower("address").isin([c.lower() for c in contracts])
                        & (F.size(t) == 4)
                        & (F.lower(topic(t, 0)) == transfer_topic.lower()))
    if dedupe:
        picked = dedupe_logs(picked)
    out = picked.select(
        F.lower("address").alias("contract"), "transactionHash", "logIndex",
        "transactionIndex", "blockNumber", F.lit("Transfer").alias("event"),
        word_to_address(topic(t, 1)).alias("from"), word_to_address(topic(t, 2)).alias("to"),
        hex_to_long(topic(t, 3)).cast("int").alias("token_id"),
        *(["ingested_at"] if keep_ingested else []))
    return out


def latest_transfer(transfers: DataFrame) -> DataFrame:
    """The transfer with the greatest (blockNumber, logIndex) of each token."""
    t = transfers.withColumn("contract", F.lower("contract"))
    order = F.struct("blockNumber", "logIndex", *(["id"] if "id" in t.columns else []))
    last = (t.groupBy("contract", "token_id")
            .agg(F.max_by(F.struct("transactionHash", "blockNumber", "logIndex", "from", "to"),
                          order).alias("__t")))
    return last.select("contract", "token_id", "__t.*")


def current_owner(transfers: DataFrame, custodians: dict[str, list[str]]) -> DataFrame:
    """Owner of each token from its latest transfer, looking through custody.

    owner = from when to is a custodian of the collection and from is neither a
    custodian nor the zero address; else to. Addresses compared lower-case.
    """
    last = latest_transfer(transfers)
    frm, to = F.lower("from"), F.lower("to")
    to_cust = custodian_check(F.col("contract"), to, custodians)
    from_cust = custodian_check(F.col("contract"), frm, custodians)
    owner = F.when(to_cust & ~from_cust & (F.coalesce(frm, F.lit("")) != ZERO_ADDRESS)
                   & frm.isNotNull(), frm).otherwise(to)
    return last.select("contract", "token_id", owner.alias("owner"),
                       F.col("blockNumber").alias("last_block"),
                       F.col("logIndex").alias("last_log_index"))


def owner_after(transfers: DataFrame, custodians: dict[str, list[str]]) -> Column:
    """The owner that a transfer (lower-case contract, from, to) leaves, looking through custody."""
    contract, frm, to = F.col("contract"), F.col("from"), F.col("to")
    kept = custodian_check(contract, to, custodians) & ~custodian_check(contract, frm, custodians) \
        & (frm != ZERO_ADDRESS)
    return F.when(kept, frm).otherwise(to)


def owner_history(transfers: DataFrame, custodians: dict[str, list[str]], tie: str = "id") -> DataFrame:
    """Each token's owners over time: one row for every ownership, numbered from 1.

    Transfers that leave the same owner as the one before extend an ownership. It begins
    in ``from_block``; ``to_block`` is where the next one begins, null for the last.
    Transfers with a null in token_id, blockNumber, logIndex, from or to are left out;
    ``tie`` orders those of one place in a block.
    """
    group, order = ["contract", "token_id"], ["blockNumber", "logIndex", tie]
    named = transfers.select(*[F.lower(c).alias(c) for c in ("contract", "from", "to")], "token_id", *order) \
        .dropna(subset=["contract", "from", "to", "token_id", "blockNumber", "logIndex"])
    moved = scans.spread(named.select(*group, *order, owner_after(named, custodians).alias("owner")), group, order)
    starts = scans.last_before(moved, group, order, "owner", "__before") \
        .where(~F.col("owner").eqNullSafe(F.col("__before"))).drop("__before")
    return scans.number_and_next(starts, group, order, "blockNumber", "seq", "to_block").select(
        *group, "seq", "owner", F.col("blockNumber").alias("from_block"),
        F.col("logIndex").alias("from_log_index"), "to_block")


def last_blocks(blocks: DataFrame) -> DataFrame:
    """(day, last_block) from the first block's day to the newest one's, without gaps.

    ``last_block`` is the greatest ``number`` mined at or before the midnight that ends the
    day, so a day without blocks repeats the one before.
    """
    day = F.to_date(F.col("mined_at") - F.expr("INTERVAL 1 MICROSECOND"))
    known = blocks.groupBy(day.alias("day")).agg(F.max("number").alias("number"))
    span = blocks.agg(F.min(day).alias("a"), F.to_date(F.max("mined_at")).alias("b"))
    days = span.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row for each calendar day: few enough for one window.
    return days.join(known, "day", "left").select("day", F.max("number").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("last_block"))


def collection_growth(transfers: DataFrame, history: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transfers, tokens and holders of each collection at the end of every day.

    ``history`` holds the ownerships of ``transfers``. An account is a holder from the day
    it first has a token until the day it has none: gains and losses are summed by account
    and day, and only changes between none and some reach the collection's totals. Burnt
    tokens (of the zero address) don't count.
    """
    days = materialize(last_blocks(blocks), "days")
    order = Window.orderBy("day")
    begins = days.select("day", (F.lag("last_block", 1, -1).over(order) + 1).alias("block"), "last_block") \
        .where("block <= last_block").select("day", "block")
    newest, last_day = days.agg(F.max("last_block"), F.max("day")).first()
    moved = (transfers.dropna(subset=["token_id", "blockNumber", "logIndex", "from", "to"])
             .groupBy(F.lower("contract").alias("contract"), F.col("blockNumber").cast("long").alias("block"))
             .agg(F.count(F.lit(1)).alias("n")))
    held = history.where(F.col("owner") != ZERO_ADDRESS).select("contract", "owner", F.inline(F.array(
        F.struct(F.col("from_block").cast("long").alias("block"), F.lit(1).alias("change")),
        F.struct(F.col("to_block").cast("long").alias("block"), F.lit(-1).alias("change")))))
    events = moved.select("contract", F.lit("").alias("owner"), "block", "n", F.lit(0).alias("change")).unionByName(
        held.groupBy("contract", "owner", "block").agg(F.lit(0).cast("long").alias("n"), F.sum("change").alias("change")))
    dated = scans.as_of_join(events.where(F.col("block") <= F.lit(newest)), begins, "block", [], ["day"], ["day"])
    # An account has at most one row a day.
    daily = dated.groupBy("contract", "owner", "day").agg(F.sum("n").alias("n"), F.sum("change").alias("change"))
    has = F.sum("change").over(Window.partitionBy("contract", "owner").orderBy("day"))
    changes = daily.select("contract", "day", "n", "change", ((has > 0).cast("int") - (has - F.col("change") > 0).cast("int"))
                           .alias("holders")).groupBy("contract", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "change", "holders")])
    changes = materialize(changes, "growth")
    every = changes.groupBy("contract").agg(F.explode(F.sequence(F.min("day"), F.lit(last_day))).alias("day")) \
        .join(days, "day")
    upto = Window.partitionBy("contract").orderBy("day")
    return every.join(changes, ["contract", "day"], "left").select(
        "contract", "day", "last_block", F.coalesce("n", F.lit(0)).alias("n_transfers"),
        F.sum(F.coalesce("change", F.lit(0))).over(upto).alias("n_tokens"),
        F.sum(F.coalesce("holders", F.lit(0))).over(upto).alias("n_holders"))


def collection_stats(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Per collection: minted tokens, transfers, holders, burned, first block."""
    t = transfers.withColumn("contract", F.lower("contract"))
    base = t.groupBy("contract").agg(
        F.count_distinct(F.when(F.lower("from") == ZERO_ADDRESS, F.col("token_id")))
        .alias("minted"),
        F.count(F.lit(1)).alias("n_transfers"),
        F.min("blockNumber").alias("first_block"))
    own = owners.groupBy("contract").agg(
        F.count_distinct(F.when(F.col("owner") != ZERO_ADDRESS, F.col("owner"))).alias("holders"),
        F.count_if(F.col("owner") == ZERO_ADDRESS).alias("burned"))
    return base.join(own, "contract", "left").select(
        "contract", "minted", "n_transfers", F.coalesce("holders", F.lit(0)).alias("holders"),
        F.coalesce("burned", F.lit(0)).alias("burned"), "first_block")


def holder_inventory(owners: DataFrame, tokens: DataFrame) -> DataFrame:
    """Holders of each collection with their token ids and names."""
    names = tokens.select(F.lower("contract").alias("contract"), "token_id", "name")
    held = owners.where(F.col("owner") != ZERO_ADDRESS).join(names, ["contract", "token_id"],
                                                             "left")
    grouped = held.groupBy("contract", "owner").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct(F.col("token_id").isNull().alias("n"), "token_id",
                                             "name"))).alias("__t"))
    return grouped.select("contract", "owner", "n_tokens",
                          F.transform("__t", lambda s: s["token_id"]).alias("token_ids"),
                          F.transform("__t", lambda s: s["name"]).alias("names"))


def account_balances(logs: DataFrame, transfer_topic: str) -> DataFrame:
    """Net fungible flow per (contract, account) over the logs given.

    Each Transfer log (three topics) credits ``to`` and debits ``from``; the
    zero address is not an account. Amounts that do not fit ``decimal(38,0)``
    are left out of the sums and counted in ``skipped``.
    """
    t = F.col("topics")
    picked = dedupe_logs(logs.where((F.size(t) == 3)
                                    & (F.lower(topic(t, 0)) == transfer_topic.lower())))
    amount = hex_to_decimal("data")
    to, source = word_to_address(topic(t, 2)), word_to_address(topic(t, 1))

    def leg(account: Column, sign: int) -> Column:
        return F.struct(account.alias("account"), F.lit(sign).alias("sign"))
    # A transfer to oneself is one log of one account and moves nothing.
    legs = picked.select(
        F.lower("address").alias("contract"), amount.alias("amount"),
        F.when(to == source, F.array(leg(to, 0))).otherwise(
            F.array(leg(to, 1), leg(source, -1))).alias("__legs"))
    legs = legs.select("contract", "amount", F.inline("__legs")) \
        .where(F.col("account") != ZERO_ADDRESS)
    # decimal(38,0) holds values below 10^38 exactly; larger amounts decode to null.
    ok = F.col("amount").isNotNull()
    # High and low digits are summed apart, so no sum overflows on the way.
    half = F.lit("1" + "0" * 20).cast("decimal(21,0)")
    low = F.when(ok, (F.col("amount") % half) * F.col("sign")).otherwise(0)
    high = F.when(ok, F.expr("amount div CAST(1e20 AS DECIMAL(21,0))") * F.col("sign")).otherwise(0)
    sums = legs.groupBy("contract", "account").agg(
        F.sum(high.cast("decimal(20,0)")).alias("high"), F.sum(low.cast("decimal(22,0)")).alias("low"),
        F.count(F.lit(1)).alias("n_logs"), F.count_if(~ok).alias("skipped"))
    # Carry the low sum over before joining; a balance beyond 38 digits is null.
    top = F.col("high").cast("decimal(38,0)") + F.expr("low div CAST(1e20 AS DECIMAL(21,0))")
    balance = F.try_add(F.try_multiply(top.cast("decimal(38,0)"), half), F.col("low") % half)
    return sums.select("contract", "account", balance.try_cast("decimal(38,0)").alias("balance"),
                       "n_logs", "skipped")


def account_activity(logs: DataFrame, account: str) -> DataFrame:
    """Logs touching one account, grouped by transaction, with its roles."""
    acct = account.lower()
    digits = acct[2:]
    t = F.col("topics")
    emitter = F.lower("address") == acct
    frm = F.coalesce(F.lower(topic(t, 1)).endswith(digits), F.lit(False))
    to = F.coalesce(F.lower(topic(t, 2)).endswith(digits), F.lit(False))
    touching = dedupe_logs(logs.where(emitter | frm | to))
    roles = F.array_compact(F.array(F.when(emitter, F.lit("emitter")), F.when(frm, F.lit("from")),
                                    F.when(to, F.lit("to"))))
    return (touching.select("transactionHash", "blockNumber", F.lower("address").alias("a"),
                            roles.alias("r"))
            .groupBy("transactionHash")
            .agg(F.max("blockNumber").alias("blockNumber"), F.count(F.lit(1)).alias("n_logs"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("r")))).alias("roles"),
                 F.array_sort(F.collect_set("a")).alias("contracts")))


def block_range(blocks: DataFrame, start, stop) -> tuple[int | None, int | None]:
    """The first block (``number``, ``mined_at``) at or after ``start`` and the last at or before ``stop``."""
    time = F.col("mined_at")
    return tuple(blocks.agg(F.min(F.when(time >= F.lit(start), F.col("number"))),
                            F.max(F.when(time <= F.lit(stop), F.col("number")))).first())


def account_activity_range(logs: DataFrame, blocks: DataFrame, account: str, first: int | None,
                           last: int | None) -> DataFrame:
    """Transactions with logs of these blocks that touch ``account``, with their times.

    A log touches the account if it comes from it or names it in its second or third
    topic. Logs landed twice change nothing; without a first or last block there is no row.
    """
    own, digits = account.lower(), account.lower()[2:]
    t = F.col("topics")
    roles = [("emitter", F.lower("address") == own), *[
        (name, F.lower(F.substring(topic(t, k), -40, 40)) == digits) for name, k in (("from", 1), ("to", 2))]]
    roles = F.array_compact(F.array(*[F.when(holds, name) for name, holds in roles]))
    inside = F.lit(False) if first is None or last is None else F.col("blockNumber").between(first, last)
    touching = logs.where(inside).withColumn("role", roles).where(F.size("role") > 0)
    found = touching.groupBy("transactionHash").agg(
        F.min("blockNumber").alias("blockNumber"), F.count_distinct("logIndex").alias("n_logs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("role")))).alias("roles"),
        F.array_sort(F.collect_set(F.lower("address"))).alias("contracts"))
    times = blocks.where(F.lit(False) if first is None or last is None else F.col("number").between(first, last))
    return found.join(times.select(F.col("number").alias("blockNumber"), "mined_at"), "blockNumber", "left").select(
        "transactionHash", "blockNumber", "mined_at", "n_logs", "roles", "contracts")


def block_at_time(blocks: DataFrame, time_col: str = "ts") -> DataFrame:
    """For each day, the greatest block whose time is at or before its midnight.

    One small aggregate per day, then a running maximum over days. A block at
    exactly midnight counts for the day that begins with it.
    """
    day = F.to_date(F.col(time_col) - F.expr("INTERVAL 1 MICROSECOND"))
    per_day = blocks.groupBy(day.alias("block_day")).agg(
        F.max(F.struct("blockNumber", time_col)).alias("last"))
    bounds = per_day.agg(F.min("block_day").alias("lo"), F.max("block_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.date_add("lo", 1), F.date_add("hi", 1)))
                         .alias("day"))
    joined = days.join(per_day, F.col("block_day") == F.date_sub("day", 1), "left")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # The days table has one row per calendar day: small enough for one window.
    carried = joined.select("day", F.max("last").over(upto).alias("last")).select(
        "day", F.col("last.blockNumber").alias("block"), F.col(f"last.{time_col}").alias("block_time"))
    return carried.withColumn("midnight", F.to_timestamp("day"))


def _svg_texts():
    """Contents of every text element, nested ones joined; null for malformed XML."""
    @F.pandas_udf("array<string>")
    def texts(images: pd.Series) -> pd.Series:
        out = []
        for image in images:
            try:
                found = None if image is None else [
                    "".join(e.itertext()) for e in ElementTree.fromstring(image).iter()
                    if e.tag.rpartition("}")[2] == "text"]
            except (ElementTree.ParseError, ValueError):
                found = None
            out.append(found)
        return pd.Series(out, dtype=object)
    return texts


METADATA_PREFIX = "data:application/json;base64,"


def decode_token_metadata(meta: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Decode base64 JSON metadata and the text nodes of its embedded SVG.

    ``ok`` is true when the uri is a base64 JSON data URI whose payload is a
    JSON object. ``texts`` lists the SVG ``<text>`` contents in document order;
    null when the image is missing, malformed or not an SVG data URI.
    """
    uri = F.col(uri_col)
    body = F.substring(uri, len(METADATA_PREFIX) + 1, 1 << 30)
    raw = F.try_to_binary(body, F.lit("base64"))
    text = F.when(F.try_validate_utf8(raw.cast("string")).isNotNull(), raw.cast("string"))
    doc = F.try_parse_json(text)
    is_object = doc.isNotNull() & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    ok = F.coalesce(uri.startswith(METADATA_PREFIX), F.lit(False)) & raw.isNotNull() & is_object
    image = F.try_variant_get(doc, "$.image", "string")
    svg_bytes = F.try_to_binary(F.substring_index(image, ",", -1), F.lit("base64"))
    svg = F.try_validate_utf8(svg_bytes.cast("string"))
    is_svg = F.coalesce(image.startswith("data:image/svg+xml"), F.lit(False)) & svg.isNotNull() \
        & F.coalesce(svg.contains("<svg"), F.lit(False))
    texts = F.when(is_svg, _svg_texts()(svg))
    return meta.select(
        "*", ok.alias("ok"),
        F.when(ok, F.try_variant_get(doc, "$.name", "string")).alias("meta_name"),
        F.when(ok, F.try_variant_get(doc, "$.description", "string")).alias("meta_description"),
        F.when(ok, texts).alias("texts"))


def event_layouts(spark, events: list[dict]) -> DataFrame:
    """A small table of event layouts, one row for each topic0.

    ``events``: dicts with ``topic0``, ``name``, optional ``contract`` (None for any
    contract) and ``inputs`` [(name, type, indexed)]. Each argument keeps its place among
    the topics or among the data; ``types`` lists the data's types where one of them takes
    more than a word.
    """
    rows = {}
    for e in events:
        args, places = [], {True: 1, False: 0}
        for name, kind, indexed in e["inputs"]:
            args.append((name, kind, indexed, places[indexed]))
            places[indexed] += 1
        kinds = [kind for _, kind, indexed in e["inputs"] if not indexed]
        plain = all(SINGLE.match(kind) for kind in kinds)
        rows.setdefault(e["topic0"].lower(), []).append(
            ((e.get("contract") or "").lower(), e["name"], places[True], len(kinds), args,
             None if plain else ",".join(kinds)))
    schema = ("topic0 string, layouts array<struct<contract:string,event:string,n_topics:int,n_data:int,"
              "args:array<struct<name:string,type:string,indexed:boolean,place:int>>,types:string>>")
    return spark.createDataFrame(list(rows.items()), schema)


def pick_layout(logs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Logs of known events with ``layout``: the contract's own one before a general one.

    Its args are null if the event is known, but not with as many topics. The layout table
    has a row for each event and is broadcast, so logs don't shuffle.
    """
    t = F.col("topics")
    joined = logs.withColumn("__topic0", F.lower(topic(t, 0))).join(
        F.broadcast(layouts.withColumnRenamed("topic0", "__known")), F.col("__topic0") == F.col("__known"))

    def fitting(contract: Column) -> Column:
        return F.get(F.filter("layouts", lambda x: (x["contract"] == contract) & (x["n_topics"] == F.size(t))), F.lit(0))
    unfit = F.get("layouts", F.lit(0))
    for name in ("args", "types"):
        unfit = unfit.withField(name, F.lit(None).cast(
            layouts.schema["layouts"].dataType.elementType[name].dataType))
    return joined.select(*logs.columns, F.coalesce(
        fitting(F.lower("address")), fitting(F.lit("")), unfit).alias("layout"))


def _word_text(word: Column, kind: Column) -> Column:
    """One 32-byte word as text; numbers of more than 38 digits stay hex."""
    word = F.lower(word)
    whole = F.concat(F.lit("0x"), word)
    below = kind.startswith("int") & (F.substring(word, 1, 1) >= "8")
    # A negative number is one less than nothing for each bit that isn't set.
    flipped = F.translate(word, "0123456789abcdef", "fedcba9876543210")
    negative = -F.try_add(hex_to_decimal(flipped), F.lit(1).cast("decimal(38,0)"))
    number = F.when(below, negative).otherwise(hex_to_decimal(word))
    size = F.regexp_extract(kind, r"^bytes(\d+)$", 1).try_cast("int")
    return (F.when(kind == "address", word_to_address(word))
            .when(kind == "bool", F.when(F.ltrim(word, F.lit("0")) == "", "false").otherwise("true"))
            .when(kind.rlike("^u?int"), F.coalesce(number.cast("string"), whole))
            .when(size.isNotNull(), F.concat(F.lit("0x"), F.substring(word, F.lit(1), 2 * size)))
            .otherwise(whole))


def decode_picked(picked: DataFrame) -> DataFrame:
    """``event``, ``args`` (name to text) and ``problem`` in place of the layout.

    Addresses are in lower case, numbers decimal, truth values true or false, lists and
    groups JSON text. Topics hold only a hash of an argument that takes more than a word:
    it stays hex. Logs that don't hold their arguments have a problem and null args:
    ``topics`` (another number of them), ``short_data``, ``bad_hex`` or ``bad_text``.
    """
    layout, t = F.col("layout"), F.col("topics")
    rest = [c for c in picked.columns if c != "layout"]
    # Only data with arguments of more than a word leaves the JVM.
    read = picked.withColumn("__read", decode_arguments(
        layout["types"], F.when(layout["types"].isNotNull(), F.col("data"))))
    plain = layout["types"].isNull()
    data = F.substring("data", 3, 1 << 30)
    words = F.concat_ws("", F.transform(t, lambda x: F.substring(x, 3, 64)))
    problem = (F.when(layout["args"].isNull(), "topics")
               .when(~plain, F.col("__read.problem"))
               .when(F.coalesce(F.length(data), F.lit(0)) < 64 * layout["n_data"], "short_data")
               .when(F.exists(t, lambda x: F.length(x) != 66), "topics")
               .when(~F.concat(words, data).rlike("^[0-9a-fA-F]*$"), "bad_hex"))

    def text(a: Column) -> Column:
        return (F.when(a["indexed"], _word_text(F.substring(F.get(t, a["place"]), 3, 64), a["type"]))
                .when(plain, _word_text(F.substring(data, a["place"] * 64 + 1, F.lit(64)), a["type"]))
                .otherwise(F.get(F.col("__read.texts"), a["place"])))
    args = F.map_from_entries(F.transform(layout["args"], lambda a: F.struct(a["name"], text(a))))
    return read.withColumn("problem", problem).select(
        *rest, layout["event"].alias("event"), F.when(F.col("problem").isNull(), args).alias("args"), "problem")


def decode_events(logs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Logs of known events, decoded as ``decode_picked`` says; others give nothing."""
    return decode_picked(pick_layout(logs, layouts))


def multi_token_changes(decoded: DataFrame) -> DataFrame:
    """Decoded multi-token events with the tokens that each moves.

    ``pairs`` lists (id, value) of a transfer of one or several tokens, and the id alone of
    a new link. ``problem`` also names ids and values that differ in number (``uneven``) or
    reach 2^63 (``too_large``).
    """
    args = F.col("args")

    def listed(one: str, many: str) -> Column:
        texts = F.coalesce(F.from_json(args[many], "array<string>"), F.array(args[one]))
        return F.transform(texts, lambda x: x.try_cast("long"))
    ids, values = listed("id", "ids"), F.when(F.col("event") != "URI", listed("value", "values"))
    found = decoded.withColumn("__ids", ids).withColumn("__values", F.coalesce(values, F.array_repeat(F.lit(0).cast("long"), 1)))
    large = F.exists(F.concat("__ids", "__values"), lambda x: x.isNull())
    return found.select(*[c for c in decoded.columns if c != "problem"], F.coalesce(
        "problem", F.when(F.size("__ids") != F.size("__values"), "uneven").when(large, "too_large")).alias("problem"),
        F.arrays_zip(F.col("__ids").alias("id"), F.col("__values").alias("value")).alias("pairs"))


def multi_token_holdings(changes: DataFrame) -> DataFrame:
    """(account, token_id, balance, uri) of every balance that isn't zero.

    ``changes`` come from ``multi_token_changes``, without problems, with ``blockNumber``
    and ``logIndex``. Sums combine before the shuffle, so one account or token may have a
    third of all transfers.
    """
    pair = F.col("pair")
    moves = changes.where(F.col("event") != "URI").select(
        F.col("args")["from"].alias("from"), F.col("args")["to"].alias("to"), F.explode("pairs").alias("pair"))
    legs = moves.select(pair["id"].alias("token_id"), F.inline(F.array(
        F.struct(F.col("to").alias("account"), pair["value"].cast("decimal(19,0)").alias("change")),
        F.struct(F.col("from").alias("account"), (-pair["value"]).cast("decimal(19,0)").alias("change")))))
    held = (legs.where(F.col("account") != ZERO_ADDRESS).groupBy("account", "token_id")
            .agg(F.sum("change").cast("decimal(38,0)").alias("balance")).where(F.col("balance") != 0))
    links = changes.where(F.col("event") == "URI").groupBy(F.get("pairs", F.lit(0))["id"].alias("token_id")).agg(
        F.max_by(F.col("args")["value"], F.struct("blockNumber", "logIndex")).alias("uri"))
    return held.join(links, "token_id", "left").select("account", "token_id", "balance", "uri")
