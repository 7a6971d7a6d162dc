"""Owners over time, as-of joins, related filters and multi-token holdings, mostly on made-up rows."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.functions.abi import argument_texts
from quarry.functions.hexcodec import ZERO_ADDRESS
from quarry.operators import ledger as lg
from quarry.operators import scans
from quarry.plans import history, multi_token
from quarry.plans.chain import CUSTODIANS, MULTI_TOKEN_COLLECTION, TRANSFER_BATCH_TOPIC, \
    TRANSFER_SINGLE_TOPIC, URI_TOPIC


def word(number):
    return (number % 2**256).to_bytes(32, "big").hex()


def test_nested_arguments():
    text = "abcé".encode()
    data = word(0x60) + word(-5) + word(0xA0) + word(1) + word(7) + word(len(text)) + text.hex().ljust(64, "0")
    assert argument_texts("uint256[],int256,string", "0x" + data) == ["[7]", "-5", "abcé"]
    assert argument_texts("(uint8,bool)[2],bytes3", word(1) + word(0) + word(2) + word(1) + "abcdef".ljust(64, "0")) \
        == ["[[1,false],[2,true]]", "0xabcdef"]
    texts = word(0x40) + word(0x80) + word(1) + "61".ljust(64, "0") + word(2) + "6263".ljust(64, "0")
    assert argument_texts("string[]", word(0x20) + word(2) + texts) == ['["a","bc"]']
    for bad, reason in [("", "short_data"), (word(0x20) + word(9), "short_data"), ("zz", "bad_hex"),
                        (word(2**200), "short_data"), (word(0x20) + word(1) + "ff".ljust(64, "0"), "bad_text")]:
        with pytest.raises(ValueError, match=reason):
            argument_texts("string", bad)


def test_decoded_values_and_problems(spark):
    layouts = lg.event_layouts(spark, [
        {"topic0": "0xaa", "name": "Moved", "inputs": [("by", "int256", False), ("ok", "bool", False),
                                                       ("tag", "bytes4", False), ("n", "uint256", False)]},
        {"topic0": "0xbb", "name": "Said", "inputs": [("who", "address", True), ("what", "string", False)]}])
    topic = "0x" + word(0xAB)
    said = "0x" + word(0x20) + word(2) + "6869".ljust(64, "0")
    rows = [("a", ["0xAA"], "0x" + word(-12) + word(0) + "01020304".ljust(64, "0") + word(2**200)),
            ("b", ["0xbb", topic], said), ("c", ["0xbb"], said), ("d", ["0xbb", topic], said[:90]),
            ("e", ["0xcc"], said), ("f", ["0xaa"], "0x" + word(1)), ("g", [], "0x")]
    logs = spark.createDataFrame([("0xC", *r) for r in rows], "address string, id string, topics array<string>, data string")
    # Topics of a known event are full words in stored logs; here the first one is short.
    logs = logs.withColumn("topics", F.transform("topics", lambda t, i: F.when(i == 0, F.rpad(t, 66, "0")).otherwise(t)))
    layouts = layouts.withColumn("topic0", F.rpad("topic0", 66, "0"))
    got = {r.id: (r.event, r.args, r.problem) for r in lg.decode_events(logs, layouts).collect()}
    assert got["a"] == ("Moved", {"by": "-12", "ok": "false", "tag": "0x01020304", "n": "0x" + word(2**200)}, None)
    assert got["b"] == ("Said", {"who": "0x" + word(0xAB)[-40:], "what": "hi"}, None)
    assert {k: got[k][1:] for k in "cdf"} == {"c": (None, "topics"), "d": (None, "short_data"), "f": (None, "short_data")}
    assert set(got) == set("abcdf")


def _holdings(blocks):
    """Balances and links of the stored blocks, one log at a time."""
    logs = {}
    for block in blocks:
        for log in block["logs"] or []:
            if None in log.values() or log["address"].lower() != MULTI_TOKEN_COLLECTION:
                continue
            key = (log["transactionHash"], log["logIndex"])
            if key not in logs or log["ingested_at"] < logs[key][1]["ingested_at"]:
                logs[key] = (block["number"], log)
    held, links = Counter(), {}
    for number, log in logs.values():
        event = log["topics"][0].lower()
        if event == URI_TOPIC:
            place = (number, log["logIndex"], argument_texts("string", log["data"])[0])
            links[int(log["topics"][1], 16)] = max(place, links.get(int(log["topics"][1], 16), place))
        elif event in (TRANSFER_SINGLE_TOPIC, TRANSFER_BATCH_TOPIC):
            kinds = "uint256,uint256" if event == TRANSFER_SINGLE_TOPIC else "uint256[],uint256[]"
            ids, values = (v if isinstance(v, list) else [v] for v in map(eval, argument_texts(kinds, log["data"])))
            for token, value in zip(ids, values):
                held["0x" + log["topics"][3][-40:].lower(), token] += value
                held["0x" + log["topics"][2][-40:].lower(), token] -= value
    return {(a, t, n, links.get(t, (0, 0, None))[2]) for (a, t), n in held.items() if n and a != ZERO_ADDRESS}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_holdings(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    got = [tuple(r) for r in multi_token.multi_token_holdings_job(spark, base).collect()]
    want = _holdings(pq.read_table(f"{base}/blocks.parquet").to_pylist())
    assert len(got) == len(want) > 0 and {(a, t, int(n), u) for a, t, n, u in got} == want


def test_bad_transfers_are_set_aside(spark, tmp_path):
    sides = ["0x" + word(k) for k in (1, 2, 3)]
    batch = word(0x40) + word(0x80) + word(1) + word(5)
    data = {"fine": (TRANSFER_SINGLE_TOPIC, word(5) + word(9)), "big": (TRANSFER_SINGLE_TOPIC, word(5) + word(2**63)),
            "uneven": (TRANSFER_BATCH_TOPIC, batch + word(0)), "cut": (TRANSFER_BATCH_TOPIC, batch),
            "many": (TRANSFER_BATCH_TOPIC, word(0x40) + word(0xA0) + word(2) + word(5) * 2 + word(2) + word(1) * 2)}
    logs = [(MULTI_TOKEN_COLLECTION.upper().replace("X", "x"), [t, *sides], "0x" + d, name, 0, "2025-01-01")
            for name, (t, d) in data.items()]
    spark.createDataFrame([(1, logs), (2, [])], "number long, logs array<struct<address:string,topics:array<string>,"
                          "data:string,transactionHash:string,logIndex:int,ingested_at:string>>") \
        .write.parquet(str(tmp_path / "blocks.parquet"))
    out = str(tmp_path / "out")
    got = {tuple(r) for r in multi_token.multi_token_holdings_job(spark, str(tmp_path), out).collect()}
    a, b = ("0x" + word(k)[-40:] for k in (2, 3))
    assert got == {(a, 5, -11, None), (b, 5, 11, None)}
    assert {r.transactionHash: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()} == {
        "big": "too_large", "uneven": "uneven", "cut": "short_data"}


def test_owners_of_a_busy_token(spark):
    """A token with most transfers spreads over partitions; its owners still come in order."""
    rng = random.Random(3)
    contract, custody = next((c, a[0]) for c, a in CUSTODIANS.items())
    people = [*("0x" + word(k)[-40:] for k in range(1, 4)), custody, ZERO_ADDRESS]
    rows = [(i, contract.upper().replace("X", "x"), rng.choice([7] * 9 + [8, 9]), i // 3, rng.randrange(4),
             rng.choice(people), rng.choice(people)) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, contract string, token_id int, blockNumber int, logIndex int, "
                                        "from string, to string")
    want = []
    for token in (7, 8, 9):
        history_, last = [], None
        for i, _, t, block, log, frm, to in sorted((r for r in rows if r[2] == token), key=lambda r: (r[3], r[4], r[0])):
            owner = frm if to == custody and frm not in (custody, ZERO_ADDRESS) else to
            if owner != last:
                history_.append([token, len(history_) + 1, owner, block, log, None])
                last = owner
        for one, two in zip(history_, history_[1:]):
            one[-1] = two[3]
        want += history_
    got = lg.owner_history(table, CUSTODIANS).drop("contract").collect()
    assert sorted(map(list, got), key=lambda r: r[:2]) == want


def test_as_of_join_matches_a_search(spark):
    rng = random.Random(6)
    values = [(rng.randrange(500), k, f"v{k}") for k in range(200)] + [(None, 999, "none")]
    rows = [(rng.randrange(-9, 600), f"r{k}") for k in range(400)] + [(None, "x"), (5, "r1"), (5, "r1")]
    left = spark.createDataFrame(rows, "t long, name string")
    right = spark.createDataFrame(values, "t long, k int, v string")
    got = scans.as_of_join(left, right, "t", [], ["v"], ["k"]).collect()

    def latest(t):
        known = [] if t is None else [x for x in values if x[0] is not None and x[0] <= t]
        return max(known)[2] if known else None
    assert sorted(map(str, got)) == sorted(f"Row(t={t}, name={n!r}, v={latest(t)!r})" for t, n in rows)


def test_given_blocks_override_the_dates(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    every = history.account_activity_range(spark, base, first_block=0, last_block=2**60)
    whole = lg.account_activity(spark.read.parquet(f"{base}/raw_logs.parquet"), CUSTODIANS[next(iter(CUSTODIANS))][0])
    assert {r[0] for r in every.select("transactionHash").collect()} == {
        r[0] for r in whole.select("transactionHash").collect()}
    assert history.account_activity_range(spark, base, first_block=5, last_block=4).count() == 0
