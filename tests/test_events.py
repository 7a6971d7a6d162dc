import os

from pyspark.sql import functions as F

from quarry.operators import changes as ch
from quarry.operators import ledger as lg
from quarry.plans.chain import APPROVAL_FOR_ALL_TOPIC, APPROVAL_TOPIC, COLLECTION_A, \
    TRANSFER_TOPIC
from quarry.plans.ledger import TRACKED

EVENTS = [
    {"topic0": TRANSFER_TOPIC, "name": "Transfer",
     "inputs": [("from", "address", True), ("to", "address", True), ("value", "uint256", False)]},
    {"topic0": TRANSFER_TOPIC, "name": "Transfer", "contract": COLLECTION_A,
     "inputs": [("from", "address", True), ("to", "address", True),
                ("tokenId", "uint256", True)]},
    {"topic0": APPROVAL_TOPIC, "name": "Approval",
     "inputs": [("owner", "address", True), ("spender", "address", True),
                ("value", "uint256", False)]},
    {"topic0": APPROVAL_FOR_ALL_TOPIC, "name": "ApprovalForAll",
     "inputs": [("owner", "address", True), ("operator", "address", True),
                ("approved", "bool", False)]},
]


def test_decode_events_matches_transfer_decoder(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    logs = spark.read.parquet(f"{base}/raw_logs.parquet")
    decoded = lg.decode_events(lg.dedupe_logs(logs), lg.event_layouts(spark, EVENTS))
    a = decoded.where((F.col("event") == "Transfer") & (F.lower("address") == COLLECTION_A))
    got = {(r["transactionHash"], r["logIndex"]): (r["args"]["from"], r["args"]["to"],
                                                   int(r["args"]["tokenId"])) for r in a.collect()}
    want = {(r["transactionHash"], r["logIndex"]): (r["from"], r["to"], r["token_id"])
            for r in lg.decode_transfers(logs, [COLLECTION_A], TRANSFER_TOPIC).collect()}
    assert got == want
    kinds = {r["event"] for r in decoded.select("event").distinct().collect()}
    assert kinds == {"Transfer", "Approval", "ApprovalForAll"}
    approvals = decoded.where("event = 'ApprovalForAll'").select(F.col("args")["approved"]) \
        .distinct().collect()
    assert {r[0] for r in approvals} <= {"true", "false"}


def test_get_or_create_matches_any_key_set(spark):
    target = spark.createDataFrame([(1, "a", 10, "x"), (2, "b", 20, "y")],
                                   "id long, email string, phone int, name string")
    cands = spark.createDataFrame([("a", 99, "q"), ("zz", 20, "r"), ("c", 30, "s"), ("c", 30, "s")],
                                  "email string, phone int, name string")
    result, nxt = ch.get_or_create(target, cands, [["email"], ["phone"]])
    got = {(r["email"], r["phone"]): (r["id"], r["created"]) for r in result.collect()}
    assert got == {("a", 99): (1, False), ("zz", 20): (2, False), ("c", 30): (3, True)}
    assert nxt.count() == 3
