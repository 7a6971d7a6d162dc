"""Value tests of jobs on rows made up here: edge cases that small tables seldom hold."""

import datetime
import glob
import os

import pytest

from quarry.operators import changes, ledger, profile
from quarry.plans import entities, tokens
from quarry.plans.chain import TRANSFER_TOPIC


def test_csv_export_has_the_schema_columns_only(spark, sf001, tmp_path):
    entities.entity_csv_export(spark, sf001, str(tmp_path / "out"))
    with open(glob.glob(f"{tmp_path}/out/*/part-*.csv")[0], encoding="utf-8") as file:
        assert file.readline().strip().split(",") == list(entities.ENTITY_COLUMNS)


def test_all_metrics_agree_with_three(spark, sf001):
    few = entities.relation_average(spark, sf001)
    assert sorted(map(str, entities.relation_average_all_metrics(spark, sf001)
                      .select(*few.columns).collect())) == sorted(map(str, few.collect()))


def test_signed_zeros_are_one_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")
    assert profile.profile_columns(df).first()["n_distinct"] == 1


def test_upsert_twice_adds_nothing(spark):
    target = spark.createDataFrame([(1, "c", 5, "a")], "id long, contract string, token_id int, owner string")
    source = spark.createDataFrame([("c", None, "b"), ("c", 5, "d")],
                                   "contract string, token_id int, owner string")
    once = changes.upsert(target, source, ["contract", "token_id"], ["owner"])
    twice = changes.upsert(once, source, ["contract", "token_id"], ["owner"])
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == 2


def test_balances_of_large_and_own_transfers(spark):
    def word(n):
        return "0x" + f"{n:064x}"
    moves = [(1, 2, 9 * 10**37), (1, 2, 9 * 10**37), (2, 1, 9 * 10**37), (2, 2, 7), (1, 2, 10**38)]
    rows = [("0xC", [TRANSFER_TOPIC, word(a), word(b)], word(n), 1, f"t{i}", 0, i, datetime.datetime(2024, 1, 1))
            for i, (a, b, n) in enumerate(moves)]
    table = spark.createDataFrame(rows, "address string, topics array<string>, data string, blockNumber long, "
                                        "transactionHash string, transactionIndex int, logIndex int, "
                                        "ingested_at timestamp")
    got = {int(r.account, 16): (int(r.balance), r.n_logs, r.skipped)
           for r in ledger.account_balances(table, TRANSFER_TOPIC).collect()}
    assert got == {1: (-9 * 10**37, 4, 1), 2: (9 * 10**37, 5, 1)}


def test_block_at_midnight(spark):
    at = datetime.datetime
    rows = [(1, at(2024, 1, 1, 5)), (2, at(2024, 1, 2)), (3, at(2024, 1, 2, 0, 0, 1)), (4, at(2024, 1, 4, 9))]
    got = ledger.block_at_time(spark.createDataFrame(rows, "blockNumber long, ts timestamp")).collect()
    assert [(r.day.day, r.block) for r in got] == [(2, 2), (3, 3), (4, 3), (5, 4)]


def test_next_token_table_keeps_all_tokens(spark, sf001):
    made = tokens.get_or_create_tokens(spark, sf001).where("created").count()
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:").rsplit("/", 1)[0]
    newest = max(glob.glob(f"{root}/quarry-output/tokens_created-*"), key=os.path.getmtime)
    assert spark.read.parquet(newest).count() == made + spark.read.parquet(f"{sf001}/tokens.parquet").count()
