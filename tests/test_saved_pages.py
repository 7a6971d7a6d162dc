"""Saved API pages, late charset declarations and jobs over empty tables."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from quarry.plans import game, ledger, tokens
from quarry.sources.api_pages import flatten_pages


def _records(body):
    try:
        page = json.loads(body or "")
    except ValueError:
        return None, None, []
    return page.get("page"), page.get("total"), page.get("result") or []


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_saved_record_comes_out(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    want = []
    for row in pq.read_table(f"{base}/saved_pages.parquet").to_pylist():
        if row["contract"] is not None:
            page, total, found = _records(row["body"])
            want += [(row["page_id"], page, int(r["token_id"]), r["metadata"], total, False) for r in found]
            want += [] if found else [(row["page_id"], page, None, None, total, True)]
    got = tokens.api_page_flatten(spark, base).select(
        "page_id", "page", "token_id", "metadata", "total_result", "missing_result").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_pages_without_records_are_flagged(spark):
    # Made up for the test: an empty list, another value, an error, cut text, nothing.
    docs = ['{"total":3,"page":1,"result":[{"a":"x"},{"a":"y"}]}', '{"page":2,"result":[]}',
            '{"page":3,"result":"none"}', '{"message":"Rate limit"}', '{"page":5,"result":[{"a"', None]
    table = spark.createDataFrame(list(enumerate(docs)), "n int, doc string")
    rows = flatten_pages(table, "doc", T.StructType([T.StructField("a", T.StringType())]), ["n"]).collect()
    assert sorted((r.n, r.a or "", r.missing_result) for r in rows) == [
        (0, "x", False), (0, "y", False), *((n, "", True) for n in range(1, 6))]


@pytest.mark.parametrize("job,table", [
    (game.stake_progress, "stakes"), (game.upcoming_stakes, "stakes"), (game.stake_range_filter, "stakes"),
    (ledger.scan_logs, "raw_logs")])
def test_jobs_over_empty_tables(spark, tmp_path, job, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{base}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
