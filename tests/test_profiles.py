"""Column profiles and JSON round trips against plain Python."""

import json
import math
import os
import statistics

import pyarrow.parquet as pq
import pytest

from quarry.operators import profile as prof
from quarry.operators import scoring as sc
from quarry.plans import entities as E
from quarry.plans import game as G


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, pq.read_table(f"{base}/entities.parquet").to_pylist()


def test_profile_columns(spark, case):
    base, rows = case
    got = {r["column"]: (r["n_null"], r["n_distinct"], r["small_values"])
           for r in E.profile_columns(spark, base).collect()}
    for col in rows[0].keys():
        vals = [_clean(r[col]) for r in rows]
        n_null = sum(v is None for v in vals)
        distinct = sorted({v for v in vals if v is not None})
        if n_null == 0 and len(distinct) > 2:
            assert col not in got
            continue
        n, d, small = got[col]
        assert (n, d) == (n_null, len(distinct))
        if len(distinct) <= 2:
            assert len(small) == len(distinct)


def test_whole_number_columns_keep_their_family(spark):
    table = spark.createDataFrame([(1, None, 2.0, None), (300, None, 5.0, None)],
                                  "a long, b short, c double, d double")
    got = {r["column"]: r["new_type"] for r in prof.downcast_numeric(table).collect()}
    assert got == {"a": "short", "b": "short", "c": "float", "d": "float"}


def test_null_years_relate_to_nothing(spark):
    table = spark.createDataFrame(
        [("a", None, "b&&&a", 1.0, 1), ("b", None, "", 2.0, 2), ("b", 2020, "b", 4.0, 3)],
        "ID1 string, T1 int, ID2 string, F11 double, line int")
    got = sc.relation_aggregate(table, ["F11"], ["line"], group_cols=["T1"], length=1)
    assert {r.line: r.rel_F11 for r in got.collect()} == {1: None, 2: None, 3: 4.0}


def test_rows_to_json_round_trip(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = G.rows_to_json(spark, base)
    for r in docs.limit(50).collect():
        d = json.loads(r["doc"])
        assert set(d) == {"id", "ship_id", "round", "chain", "start_time", "end_time",
                          "total_earning"}
    back = {r["id"]: tuple(r) for r in G.json_to_rows(docs).collect()}
    orig = pq.read_table(f"{base}/detections.parquet").to_pylist()
    for o in orig:
        assert back[o["id"]] == (o["id"], o["ship_id"], o["round"], o["chain"], o["start_time"],
                                 o["end_time"], o["total_earning"])
