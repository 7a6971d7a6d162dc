"""Hand-computed cases for the rules each operator follows.

Ids such as AAAA... below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quarry.functions.hexcodec import hex_to_decimal
from quarry.functions.numbers import compact_number, decimal_product, round_half_up
from quarry.functions.text import year_from_text
from quarry.operators import changes as ch
from quarry.operators import ledger as lg
from quarry.operators import network as net
from quarry.operators import profile as prof
from quarry.operators import scoring as sc

A, B, C, Z = "A" * 32, "B" * 32, "C" * 32, "Z" * 32


def test_relation_average_rules(spark):
    rows = [(A, None, 2020, "f", 1, 1.0), (B, None, 2020, "f", 2, 4.0), (C, None, 2020, "f", 3, None),
            ("R1", f"{A}&&&{B}&&&{B}&&&{C}&&&{Z}&&&x", 2020, "f", 4, None),
            ("R2", None, 2020, "f", 5, None), ("R3", C, 2020, "f", 6, None),
            ("R4", Z, 2020, "f", 7, None), ("R5", A, 2021, "f", 8, None)]
    df = spark.createDataFrame(rows, "ID1 string, ID2 string, T1 short, src_file string, "
                                     "src_line long, F11 float")
    out = sc.relation_aggregate(df, ["F11"], ["src_file", "src_line"], group_cols=["T1"],
                                carry=["ID1"])
    got = {r["ID1"]: r["rel_F11"] for r in out.collect()}
    assert got["R1"] == 3.0  # (1 + 4 + 4) / 3: repeats count, null and unknown skipped
    assert got["R2"] is None and got["R3"] is None and got["R4"] is None
    assert got["R5"] is None  # another year names nothing
    assert len(got) == 8


def test_relation_sum_rules(spark):
    rows = [(A, None, "f", 1, 1.0), (B, None, "f", 2, 4.0), ("R1", f"{A}&&&{B}&&&{Z}", "f", 3, None),
            ("R2", None, "f", 4, None)]
    df = spark.createDataFrame(rows, "ID1 string, ID2 string, src_file string, src_line long, "
                                     "F11 float")
    got = {r["src_line"]: r["rel_sum"] for r in
           sc.relation_sum(df, "F11", ["src_file", "src_line"]).collect()}
    assert got[3] == 5.0 and got[4] == 0.0


def test_drop_retired_uses_file_cutoff(spark):
    ents = spark.createDataFrame(
        [("a", 2022, "f1", 1), ("b", 2021, "f1", 2), ("c", 2021, "f1", 3), ("d", 2021, "f2", 1)],
        "ID1 string, T1 short, src_file string, src_line long")
    retired = spark.createDataFrame([("a", "2021-03-01"), ("b", "2022"), ("c", None),
                                     ("d", "2020-01-01"), ("d", "2020-01-01")],
                                    "ID1 string, date string")
    kept = {r["ID1"] for r in sc.drop_retired(ents, retired).collect()}
    assert kept == {"b"}  # a: 2021 < 2022; c: null counts as 1900; d: 2020 < 2021


def test_year_from_text(spark):
    df = spark.createDataFrame([(" 2012-06-30 ",), ("2013",), ("2020/02/01",), ("",), (None,),
                                ("1885-01-01",), ("junk",)], "d string")
    got = [r[0] for r in df.select(year_from_text("d")).collect()]
    assert got == [2012, 2013, 1900, 1900, 1900, 1900, 1900]


def test_rank_score_examples(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0), (5, None),
                                (6, float("nan"))], "k long, v double").withColumn("g", F.lit(1))
    out = sc.rank_score(df, ["g"], "v", ["k"], name="s", reversed_name="r")
    got = {r["k"]: (r["s"], r["r"]) for r in out.collect()}
    assert got == {1: (300, 1000), 2: (500, 500), 3: (500, 500), 4: (1000, 300),
                   5: (None, None), 6: (None, None)}


def test_rank_score_single_row_group_gets_top_label(spark):
    df = spark.createDataFrame([(1, 5.0, 1), (2, 1.0, 2), (3, 2.0, 2)], "k long, v double, g int")
    got = {r["k"]: r["s"] for r in sc.rank_score(df, ["g"], "v", ["k"], name="s").collect()}
    assert got == {1: 1000, 2: 500, 3: 1000}


def test_row_number_spreads_a_hot_value(spark):
    # A third of the rows share one value; numbering stays dense and in tiebreak order.
    rows = [(i, 7.0 if i % 3 == 0 else float(i), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v double, g int")
    out = sc.group_row_number(df, ["g"], "v", ["k"], name="rn").collect()
    for g in (0, 1):
        mine = sorted((r["v"], r["k"], r["rn"]) for r in out if r["g"] == g)
        assert [x[2] for x in mine] == list(range(1, len(mine) + 1))


def test_pooled_quantiles_match_numpy():
    import numpy as np
    sizes = [3, 7, 1, 12]
    pooled = np.concatenate([np.arange(1, s + 1) for s in sizes])
    want = np.quantile(pooled, np.linspace(0, 1, 11))
    got = sc.pooled_rank_quantiles(sizes)
    assert np.allclose(got, want)


def test_downcast_bounds(spark):
    df = spark.createDataFrame([(126, 127, 1.5, None)], "a int, b int, c double, d double")
    got = {r["column"]: r["new_type"] for r in prof.downcast_numeric(df).collect()}
    assert got == {"a": "byte", "b": "short", "c": "float", "d": "float"}


def test_rounding(spark):
    df = spark.createDataFrame([(2.675, 3), (-2.5, 2), (2.45, 1), (3.0, 1)], "x double, n int")
    got = df.select(round_half_up("x", 2).cast("string"), round_half_up("x", 0).cast("string"),
                    compact_number("x", 1), decimal_product("x", "n").cast("string")).collect()
    assert [tuple(r) for r in got] == [("2.68", "3", "2.7", "8"), ("-2.50", "-3", "-2.5", "-5"),
                                       ("2.45", "2", "2.4", "2"), ("3.00", "3", "3", "3")]


def test_update_from_and_correlated(spark):
    target = spark.createDataFrame([(1, "k1", "old"), (2, "k2", "old")], "id long, k string, v string")
    source = spark.createDataFrame([("k1", "new")], "k string, v string")
    assert {r["id"]: r["v"] for r in ch.update_from(target, source, ["k"], ["v"]).collect()} == \
        {1: "new", 2: "old"}
    assert {r["id"]: r["v"] for r in ch.update_from(target, source, ["k"], ["v"], True).collect()} \
        == {1: "new", 2: None}


def test_upsert_overwrites_with_null_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "k1", "a", "x")], "id long, k string, v string, w string")
    source = spark.createDataFrame([("k1", None), ("k2", "b")], "k string, v string")
    once = ch.upsert(target, source, ["k"], ["v"])
    got = {r["k"]: (r["id"], r["v"], r["w"]) for r in once.collect()}
    assert got == {"k1": (1, None, "x"), "k2": (2, "b", None)}
    twice = ch.upsert(spark.createDataFrame(once.collect(), once.schema), source, ["k"], ["v"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "k1", "a")], "id long, k string, v string")
    source = spark.createDataFrame([("k1", "x"), ("k1", "y")], "k string, v string")
    with pytest.raises(Exception):
        ch.upsert(target, source, ["k"], ["v"]).collect()


def test_insert_ignore_keeps_first_and_null_keys(spark):
    target = spark.createDataFrame([(1, "h1", 0, "a")], "id long, h string, i int, v string")
    source = spark.createDataFrame([("h1", 0, "z", 1), ("h2", 0, "late", 2), ("h2", 0, "early", 1),
                                    (None, 0, "n", 1)], "h string, i int, v string, t int")
    out = ch.insert_ignore(target, source, ["h", "i"], ["t"])
    got = sorted((r["h"] or "", r["v"]) for r in out.collect())
    assert got == [("", "n"), ("h1", "a"), ("h2", "early")]


def test_ip_spec_examples(spark):
    lines = spark.createDataFrame([(1, "10.0.0.1-254"), (2, "10.0.0.4/40"), (3, "10.0.1.9/23"),
                                   (4, "10.0.0.9-10.0.0.3"), (5, "300.1.1.1"), (6, "::1"),
                                   (7, " 10.0.0.5 - - 9 ")], "line_id long, line string")
    spec = {r["line_id"]: (r["lo"], r["hi"], r["error"]) for r in
            net.parse_ip_specs(lines, keep=["line_id"]).collect()}
    assert spec[1] == (167772160, 167772415, None)
    assert spec[2] == (167772164, 167772200, None)
    assert spec[4][2] == "reversed" and spec[5][2] == "bad_octet" and spec[6][2] == "bad_format"
    assert spec[7] == (167772165, 167772169, None)
    cover = lines.where("line_id = 2").select(net.cidr_cover(F.lit(167772164), F.lit(167772200))
                                              .alias("c")).first()["c"]
    assert [(r["lo"] - 167772160, r["prefix"]) for r in cover] == \
        [(4, 30), (8, 29), (16, 28), (32, 29), (40, 32)]


def test_domain_rules_cover(spark):
    rules = spark.createDataFrame([(1, "DOMAIN-SUFFIX,example.com"), (2, "DOMAIN,a.example.com"),
                                   (3, "DOMAIN,badexample.com"), (4, "DOMAIN-KEYWORD,exam"),
                                   (5, "IP-CIDR,1.2.3.4/32")], "position long, rule string")
    suffixes = spark.createDataFrame([("com",), ("co.uk",)], "suffix string")
    parsed = net.parse_domain_rules(rules, suffixes)
    assert parsed.count() == 4
    got = {r["position"]: r["covered_by"] for r in net.shadowed_rules(parsed).collect()}
    assert got == {1: 4, 2: 1, 3: 4}


def test_current_owner_custody_rules(spark):
    zero = "0x" + "0" * 40
    cust = {"0xc": ["0xcust"]}
    rows = [("0xc", 1, 1, 0, "0xuser", "0xcust"), ("0xc", 2, 1, 0, zero, "0xcust"),
            ("0xc", 3, 1, 0, "0xuser", zero), ("0xc", 4, 1, 0, "0xa", "0xb"),
            ("0xc", 4, 2, 0, "0xb", "0xcust")]
    df = spark.createDataFrame(rows, "contract string, token_id int, blockNumber long, "
                                     "logIndex int, from string, to string") \
        .withColumn("transactionHash", F.lit("h"))
    got = {r["token_id"]: r["owner"] for r in lg.current_owner(df, cust).collect()}
    assert got == {1: "0xuser", 2: "0xcust", 3: zero, 4: "0xb"}


def test_hex_amounts(spark):
    df = spark.createDataFrame([("0x" + "0" * 62 + "ff",), ("0x" + "f" * 64,), ("0x",)], "d string")
    got = [r[0] for r in df.select(hex_to_decimal("d").cast("string")).collect()]
    assert got == ["255", None, "0"]
