"""One odd row among good ones: it gives a null or its own value and fails nothing.

All values are made up for the tests.
"""

import base64
import json

from pyspark.sql import functions as F
from quarry.functions.numbers import decimal_product
from quarry.operators import ledger, synth, udf


def test_svg_texts(spark):
    def uri(svg):
        image = "data:image/svg+xml;base64," + base64.b64encode(svg.encode()).decode()
        return ledger.METADATA_PREFIX + base64.b64encode(json.dumps({"image": image}).encode()).decode()
    rows = [(1, uri('<svg xmlns="http://www.w3.org/2000/svg"><text>A<tspan>b</tspan></text><text/></svg>')),
            (2, uri("<svg><text>cut")), (3, uri("<svg></svg>"))]
    got = ledger.decode_token_metadata(spark.createDataFrame(rows, "k int, uri string"))
    assert {r["k"]: r["texts"] for r in got.collect()} == {1: ["Ab", ""], 2: None, 3: []}


def test_product_is_rounded_once(spark):
    rows = [(0.49999999, 1), (0.5, 1), (-0.5, 1), (2.5, 3), (-1.25, 2), (1e15, 7), (None, 1)]
    got = spark.createDataFrame(rows, "a double, b int").select(decimal_product("a", "b")).collect()
    assert [None if r[0] is None else int(r[0]) for r in got] == [0, 1, -1, 8, -3, 7 * 10**15, None]


def test_lookup_keeps_the_row_count(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id int, v string")
    got = udf.map_with_lookup(df, "k", lookup, "id", "v", lambda v, k: f"{v}", "string", "out")
    assert {r.k: r.out for r in got.collect()} == {1: "b", 2: "None", None: "None"}


def test_unique_numbers_of_huge_tables(spark):
    n = 10_000_000_000
    ids = spark.range(n - 1000, n)
    got = {r[0] for r in ids.select(synth._permute(F.col("id"), n, 5)).collect()}
    assert len(got) == 1000 and all(0 <= x < n for x in got)
