"""Token metadata decoding against the standard library; synthetic tables'
keys, uniqueness and independence of partitioning."""

import base64
import binascii
import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import synth as sy
from quarry.plans import synth as SY
from quarry.plans import tokens as TK

PREFIX = "data:application/json;base64,"


def _decode(uri):
    if uri is None or not uri.startswith(PREFIX):
        return (False, None, None, None)
    try:
        doc = json.loads(base64.b64decode(uri[len(PREFIX):], validate=True).decode("utf-8"))
    except (ValueError, binascii.Error, UnicodeDecodeError):
        return (False, None, None, None)
    if not isinstance(doc, dict):
        return (False, None, None, None)
    image = doc.get("image")
    texts = None
    if isinstance(image, str) and image.startswith("data:image/svg+xml"):
        svg = base64.b64decode(image.rsplit(",", 1)[-1]).decode("utf-8")
        root = ET.fromstring(svg)
        texts = [t.text for t in root.iter() if re.sub(r"^\{.*\}", "", t.tag) == "text" and t.text]
    return (True, doc.get("name"), doc.get("description"), texts)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_token_metadata(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = pq.read_table(f"{base}/token_metadata.parquet").to_pylist()
    got = sorted(((r["contract"], r["token_id"], str(r["fetched_at"])), (r["ok"], r["meta_name"],
                  r["meta_description"], r["texts"]))
                 for r in TK.decode_token_metadata(spark, base).collect())
    want = sorted(((r["contract"], r["token_id"], str(r["fetched_at"])), _decode(r["uri"]))
                  for r in rows)
    assert got == want


def test_generated_table_is_keyed_and_reproducible(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = SY.generate_table(spark, base)
    n = pq.read_metadata(f"{base}/tokens.parquet").num_rows
    assert a.count() == n
    assert a.select("id").distinct().count() == n
    assert a.select("token_id").distinct().count() == n
    assert a.where(F.col("class").isNotNull() | F.col("total_reward").isNotNull()).count() == 0
    b = SY.generate_table(spark, base).repartition(7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_generated_children_name_existing_parents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    kids = SY.generate_related(spark, base)
    customers = spark.read.parquet(f"{base}/customer.parquet")
    assert kids.join(customers, kids.c_custkey == customers.c_custkey, "left_anti").count() == 0
    inherited = kids.join(customers.select("c_custkey", F.col("c_nationkey").alias("n")),
                          "c_custkey")
    assert inherited.where(F.col("n") != F.col("c_nationkey")).count() == 0
    assert kids.select("o_orderkey").distinct().count() == kids.count()


def test_people_phones_unique(spark):
    people = sy.generate_people(spark, 5000, seed=3)
    assert people.select("phone").distinct().count() == 5000


def test_clone_table_schema_keeps_columns_nullability_and_keys(spark):
    from quarry.sources.catalog import recorded_keys
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clone = TK.clone_table_schema(spark, base)
    tokens = spark.read.parquet(f"{base}/tokens.parquet")
    assert clone.count() == 0
    assert [(f.name, f.dataType) for f in clone.schema.fields] == \
        [(f.name, f.dataType) for f in tokens.schema.fields]
    assert {f.name for f in clone.schema.fields if not f.nullable} == {"id", "contract", "token_id"}
    assert recorded_keys(clone) == {"primary_key": ["id"], "unique": [["contract", "token_id"]]}
