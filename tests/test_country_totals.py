"""Addresses by country against a walk over the boundaries of all ranges."""

import ipaddress
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import network


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_country_totals(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    codes = {r["geoname_id"]: r["country_iso_code"] for r in pq.read_table(f"{base}/geo_locations.parquet").to_pylist()}
    networks = []
    for r in pq.read_table(f"{base}/geo_networks.parquet").to_pylist():
        if ":" not in r["network"]:
            n = ipaddress.IPv4Network(r["network"], strict=False)
            networks.append((int(n[0]), int(n[-1]), codes.get(r["geoname_id"])))
    networks.sort(key=lambda n: (n[0], -n[1]))
    widest = []                                # networks nest or lie apart
    for n in networks:
        if not widest or n[0] > widest[-1][1]:
            widest.append(n)
    want = defaultdict(Counter)
    for r in network.collapse_ip_ranges(spark, base).collect():
        left = r.hi - r.lo + 1
        for lo, hi, code in widest:
            shared = min(hi, r.hi) - max(lo, r.lo) + 1
            if shared > 0:
                want[r.list_name][code] += shared
                left -= shared
        want[r.list_name][None] += left
    rows = network.ip_country_totals_job(spark, base).collect()
    got = {(r.list_name, r.country_iso_code): r.n_addresses for r in rows}
    assert got == {(name, code): n for name, found in want.items() for code, n in found.items() if n}
    assert len(got) == len(rows) and all(abs(sum(r.share for r in rows if r.list_name == n) - 1) < 1e-9 for n in want)
    totals = network.split_ip_blocks(spark, base).groupBy("list_name").agg(F.max("total"))
    assert {r[0]: r[1] for r in totals.collect()} == {name: sum(found.values()) for name, found in want.items()}
