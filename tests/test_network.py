import ipaddress

import pyarrow.parquet as pq
import pytest

from quarry.plans import network as N
from tests import ipref


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parse_ip_specs_matches_reference(spark, sf, tmp_path):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    got = {r["line_id"]: (r["lo"], r["hi"], r["error"])
           for r in N.parse_ip_specs(spark, base).collect()}
    want = {}
    for r in _rows(f"{base}/ip_lines.parquet"):
        p = ipref.parse_spec(r["line"])
        if p is not None:
            want[r["line_id"]] = p
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_collapse_and_split_match_reference(spark, sf):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    ivs = {}
    for r in _rows(f"{base}/ip_lines.parquet"):
        p = ipref.parse_spec(r["line"])
        if p and p[2] is None:
            ivs.setdefault(r["list_name"], []).append(p[:2])
    want = ipref.collapse(ivs)
    got = {}
    for r in N.collapse_ip_ranges(spark, base).collect():
        got.setdefault(r["list_name"], []).append((r["network"], r["lo"], r["hi"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    split = N.split_ip_blocks(spark, base)
    want_split = set()
    totals = {}
    for name, nets in want.items():
        totals[name] = sum(hi - lo + 1 for _, lo, hi in nets)
        for text, _, _ in nets:
            n = ipaddress.IPv4Network(text)
            subs = n.subnets(new_prefix=24) if n.prefixlen < 24 else [n]
            for s in subs:
                want_split.add((name, str(s), s.prefixlen, totals[name]))
    got_split = {(r["list_name"], r["network"], r["prefix"], r["total"]) for r in split.collect()}
    assert got_split == want_split


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_containment_and_country_match_brute_force(spark, sf):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    nets = [(r, ipaddress.ip_network(r["network"], strict=False))
            for r in _rows(f"{base}/geo_networks.parquet")]
    locs = {r["geoname_id"]: r for r in _rows(f"{base}/geo_locations.parquet")}
    want_pairs, want_country = set(), {}
    regions = {}
    lines = _rows(f"{base}/ip_lines.parquet")
    for r in lines:
        regions.setdefault(r["list_name"], set())
        blk = ipref.parse_block(r["line"])
        if blk is not None:
            for nr, n in nets:
                if n.version == blk.version and blk.subnet_of(n):
                    want_pairs.add((r["line_id"], nr["network"], n != blk))
        addr = ipref.parse_block(r["line"], addresses_only=True)
        if addr is not None:
            containing = [(n.prefixlen, nr) for nr, n in nets
                          if n.version == addr.version and addr.subnet_of(n)]
            for _, nr in containing:
                regions[r["list_name"]].add(nr["geoname_id"])
            best = min(containing, key=lambda x: x[0])[1] if containing else None
            loc = locs.get(best["geoname_id"]) if best else None
            want_country[r["line_id"]] = (
                r["line"].strip(), best["network"] if best else None,
                loc["country_iso_code"] if loc else None, loc["country_name"] if loc else None)
    got_pairs = {(r["line_id"], r["network"], r["strict"])
                 for r in N.cidr_containment_join(spark, base).collect()}
    assert got_pairs == want_pairs
    got_country = {r["line_id"]: (r["address"], r["network"], r["country_iso_code"],
                                  r["country_name"])
                   for r in N.ip_to_country(spark, base).collect()}
    assert got_country == want_country
    got_regions = {r["list_name"]: r["n_regions"] for r in N.count_ip_regions(spark, base).collect()}
    assert got_regions == {k: len(v) for k, v in regions.items()}
