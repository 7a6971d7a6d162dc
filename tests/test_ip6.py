"""IPv6 lists against the standard library, on stored and made-up lines."""

import ipaddress
import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quarry.functions import ip6
from quarry.operators.scans import union_ranges
from quarry.plans import network


def _range(line):
    """The networks of a valid line, by the standard library."""
    if "%" in line:
        raise ValueError(line)
    if "/" in line:
        return [ipaddress.IPv6Network(line, strict=False)]
    first, last = (ipaddress.IPv6Address(x) for x in (line.split("-") if "-" in line else (line, line)))
    return list(ipaddress.summarize_address_range(first, last))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_lists(spark, sf, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    lists, bad = defaultdict(list), set()
    for row in [r for t in ("ip_lines", "ip6_lines") for r in pq.read_table(f"{base}/{t}.parquet").to_pylist()]:
        line = re.sub(r"\s", "", row["line"] or "").replace("--", "-")
        if ":" in line:
            try:
                lists[row["list_name"]] += _range(line)
            except ValueError:
                bad.add(row["line_id"])
    want = {(name, int(n.network_address), n.prefixlen, str(n.num_addresses), str(sum(x.num_addresses for x in merged)))
            for name, found in lists.items() for merged in [list(ipaddress.collapse_addresses(found))] for n in merged}
    rows = network.ip_list_v6_cleanup(spark, base, str(tmp_path / "out")).collect()
    got = {(r.list_name, int(n.network_address), n.prefixlen, r.n_addresses, r.total)
           for r in rows for n in [ipaddress.IPv6Network(r.network)]}
    assert len(rows) == len(want) > 0 and got == want
    assert {r.line_id for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()} == bad


def test_spelling():
    rng = random.Random(1)
    for value in [0, 1, 2**128 - 1, 0xFFFF01020304, *(sum((rng.random() < 0.4) * rng.randrange(2**16) << 16 * k
                                                           for k in range(8)) for _ in range(500))]:
        text = ip6.address_text(value)
        assert int(ipaddress.IPv6Address(text)) == value and "." not in text
        if value >> 32 != 0xFFFF:                # the library writes these with a dotted end
            assert text == str(ipaddress.IPv6Address(value))
    assert ip6.parse_range("2001:DB8::5/127") == (0x20010DB8 << 96 | 4, 0x20010DB8 << 96 | 6)
    for bad, reason in [("::1/129", "bad_mask"), ("::1/", "bad_mask"), ("::2-::1", "reversed"), ("fe80::1%eth0", "bad_address"),
                        ("1::2::3", "bad_address"), ("::1-::2-::3", "bad_address")]:
        with pytest.raises(ValueError, match=reason):
            ip6.parse_range(bad)


def test_joined_ranges_of_a_busy_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaab"), a, a + rng.randrange(1, 40)) for a in (rng.randrange(60_000) for _ in range(3000))]
    want = []
    for name in "ab":
        covered = sorted({x for g, a, b in rows if g == name for x in range(a, b)})
        begins = [x for x, before in zip(covered, [-9, *covered]) if x != before + 1]
        ends = [x + 1 for x, after in zip(covered, [*covered[1:], 10**9]) if after != x + 1]
        want += [(name, *pair) for pair in zip(begins, ends)]
    got = union_ranges(spark.createDataFrame(rows, "g string, a long, b long"), ["g"], "a", "b")
    assert sorted(map(tuple, got.collect())) == want
