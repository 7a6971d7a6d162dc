"""IP lists and GeoIP: parse typed lines, merge ranges, CIDR covers, containment.

Containment of an address in a network has no equi key, and a BETWEEN join
plans as a nested loop. Instead each block is masked once per prefix length
that occurs among the networks (at most 33 for IPv4, 129 for IPv6), and the
masked value is equi-joined to the networks: exact, bounded fan-out, and a
shuffle or broadcast hash join that scales with both sides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ip import block_size, block_text, long_to_ipv4, mask_halves, \
    parse_address, parse_block, parse_ipv4_block
from quarry.functions.ip6 import block_totals, cover_ranges, parse_ranges
from quarry.operators.intervals import union_intervals
from quarry.operators.joins import join_on
from quarry.operators.scans import union_ranges

# Characters removed from both ends of a typed line: whitespace as Python's
# str.strip() sees it (Unicode spaces and separators included).
_EDGE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_text(c: Column) -> Column:
    """Trim whitespace (Unicode spaces included) at both ends."""
    return F.regexp_replace(c, rf"^{_EDGE}+|{_EDGE}+$", "")


def clean_line(c: Column) -> Column:
    """Remove spaces, turn '--' into '-', trim whitespace at both ends."""
    s = F.regexp_replace(F.regexp_replace(c, " ", ""), "--", "-")
    return F.regexp_replace(s, rf"^{_EDGE}+|{_EDGE}+$", "")


# Line shapes after digits become N: address, CIDR, short range, full range.
SHAPE_ADDRESS, SHAPE_CIDR = "N.N.N.N", "N.N.N.N/N"
SHAPE_SHORT, SHAPE_RANGE = "N.N.N.N-N", "N.N.N.N-N.N.N.N"


def parse_ip_specs(lines: DataFrame, line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Turn typed IPv4 lines into address intervals (lo, hi) or an error.

    Forms: ``a.b.c.d``, ``a.b.c.d/m`` (m of one or two digits; host bits are
    cleared; m > 32 is read as the short range ``a.b.c.d-m``), ``a.b.c.d-e``
    and ``a.b.c.d-w.x.y.z``, numbers of at most three digits. A range starting
    at .1 widens to .0 and one ending at .254 to .255. Errors: ``bad_octet``,
    ``reversed``, ``bad_format``. Empty lines give no row.

    A line is classified once by its shape (digit runs replaced by N) and its
    numbers are split out once, so every later step is an array lookup.
    """
    keep = keep or [c for c in lines.columns if c != line_col]
    t = clean_line(F.col(line_col))
    df = lines.select(*keep, t.alias("__t")).where(
        F.col("__t").isNotNull() & (F.col("__t") != ""))
    shape = F.regexp_replace("__t", "[0-9]+", "N")
    digits = F.split("__t", "[./-]", -1)
    df = df.select(*keep, shape.alias("__shape"), digits.alias("__d"))
    d, sh = F.col("__d"), F.col("__shape")
    short_digits = F.forall(d, lambda x: F.length(x) <= 3)
    n = F.transform(d, lambda x: x.try_cast("long"))
    fifth = F.try_element_at(d, F.lit(5))
    df = df.select(*keep, sh.alias("__shape"), n.alias("__n"),
                   (short_digits & F.when(sh == SHAPE_CIDR, F.length(fifth) <= 2)
                    .otherwise(F.lit(True))).alias("__ok_len"))
    sh = F.col("__shape")
    n = [F.try_element_at(F.col("__n"), F.lit(i + 1)) for i in range(8)]
    nums = F.col("__n")
    known = sh.isin(SHAPE_ADDRESS, SHAPE_CIDR, SHAPE_SHORT, SHAPE_RANGE) & F.col("__ok_len")
    m = n[4]
    is1 = sh == SHAPE_ADDRESS
    is_cidr = (sh == SHAPE_CIDR) & (m <= 32)
    is_short = (sh == SHAPE_SHORT) | ((sh == SHAPE_CIDR) & (m > 32))
    is_range = is_short | (sh == SHAPE_RANGE)
    bad = F.exists(nums, lambda x: x > 255) & ~((sh == SHAPE_CIDR) & F.forall(
        F.slice(nums, 1, 4), lambda x: x <= 255))
    ip1 = n[0] * 16777216 + n[1] * 65536 + n[2] * 256 + n[3]
    size = F.call_function("shiftleft", F.lit(1).cast("long"),
                           (F.lit(32) - F.least(m, F.lit(32))).cast("int"))
    cidr_lo = ip1 - F.pmod(ip1, size)
    end = F.when(is_short, n[0] * 16777216 + n[1] * 65536 + n[2] * 256 + n[4]) \
        .otherwise(n[4] * 16777216 + n[5] * 65536 + n[6] * 256 + n[7])
    widen_lo = F.when(F.pmod(ip1, F.lit(256)) == 1, ip1 - 1).otherwise(ip1)
    widen_hi = F.when(F.pmod(end, F.lit(256)) == 254, end + 1).otherwise(end)
    error = (F.when(~known, F.lit("bad_format"))
             .when(bad, F.lit("bad_octet"))
             .when(is_range & (end < ip1), F.lit("reversed")))
    lo = F.when(is1, ip1).when(is_cidr, cidr_lo).when(is_range, widen_lo)
    hi = F.when(is1, ip1).when(is_cidr, cidr_lo + size - 1).when(is_range, widen_hi)
    out = df.select(*keep, error.alias("error"), lo.alias("__lo"), hi.alias("__hi"))
    return out.select(*keep, F.when(F.col("error").isNull(), F.col("__lo")).alias("lo"),
                      F.when(F.col("error").isNull(), F.col("__hi")).alias("hi"), "error")


def cidr_cover(lo: Column, hi: Column) -> Column:
    """The fewest aligned CIDR blocks covering [lo, hi], as array<struct<lo, prefix>>.

    Greedy from the low end: the largest block aligned at the current address
    that still fits. At most 62 steps for 32-bit values; all built-ins.
    """
    init = F.struct(lo.cast("long").alias("cur"),
                    F.array().cast("array<struct<lo:bigint,prefix:int>>").alias("out"))

    def step(acc, _):
        cur = acc["cur"]
        fits = cur <= hi
        low_bit = F.when(cur == 0, F.lit(1 << 32).cast("long")).otherwise(
            cur.bitwiseAND(-cur))
        room = F.floor(F.log2((hi - cur + 1).cast("double"))).cast("int")
        k = F.least(F.log2(low_bit.cast("double")).cast("int"), room)
        size = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        block = F.struct(cur.alias("lo"), (F.lit(32) - k).alias("prefix"))
        return F.when(fits, F.struct((cur + size).alias("cur"),
                                     F.concat(acc["out"], F.array(block)).alias("out"))) \
            .otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), init, step)["out"]


def collapse_ranges(intervals: DataFrame, group: str = "list_name") -> DataFrame:
    """Merge each group's intervals and cover the union with the fewest blocks.

    Returns (group, network 'a.b.c.d/p', lo, hi, prefix).
    """
    merged = union_intervals(intervals, group)
    blocks = merged.select(group, F.explode(cidr_cover(F.col("lo"), F.col("hi"))).alias("b"))
    size = block_size(F.col("b.prefix"))
    return blocks.select(group, block_text(F.col("b")).alias("network"),
                         F.col("b.lo").alias("lo"), (F.col("b.lo") + size - 1).alias("hi"),
                         F.col("b.prefix").alias("prefix"))


def split_blocks(blocks: DataFrame, group: str = "list_name", max_prefix: int = 24
                 ) -> DataFrame:
    """Split blocks wider than /max_prefix into /max_prefix blocks; total the
    addresses of each group (the sum of block sizes) on every row.

    Totals are joined to the (small) block table before the split, so the
    exploded rows are never shuffled.
    """
    step = 1 << (32 - max_prefix)
    totals = blocks.groupBy(group).agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("total"))
    sized = blocks.join(totals, group)
    wide = F.col("prefix") < max_prefix
    prefix = F.when(wide, F.lit(max_prefix)).otherwise(F.col("prefix"))
    # Cut wide blocks into chunks of at most 4096 output blocks and spread the
    # chunks evenly, so one /8 does not make a single task emit 65,536 rows.
    chunk = step << 12
    chunks = sized.select(group, "hi", prefix.alias("prefix"), "total", F.explode(
        F.when(wide, F.sequence(F.col("lo"), F.col("hi"), F.lit(chunk).cast("long")))
        .otherwise(F.array(F.col("lo")))).alias("clo"))
    parallel = chunks.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.repartition(max(parallel * 2, 1))
    chi = F.least(F.col("hi"), F.col("clo") + chunk - 1)
    starts = F.when(F.col("prefix") == max_prefix,
                    F.sequence(F.col("clo"), chi, F.lit(step).cast("long"))) \
        .otherwise(F.array(F.col("clo")))
    out = chunks.select(group, F.explode(starts).alias("lo"), "prefix", "total")
    return out.select(group, F.concat(long_to_ipv4("lo"), F.lit("/"),
                                      F.col("prefix").cast("string")).alias("network"),
                      "prefix", block_size(F.col("prefix")).alias("n_addresses"), "total")


def widest_networks(networks: DataFrame, value: str) -> DataFrame:
    """(block, ``value``) of the IPv4 networks that lie in no wider one; the least value of repeated ones.

    ``networks`` comes from ``parse_networks``. What is left never overlaps.
    """
    single = networks.where("__net.family = 4").groupBy(F.col("__net").alias("__blk")).agg(F.min(value).alias(value))
    inner = containing_networks(single.select("__blk"), single.select(F.col("__blk").alias("__net"))) \
        .where("__blk.prefix > __net.prefix").select("__blk").distinct()
    return single.join(inner, "__blk", "left_anti")


def totals_by_network(blocks: DataFrame, networks: DataFrame, value: str, group: str = "list_name") -> DataFrame:
    """Addresses of each group's ``blocks`` by the value of the network they lie in.

    ``blocks`` (group, lo, prefix) and ``networks`` (from ``widest_networks``) each never
    overlap among themselves. Of a block and a network that meet, one contains the other, so
    whole blocks are counted by their network and whole networks by the block around them;
    addresses outside all networks are what is left of the group's total, and count as null.
    """
    own = blocks.select(group, F.struct(F.lit(4).alias("family"), F.lit(0).cast("long").alias("hi"), "lo",
                                        F.col("prefix").cast("int").alias("prefix")).alias("__blk"))
    inside = containing_networks(own, networks.withColumnRenamed("__blk", "__net")) \
        .select(group, value, block_size(F.col("__blk.prefix")).alias("n"))
    around = containing_networks(networks, own.withColumnRenamed("__blk", "__net")) \
        .where("__blk.prefix > __net.prefix").select(group, value, block_size(F.col("__blk.prefix")).alias("n"))
    found = inside.unionByName(around).groupBy(group, value).agg(F.sum("n").alias("n"))
    every = blocks.groupBy(group).agg(F.sum(block_size(F.col("prefix"))).alias("n"))
    rest = every.unionByName(found.select(group, (-F.col("n")).alias("n"))) \
        .select(group, F.lit(None).cast(networks.schema[value].dataType).alias(value), "n")
    return found.unionByName(rest).groupBy(group, value).agg(F.sum("n").alias("n_addresses")) \
        .where(F.col("n_addresses") > 0)


def parse_ip6_lines(lines: DataFrame) -> DataFrame:
    """(line_id, list_name, first, after, reason) of the typed lines that hold a colon.

    White space is removed and ``--`` read as ``-``. Valid are an address, address/mask (host
    bits are cleared) and address-address; others have a reason and no range.
    """
    text = F.replace(F.regexp_replace("line", rf"{_EDGE}+", ""), F.lit("--"), F.lit("-"))
    return lines.select("line_id", "list_name", text.alias("line")).where(F.contains("line", F.lit(":"))) \
        .withColumn("range", parse_ranges("line")).select("line_id", "list_name", "range.*")


def ip6_blocks(ranges: DataFrame) -> DataFrame:
    """The fewest blocks that cover each list's ranges, with their sizes and the list's total.

    Numbers of addresses exceed every number type, so they are decimal text.
    """
    joined = union_ranges(ranges, ["list_name"], "first", "after")
    blocks = joined.select("list_name", F.inline(cover_ranges("first", "after")))
    sizes = blocks.groupBy("list_name", "prefix").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("list_name").agg(F.collect_list(F.struct("prefix", "n")).alias("sizes"))
    size = block_totals(F.array(F.struct("prefix", F.lit(1).cast("long").alias("n"))))
    return blocks.withColumn("n_addresses", size).join(
        sizes.select("list_name", block_totals("sizes").alias("total")), "list_name").drop("prefix")


def with_block(df: DataFrame, text_col: str, name: str, addresses_only: bool = False
               ) -> DataFrame:
    """Add the parsed block of a text column (null when not exactly one valid
    block). IPv4 text is parsed by built-in expressions; only text holding a
    ':' (IPv6) goes through the Python parser."""
    text = strip_text(F.col(text_col))
    v6 = F.coalesce(text.contains(":"), F.lit(False))
    four = df.where(~v6).withColumn(name, parse_ipv4_block(text, addresses_only))
    parse = parse_address if addresses_only else parse_block
    six = df.where(v6).withColumn(name, parse(F.col(text_col)))
    return four.unionByName(six)


def parse_networks(networks: DataFrame, network_col: str = "network") -> DataFrame:
    """Networks with their parsed block (family, hi, lo, prefix)."""
    return with_block(networks, network_col, "__net")


def containing_networks(blocks: DataFrame, networks: DataFrame, block_col: str = "__blk",
                        net_col: str = "__net") -> DataFrame:
    """Pairs (block row, network row) where the network contains the block.

    ``blocks`` carries a parsed block in ``block_col``; ``networks`` one in
    ``net_col``. Same family only. Each block is masked by every network
    prefix length of its family that is not longer than its own prefix.
    """
    lengths = networks.select(F.col(f"{net_col}.family").alias("f"),
                              F.col(f"{net_col}.prefix").alias("p")) \
        .where(F.col("f").isNotNull()).distinct().collect()
    by_family: dict[int, list[int]] = {}
    for r in lengths:  # at most 33 + 129 distinct (family, prefix) pairs
        by_family.setdefault(r["f"], []).append(r["p"])
    if not by_family:
        return blocks.join(networks, F.lit(False), "inner")
    fam = F.col(f"{block_col}.family")
    candidates = F.lit(None).cast("array<int>")
    for f, ps in by_family.items():
        candidates = F.when(fam == f, F.array(*[F.lit(p) for p in sorted(ps)])).otherwise(
            candidates)
    probe = blocks.withColumn("__p", F.explode(
        F.filter(candidates, lambda p: p <= F.col(f"{block_col}.prefix"))))
    hi, lo = mask_halves(F.col(f"{block_col}.hi"), F.col(f"{block_col}.lo"), fam, F.col("__p"))
    probe = probe.withColumn("__mhi", hi).withColumn("__mlo", lo)
    keyed = networks.select("*", F.col(f"{net_col}.family").alias("__nf"),
                            F.col(f"{net_col}.prefix").alias("__np"),
                            F.col(f"{net_col}.hi").alias("__nhi"),
                            F.col(f"{net_col}.lo").alias("__nlo"))
    probe = probe.withColumn("__bf", F.col(f"{block_col}.family"))
    joined = join_on(probe, keyed, ["__bf", "__p", "__mhi", "__mlo"],
                     ["__nf", "__np", "__nhi", "__nlo"], "inner")
    return joined.drop("__p", "__mhi", "__mlo", "__bf", "__nf", "__np", "__nhi", "__nlo")


def ip_blocks(lines: DataFrame, line_col: str = "line", addresses_only: bool = False
              ) -> DataFrame:
    """Lines that are exactly one valid block (or address) with it parsed."""
    out = with_block(lines, line_col, "__blk", addresses_only)
    return out.where(F.col("__blk.family").isNotNull())


# Public suffixes known to the domain-rule job by default.
DEFAULT_SUFFIXES = ["com", "net", "org", "co.uk"]

RULE_PATTERNS = ("DOMAIN", "DOMAIN-SUFFIX", "DOMAIN-KEYWORD")


def label_suffixes(host: Column) -> Column:
    """Every trailing run of labels: a.b.c gives [a.b.c, b.c, c]."""
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n),
                       lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))


def parse_domain_rules(rules: DataFrame, suffixes: DataFrame, rule_col: str = "rule"
                       ) -> DataFrame:
    """Split ``PATTERN,host`` rules into pattern, subdomain, domain and suffix.

    Only rules starting with DOMAIN are kept. The suffix is the longest
    trailing run of labels found in ``suffixes`` (a small table, broadcast);
    the domain is the label before it and the subdomain the rest.
    """
    r = rules.where(F.col(rule_col).startswith("DOMAIN"))
    parts = F.split(F.col(rule_col), ",", 2)
    r = r.withColumn("pattern", F.upper(F.trim(parts[0]))) \
        .withColumn("host", F.trim(F.try_element_at(parts, F.lit(2))))
    cands = r.select(*rules.columns, "pattern", "host",
                     F.explode_outer(label_suffixes(F.col("host"))).alias("__suffix"))
    known = F.broadcast(suffixes.select(F.col("suffix").alias("__suffix")).distinct())
    matched = cands.join(known, "__suffix", "left_semi")
    best = matched.groupBy(*rules.columns).agg(
        F.max_by("__suffix", F.length("__suffix")).alias("suffix"))
    out = r.join(best, list(rules.columns), "left")
    host, suffix = F.col("host"), F.col("suffix")
    core = F.when(host == suffix, F.lit("")).otherwise(
        F.expr("substring(host, 1, length(host) - length(suffix) - 1)"))
    out = out.withColumn("__core", F.when(suffix.isNotNull(), core))
    domain = F.substring_index(F.col("__core"), ".", -1)
    sub = F.when(F.col("__core").contains("."),
                 F.expr("substring(__core, 1, length(__core) - length(substring_index(__core, '.', -1)) - 1)")
                 ).otherwise(F.lit(""))
    return out.select(*rules.columns, "pattern", "host",
                      F.when(suffix.isNotNull(), sub).alias("subdomain"),
                      F.when(suffix.isNotNull(), domain).alias("domain"), "suffix")


def shadowed_rules(parsed: DataFrame, position_col: str = "position", rule_col: str = "rule"
                   ) -> DataFrame:
    """For each rule, the covering rule of smallest position, if any.

    Suffix rules: an equi join of each rule's trailing label runs against the
    suffix rules' hosts, pre-aggregated per (host, text). Keyword rules: each
    host's substrings of the keyword lengths present, equi-joined to the
    keywords. Both fan out a bounded amount per rule; no pairs are formed
    within a shared domain.
    """
    base = parsed.select(position_col, rule_col, "pattern", "host", "domain", "suffix")
    suffix_rules = (base.where((F.col("pattern") == "DOMAIN-SUFFIX") & (F.col("domain") != ""))
                    .groupBy(F.col("host").alias("__ch"), F.col(rule_col).alias("__crule"),
                             F.col("domain").alias("__cd"), F.col("suffix").alias("__cs"))
                    .agg(F.min(position_col).alias("__cpos")))
    probe = base.select("*", F.explode(label_suffixes(F.col("host"))).alias("__ph"))
    by_suffix = join_on(probe, suffix_rules, ["__ph"], ["__ch"], "inner").where(
        (F.col("__crule") != F.col(rule_col)) & (F.col("__cd") == F.col("domain"))
        & (F.col("__cs") == F.col("suffix")))
    by_suffix = by_suffix.select(position_col, rule_col, "__cpos", "__crule")
    keywords = (base.where(F.col("pattern") == "DOMAIN-KEYWORD")
                .groupBy(F.col("host").alias("__ch"), F.col(rule_col).alias("__crule"))
                .agg(F.min(position_col).alias("__cpos")))
    lengths = sorted({r[0] for r in keywords.select(F.length("__ch")).distinct().collect()
                      if r[0] is not None})  # at most the longest host length
    if lengths:
        host = F.col("host")

        def windows(size: int):
            starts = F.when(F.length(host) >= size,
                            F.sequence(F.lit(1), F.length(host) - size + 1)) \
                .otherwise(F.array().cast("array<int>"))
            return F.transform(starts, lambda i: F.substring(host, i, F.lit(size)))

        subs = F.flatten(F.array(*[windows(L) for L in lengths]))
        kprobe = base.select("*", F.explode(F.array_distinct(subs)).alias("__ch"))
        by_kw = kprobe.join(keywords, "__ch").where(F.col("__crule") != F.col(rule_col)) \
            .select(position_col, rule_col, "__cpos", "__crule")
        pairs = by_suffix.unionByName(by_kw)
    else:
        pairs = by_suffix
    best = pairs.groupBy(position_col, rule_col).agg(
        F.min_by(F.struct("__cpos", "__crule"), "__cpos").alias("__b"))
    return best.select(position_col, rule_col, F.col("__b.__cpos").alias("covered_by"),
                       F.col("__b.__crule").alias("covered_by_rule"))
