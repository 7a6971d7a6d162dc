"""IP-list and GeoIP jobs over the typed IP lines and the GeoIP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ip import long_to_ipv4
from quarry.operators import network as net
from quarry.session import materialize, output_dir
from quarry.sources.tables import read_table


def parse_ip_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed IPv4 lines as intervals, or the reason a line was rejected."""
    lines = read_table(spark, base_dir, "ip_lines")
    return net.parse_ip_specs(lines, keep=["line_id", "list_name"]) \
        .select("line_id", "list_name", "lo", "hi", "error")


def _valid_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_ip_specs(spark, base_dir).where(F.col("error").isNull())


def collapse_ip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list's intervals merged and covered by the fewest CIDR blocks."""
    blocks = net.collapse_ranges(_valid_intervals(spark, base_dir), "list_name")
    return blocks.select("list_name", "network", "lo", "hi")


def split_ip_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collapsed blocks split into /24s, with each list's address total."""
    blocks = materialize(net.collapse_ranges(_valid_intervals(spark, base_dir), "list_name"),
                         "ip_cover")
    return net.split_blocks(blocks).select("list_name", "network", "prefix", "total")


def ip_list_cleanup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Whole IP-list job: parse, quarantine rejects, merge, cover, split, total.

    Writes the rejected lines (line_id, reason) and each list's blocks under
    ``out_dir``; returns the blocks, read back.
    """
    out_dir = out_dir or output_dir(spark, "ip_lists")
    # Parsed lines feed both the quarantine and the merge: written once.
    parsed = parse_ip_specs(spark, base_dir)
    parsed.write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    parsed.where(F.col("error").isNotNull()).select(
        "line_id", "list_name", F.col("error").alias("reason")).write.parquet(
        f"{out_dir}/rejected")
    # The cover is small (one row per block) and read twice by the split.
    blocks = materialize(net.collapse_ranges(parsed.where(F.col("error").isNull()), "list_name"),
                         "ip_cover")
    split = net.split_blocks(blocks).select("list_name", "network", "n_addresses", "total")
    split.write.partitionBy("list_name").parquet(f"{out_dir}/blocks")
    return spark.read.parquet(f"{out_dir}/blocks").select(
        "list_name", "network", "n_addresses", "total")


def ip_country_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many addresses of each IP list lie in each country, and their share of the list.

    An address belongs to the country of the widest network around it; addresses without a
    network or country are counted under null.
    """
    blocks = materialize(net.collapse_ranges(_valid_intervals(spark, base_dir), "list_name"), "ip_cover")
    networks = materialize(net.widest_networks(_networks(spark, base_dir), "geoname_id"), "widest")
    places = read_table(spark, base_dir, "geo_locations", ["geoname_id", "country_iso_code"])
    totals = net.totals_by_network(blocks, networks, "geoname_id").join(places, "geoname_id", "left") \
        .groupBy("list_name", "country_iso_code").agg(F.sum("n_addresses").alias("n_addresses"))
    lists = totals.groupBy("list_name").agg(F.sum("n_addresses").alias("total"))
    return totals.join(lists, "list_name").select(
        "list_name", "country_iso_code", "n_addresses", (F.col("n_addresses") / F.col("total")).alias("share"))


def ip_list_v6_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The IPv6 lines of all IP lists, merged and covered by the fewest blocks.

    Writes the rejected lines (line_id, list_name, reason) and each list's blocks with its
    total under ``out_dir``; returns the blocks, read back.
    """
    out_dir = out_dir or output_dir(spark, "ip6_lists")
    columns = ["line_id", "list_name", "line"]
    typed = read_table(spark, base_dir, "ip_lines", columns).unionByName(
        read_table(spark, base_dir, "ip6_lines", columns))
    net.parse_ip6_lines(typed).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    parsed.where("reason IS NOT NULL").select("line_id", "list_name", "reason").write.parquet(f"{out_dir}/rejected")
    net.ip6_blocks(parsed.where("reason IS NULL")).write.parquet(f"{out_dir}/blocks")
    return spark.read.parquet(f"{out_dir}/blocks").select("list_name", "network", "n_addresses", "total")


def _networks(spark: SparkSession, base_dir: str) -> DataFrame:
    return net.parse_networks(read_table(spark, base_dir, "geo_networks"))


def cidr_containment_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (typed block, GeoIP network) pair where the network contains it."""
    lines = net.ip_blocks(read_table(spark, base_dir, "ip_lines", ["line_id", "line"]))
    pairs = net.containing_networks(lines, _networks(spark, base_dir))
    strict = ~((F.col("__blk.prefix") == F.col("__net.prefix")))
    return pairs.select("line_id", "network", strict.alias("strict"))


def _address_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = net.ip_blocks(read_table(spark, base_dir, "ip_lines", ["line_id", "list_name", "line"]),
                          addresses_only=True)
    return lines, net.containing_networks(lines, _networks(spark, base_dir))


def ip_to_country(spark: SparkSession, base_dir: str, longest_prefix: bool = False
                  ) -> DataFrame:
    """Country of each single address line, by its widest containing network
    (or its most specific one with ``longest_prefix``)."""
    lines, pairs = _address_networks(spark, base_dir)
    pick = F.max_by if longest_prefix else F.min_by
    widest = pairs.groupBy("line_id").agg(
        pick(F.struct("network", "geoname_id"), F.col("__net.prefix")).alias("__w"))
    locs = read_table(spark, base_dir, "geo_locations",
                      ["geoname_id", "country_iso_code", "country_name"])
    out = lines.select("line_id", net.strip_text(F.col("line")).alias("address")) \
        .join(widest, "line_id", "left") \
        .join(locs, F.col("__w.geoname_id") == locs["geoname_id"], "left")
    return out.select("line_id", "address",
                      F.col("__w.network").alias("network"), "country_iso_code", "country_name")


def count_ip_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct GeoIP locations (null counts as one) touched by each list."""
    lines, pairs = _address_networks(spark, base_dir)
    per_list = pairs.groupBy("list_name").agg(
        (F.count_distinct("geoname_id")
         + F.max(F.col("geoname_id").isNull().cast("int"))).alias("n_regions"))
    names = read_table(spark, base_dir, "ip_lines", ["list_name"]).distinct()
    return names.join(per_list, "list_name", "left").select(
        "list_name", F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"))


def geoip_load(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One parsed network table: family, prefix, IPv4 bounds, country code.

    Writes it and returns it read back.
    """
    nets = _networks(spark, base_dir)
    locs = read_table(spark, base_dir, "geo_locations", ["geoname_id", "country_iso_code"])
    four = F.col("__net.family") == 4
    size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - F.col("__net.prefix")).cast("int"))
    out = nets.join(locs, "geoname_id", "left").select(
        "network", F.col("__net.family").alias("family"), F.col("__net.prefix").alias("prefix"),
        F.when(four, F.col("__net.lo")).alias("v4_lo"),
        F.when(four, F.col("__net.lo") + size - 1).alias("v4_hi"), "country_iso_code")
    path = out_path or output_dir(spark, "geoip_networks")
    out.write.parquet(path)
    return spark.read.parquet(path)


def geo_network_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each network's located, registered and represented country codes."""
    nets = read_table(spark, base_dir, "geo_networks")
    locs = read_table(spark, base_dir, "geo_locations", ["geoname_id", "country_iso_code"])
    out = nets
    for role, col in (("country", "geoname_id"), ("registered", "registered_country_geoname_id"),
                      ("represented", "represented_country_geoname_id")):
        side = locs.select(F.col("geoname_id").alias(f"__{role}_id"),
                           F.col("country_iso_code").alias(role))
        out = out.join(side, out[col] == side[f"__{role}_id"], "left")
    return out.select("network", "country", "registered", "represented")


GEO_NETWORK_ROLES_SQL = """
SELECT n.network, a.country_iso_code AS country, b.country_iso_code AS registered,
       c.country_iso_code AS represented
FROM geo_networks n
LEFT JOIN geo_locations a ON a.geoname_id = n.geoname_id
LEFT JOIN geo_locations b ON b.geoname_id = n.registered_country_geoname_id
LEFT JOIN geo_locations c ON c.geoname_id = n.represented_country_geoname_id
"""


GEOIP_LOAD_SQL = """
WITH n AS (SELECT network, geoname_id, contains(network, ':') AS v6,
             CAST(split_part(network, '/', 2) AS INTEGER) AS prefix,
             string_split(split_part(network, '/', 1), '.') AS o FROM geo_networks),
v AS (SELECT *, CASE WHEN NOT v6 THEN CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
                      + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) END AS ip,
             CAST(pow(2, 32 - prefix) AS BIGINT) AS size FROM n)
SELECT v.network, CASE WHEN v6 THEN 6 ELSE 4 END AS family, prefix,
  CASE WHEN NOT v6 THEN ip - ip % size END AS v4_lo,
  CASE WHEN NOT v6 THEN ip - ip % size + size - 1 END AS v4_hi, l.country_iso_code
FROM v LEFT JOIN geo_locations l ON l.geoname_id = v.geoname_id
"""
