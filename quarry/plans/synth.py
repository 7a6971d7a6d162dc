"""Synthetic copies of the project's tables, sized and shaped by the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import synth as sy
from quarry.sources.tables import read_table


def generate_table(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """A synthetic token table with the real table's schema, size and status
    values: ids 1..n, unique (contract, token_id), optional columns null."""
    tokens = read_table(spark, base_dir, "tokens")
    n = tokens.count()
    # The distinct status values: a small, bounded set.
    statuses = sorted(r[0] for r in tokens.select("status").distinct().collect() if r[0])
    contracts = sorted(r[0] for r in tokens.select(F.lower("contract")).distinct().collect())
    return sy.generate_table(spark, tokens.schema, n, seed,
                             choices={"status": statuses, "contract": contracts},
                             unique=["token_id"],
                             required=["id", "contract", "token_id", "owner", "name", "status"],
                             id_col="id")


def generate_related(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """Synthetic orders for the real customers: one per real order, each naming
    an existing customer and inheriting its nation."""
    customers = read_table(spark, base_dir, "customer", ["c_custkey", "c_nationkey"])
    n = read_table(spark, base_dir, "orders", ["o_orderkey"]).count()
    child = T.StructType([T.StructField("o_orderkey", T.LongType()),
                          T.StructField("c_custkey", T.LongType()),
                          T.StructField("c_nationkey", T.IntegerType()),
                          T.StructField("o_totalprice", T.DoubleType()),
                          T.StructField("o_orderstatus", T.StringType())])
    out = sy.generate_related(spark, customers, "c_custkey", n, child, "o_orderkey", "c_custkey",
                              seed, inherit=["c_nationkey"])
    return out.withColumn("o_orderstatus",
                          F.element_at(F.array(F.lit("F"), F.lit("O"), F.lit("P")),
                                       (F.pmod(F.col("o_orderkey"), F.lit(3)) + 1).cast("int")))


def generate_people(spark: SparkSession, base_dir: str, seed: int = 5) -> DataFrame:
    """One synthetic person (name, company, city, unique phone) per customer."""
    n = read_table(spark, base_dir, "customer", ["c_custkey"]).count()
    return sy.generate_people(spark, n, seed)
