from pyspark.sql import functions as F

from quarry.operators.joins import join_on


def test_a_hot_key_is_split_and_joined_whole(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    # A third of the rows shares one key, a sixth has none.
    big = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 == 1, None)
        .otherwise(F.col("id") % 500).alias("k"))
    small = spark.range(400).select(F.col("id").alias("s"), (F.col("id") * 2).alias("v"))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = join_on(big, small, ["k"], ["s"], "left")
        got = {r["id"]: r["v"] for r in joined.collect()}
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    for i in range(60_000):
        k = 0 if i % 3 == 0 else None if i % 6 == 1 else i % 500
        assert got[i] == (None if k is None or k >= 400 else 2 * k)


def test_ranks_with_a_hot_value(spark):
    from quarry.operators import scoring as sc
    rows = [(i, 5.0 if i % 3 == 0 else float(i), i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, v double, g int")
    got = {r["k"]: (r["rank_asc"], r["rank_desc"]) for r in
           sc.group_rank(df, ["g"], "v", ["k"]).collect()}
    for k, v, g in rows:
        same = [x for _, x, gg in rows if gg == g]
        assert got[k] == (1 + sum(x < v for x in same), 1 + sum(x > v for x in same))
