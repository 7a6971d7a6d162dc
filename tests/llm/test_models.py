"""Held-out accuracy of the classifiers."""

import os

from pyspark.sql import functions as F

from quarry.llm import quality_model, toxicity


def test_quality_scores_on_held_out_labels(spark, sf001):
    scores = quality_model.document_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_on_unseen_texts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    above = toxicity.fit_toxicity(docs, labels.where(~unseen))
    rows = docs.where(unseen).join(labels, "doc_id").select(
        "toxic", (F.get(above("text"), F.lit(0)) >= toxicity.TOXIC_FROM).cast("int").alias("found")).collect()
    assert sum(r.toxic == r.found for r in rows) >= 0.93 * len(rows)


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([(1, None, None, None)], "doc_id long, text string, quality int, toxic int")
    assert quality_model.fit_quality(none, none) is None
    assert toxicity.fit_toxicity(none, none) is None


def test_small_tables_teach_something(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    toxic = toxicity.document_toxicity(spark, base).join(labels, "doc_id").groupBy(labels.toxic) \
        .agg(F.avg("severity")).collect()
    assert dict(map(tuple, toxic))[1] > dict(map(tuple, toxic))[0] + 0.3
    good = quality_model.document_scores(spark, base).join(labels.where("quality IS NOT NULL"), "doc_id") \
        .groupBy("quality").agg(F.avg("score")).collect()
    assert dict(map(tuple, good))[1] > dict(map(tuple, good))[0] + 0.3


def test_odd_labelled_texts(spark):
    """One label has only empty texts, ids and columns repeat, one text is very long."""
    rows = [(k, "", 0, 0, "x") for k in range(30)] + [(k, "a fine text " * 5000, 1, 1, "x") for k in range(30, 60)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, quality int, toxic int, label string")
    for fitted in (quality_model.fit_quality(table, table), toxicity.fit_toxicity(table, table)):
        assert table.select(fitted("text").alias("s")).where("s IS NOT NULL").count() == 63
    alone = table.where("doc_id IN (1, 40)")
    assert alone.select(quality_model.fit_quality(alone, alone)("text").alias("s")).where("s BETWEEN 0 AND 1").count() == 3
