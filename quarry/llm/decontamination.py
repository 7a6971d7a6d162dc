"""Benchmark items that occur inside documents.

A short test item inside a long document has a tiny Jaccard similarity with it,
so the search is for containment: the share of the item's five-word shingles
that the document has. An item is found by its signature, the smallest of its
shingle hashes. How many are needed depends on its size, so items are partitioned
by size: one with n shingles may miss (1 - t) n of them, so up to SURE shingles
that many and one more hold a certain hit; larger items take LONG hashes, which
a document with the share t misses with a probability of (1 - t) ** LONG. Pairs
found this way are confirmed on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import plain_words, shingle_hashes
from quarry.session import materialize
from quarry.sources.tables import read_table

SHINGLE = 5
MIN_CONTAINMENT = 0.8
SURE = 80      # items up to this many shingles are found with certainty
LONG = 17      # signature length of larger items: misses 1 pair in 10 ** 11


def item_signatures(items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """item_id, its distinct shingle hashes in order, and its signature by size."""
    hashes = F.array_sort(F.array_distinct(shingle_hashes(plain_words(F.col("text")), SHINGLE)))
    sized = items.select("item_id", hashes.alias("shingles")).where(F.size("shingles") > 0)
    may_miss = F.size("shingles") - F.ceil(F.size("shingles") * containment - 1e-9).cast("int")
    length = F.when(F.size("shingles") <= SURE, may_miss + 1).otherwise(LONG)
    return sized.withColumn("signature", F.slice("shingles", 1, length))


def contained_items(docs: DataFrame, items: DataFrame,
                    containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document contains.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items of fewer than
    five words have no shingle and match nothing; so do null texts. Rows that share
    an id are judged one by one and give one pair with the greatest share; rows
    without an id are reported under a null one.

    Texts are read once and never move: only the hashes that some item has leave the
    scan. A pair needs a hash of the item's signature among them; all others count
    towards the share.
    """
    signed = item_signatures(items, containment)
    # Stored, so that Spark knows the size before it chooses to broadcast.
    marks = materialize(signed.select(
        "item_id", F.xxhash64("shingles").alias("item_row"), F.size("shingles").alias("n"),
        F.size("signature").alias("signed"), F.posexplode("shingles").alias("place", "h")), "item_hashes")
    rolled = docs.select("doc_id", F.xxhash64("text").alias("doc_row"), F.explode(
        shingle_hashes(plain_words(F.col("text")), SHINGLE)).alias("h"))
    pair = ["doc_id", "doc_row", "item_id", "item_row", "n"]
    once = rolled.join(marks, "h").groupBy(*pair, "h").agg(
        F.max(F.col("place") < F.col("signed")).alias("found"))
    shares = once.groupBy(*pair).agg(F.max("found").alias("found"), F.count(F.lit(1)).alias("common")) \
        .where("found").withColumn("share", F.col("common") / F.col("n"))
    return (shares.where(F.col("share") >= containment - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("containment")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share found."""
    return contained_items(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                           read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
