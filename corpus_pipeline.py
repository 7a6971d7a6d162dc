"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on everything the stage before it kept and
is written as Parquet before the next one starts, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``:

1. quality rules: frequent lines leave the texts; repetitive, tiny and depleted documents go
2. near duplicates: the document with the smallest id of each group stays
3. decontamination: documents that contain a benchmark item go
4. personal data: each piece is replaced by the name of its kind
5. packing: the texts become sequences of 4096 tokens

The stages key on ``doc_id``: repeated ids are one document, so a duplicate's rows go or
stay together. A row without an id is a document of its own, keyed by its content; it goes
when a near duplicate with an id stays, and of rows without an id that are equal throughout
one stays. Null texts fail the quality rules; a null source is a source of its own. Empty
tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contained_items
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import digest, pack, read_vocabulary
from quarry.llm.personal_data import redacted
from quarry.llm.quality_rules import drop_frequent_lines, quality_rules
from quarry.session import output_dir
from quarry.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")) \
        .select(*COLUMNS)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its ids as ``key``; rows without one get a hash above usual ids."""
    own = F.xxhash64(*COLUMNS[1:]).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.select(*COLUMNS, F.coalesce(F.col("doc_id").cast("long"), own).alias("key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), "text", "source")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejected documents go; the others lose the lines that many documents share."""
    keyed = _keyed(docs)
    verdicts = quality_rules(_by_key(keyed))
    kept = verdicts.where("kept").groupBy("doc_id", "source").agg(
        F.first("frequent", ignorenulls=True).alias("frequent"))
    joined = keyed.alias("d").join(kept.alias("k"), (F.col("d.key") == F.col("k.doc_id"))
                                  & F.col("d.source").eqNullSafe(F.col("k.source")))
    return _with_text(joined.select("d.*", "k.frequent"),
                      drop_frequent_lines(F.col("text"), F.col("frequent")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays."""
    keyed = _keyed(docs)
    groups = near_duplicates(_by_key(keyed))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    kept = keyed.join(first, "key", "left_semi").select(*COLUMNS)
    return kept.where("doc_id is not null").unionByName(kept.where("doc_id is null").distinct())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a benchmark item inside go."""
    keyed = _keyed(docs)
    found = contained_items(_by_key(keyed), read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    return keyed.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data leaves the texts."""
    return _with_text(docs, redacted("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document in the training sequences."""
    return digest(pack(docs, read_vocabulary()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is stored in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
