"""License notices in documents, found by votes along diagonals.

Every run of three words of a document is joined to the same run in the notice
templates. A copied notice puts its hits at one distance between document and
template position, its diagonal; inserted or missing words only shift it to a
neighbouring diagonal, so neighbours are merged. One hit is enough to propose a span.

A proposed notice counts when enough of its words stand there in order. Short notices
of different licences differ in a word or two, so the words that name a licence must
be the same. A short phrase counts where a single diagonal covers it whole, which is
an exact match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import let, plain_words, shingle_hashes
from quarry.sources.tables import read_table

GRAM = 3              # words in a run
MAX_SHIFT = 4         # diagonals this far apart belong to one copy
MIN_COVERAGE = 0.8    # share of a notice's words that a copy must have in order

# Words that tell licences apart: a copy has those of its notice and no others.
NAMES = "2 affero apache cc general gnu lesser library mit mozilla nc nd sa".split()

# Short phrases and their labels: matched exactly, word by word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual licence notices and their labels: matched with small differences.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def template_words(spark: SparkSession, phrases: dict[str, str],
                   notices: dict[str, str]) -> DataFrame:
    """One row per template: template, label, exact and its words."""
    rows = [(i, text, label, i < len(phrases))
            for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    table = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    return table.select("template", "label", "exact", plain_words(F.col("text")).alias("notice"))


def _ends(notice: Column, words: Column) -> Column:
    """Element n: the first place in ``words`` by which n words of ``notice`` stand in order."""
    places = F.transform(notice, lambda w: F.filter(
        F.transform(words, lambda x, i: F.when(x == w, i)), lambda i: i.isNotNull()))

    def grow(ends: Column, at: Column) -> Column:
        longer = F.transform(F.sequence(F.lit(0), F.size(ends)), lambda n: F.when(n == 0, -1).otherwise(
            F.least(F.get(ends, n), F.array_min(F.filter(at, lambda p: p > F.get(ends, n - 1))))))
        return F.filter(longer, lambda e: e.isNotNull())
    return F.aggregate(places, F.array(F.lit(-1)), grow)


def _verified(notice: Column, words: Column) -> Column:
    """(start, coverage) of the notice's copy in ``words``; null if its names differ."""
    def names(of: Column) -> Column:
        return F.array_sort(F.array_intersect(of, F.array(*map(F.lit, NAMES))))

    def copy(ends: Column) -> Column:
        found = F.slice(words, 1, F.element_at(ends, -1) + 1)
        start = F.size(found) - 1 - F.element_at(_ends(F.reverse(notice), F.reverse(found)), -1)
        return let(start, lambda at: F.when(
            (F.size(names(notice)) == 0)
            | (names(F.slice(found, at + 1, F.size(found))) == names(notice)),
            F.struct(at.alias("start"), ((F.size(ends) - 1) / F.size(notice)).alias("coverage"))))
    return let(_ends(notice, words), lambda ends: F.when(
        F.size(ends) - 1 >= MIN_COVERAGE * F.size(notice), copy(ends)))


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Copies of the templates in ``docs`` (doc_id, text).

    Returns doc_id, label, exact, first_word and coverage (above 0, at most 1), one
    row per copy. Phrases and notices need three words at least. A null or empty
    text has no copy; rows that share a doc_id are read as one document.
    """
    # The templates are arguments of a few kilobytes, so every task gets them all.
    templates = template_words(docs.sparkSession, phrases or PHRASES, notices or NOTICES)
    runs = templates.select("template", "exact", F.size("notice").alias("size"),
                            F.posexplode(shingle_hashes(F.col("notice"), GRAM)).alias("tpos", "h"))
    found = docs.select("doc_id", F.posexplode(
        shingle_hashes(plain_words(F.col("text")), GRAM)).alias("pos", "h"))
    votes = (found.join(F.broadcast(runs), "h")
             .groupBy("doc_id", "template", "exact", "size", (F.col("pos") - F.col("tpos")).alias("diagonal"))
             .agg(F.countDistinct("tpos").alias("votes"))
             .where(~F.col("exact") | (F.col("votes") == F.col("size") - (GRAM - 1))))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(near)
    opens = F.when(~F.col("exact") & (shift <= MAX_SHIFT), 0).otherwise(1)
    spans = (votes.withColumn("opens", opens).withColumn("copy", F.sum("opens").over(near))
             .groupBy("doc_id", "template", "size", "copy")
             .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
             .join(F.broadcast(templates), "template")
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 "template", "label", "exact", "notice", "low",
                 F.greatest(F.col("low") - MAX_SHIFT, F.lit(0)).alias("first"),
                 (F.col("high") + F.col("size") + MAX_SHIFT).alias("end"))).alias("spans")))

    def checked(words: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(
            s.template.alias("template"), s.label.alias("label"), s.exact.alias("exact"), s.low.alias("low"),
            s.first.alias("first"), F.when(~s.exact, let(
                F.slice(words, s.first + 1, s.end - s.first),
                lambda part: _verified(s.notice, part))).alias("copy")))
    each = docs.join(spans, "doc_id").select("doc_id", F.explode(
        let(plain_words(F.col("text")), checked)).alias("s")).select("doc_id", "s.*")
    return each.where(F.col("exact") | F.col("copy").isNotNull()).select(
        "doc_id", "template", "label", "exact",
        F.when(F.col("exact"), F.col("low")).otherwise(F.col("first") + F.col("copy.start"))
        .cast("long").alias("first_word"),
        F.coalesce("copy.coverage", F.lit(1.0)).alias("coverage")).distinct().drop("template")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, exact licence phrases and labels of every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    where = F.when(F.col("exact"), F.col("first_word"))
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(where).alias("n_base"), F.min(where).alias("first_word"),
        F.max(where).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base"),
        F.array_sort(F.collect_set("label")).alias("every"), F.max("coverage").alias("best"))
    sizes = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word",
        F.coalesce(F.array_join("base", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("every", ","), F.lit("")).alias("labels"),
        F.coalesce("best", F.lit(0.0)).alias("score"))
