"""Quality rules: repetition inside a document and lines repeated across documents.

Menus, notices and other boilerplate show up as lines that many documents of one
host share. Every line is hashed in a normal form, the documents per host and
line are counted, lines above the limit are taken out, and a document with too
little text left is rejected.

Copies of one document share all their lines, and that says nothing about the
quality of their text. So a line's documents are counted by their whole texts:
equal texts of one host count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import BLANKS, blank_words, let, shingle_hashes
from quarry.session import materialize
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5                 # words in a window whose repeats count
MIN_WORDS = 10             # fewer words: failed
MAX_REPEAT_PERCENT = 20    # more repeated words: failed
MIN_CHARS_LEFT = 60        # fewer characters left without frequent lines: depleted
MIN_LINE_DOCS = 20         # a line is frequent from this many documents of its host ...
MIN_LINE_SHARE = 0.002     # ... and from this share of the host's documents


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five found twice or more in the text."""
    def covered(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            return F.array_sort(F.transform(F.filter(s, lambda e, i: (
                (e.h == F.get(s, i - 1).h) | (e.h == F.get(s, i + 1).h))), lambda e: e.i))

        def total(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda p, i: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda a, b: a + b)
        repeated = let(let(marked, starts), total)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeated).otherwise(0)
    return let(shingle_hashes(words, WINDOW), covered)


def normal_line(line: Column) -> Column:
    """Hash of a line in its normal form: lower case, no outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _worded(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))


def text_figures(docs: DataFrame) -> DataFrame:
    """Counts over each text, its hash, and (hash, characters) of its lines that have a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", "source", F.xxhash64(text).alias("whole"), F.length(text).alias("chars"),
                        F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", "")).alias("plain"),
                        blank_words(text).alias("words"), _worded(text).alias("lines"))
    return parts.select(
        "doc_id", "source", "whole", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.col("chars") - F.col("plain")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(
            normal_line(x).alias("h"), F.length(x).alias("n"))).alias("lines"))


def frequent_lines(lined: DataFrame, min_docs: int = MIN_LINE_DOCS,
                   min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """(source, h) of the lines above the limits, from rows of (source, whole, lines).

    Both counts combine before the shuffle and none gathers a host or a line in
    one task.
    """
    each = lined.select("source", "whole", F.explode(F.array_distinct("lines.h")).alias("h"))
    counts = (each.groupBy("source", "h", "whole").agg(F.lit(1))
              .groupBy("source", "h").agg(F.count(F.lit(1)).alias("docs"))
              .where(F.col("docs") >= min_docs))
    hosts = lined.groupBy("source").agg(F.count(F.lit(1)).alias("host_docs"))
    return (counts.alias("c").join(hosts.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
            .where(F.col("docs") >= F.col("host_docs") * min_share)
            .select("c.source", "h"))


def quality_rules(docs: DataFrame, min_docs: int = MIN_LINE_DOCS,
                  min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source) with its verdict.

    ``base_failed``: under ten words, or over a fifth of the words repeated.
    ``frequent``: hashes of the document's lines above the limits, null without any.
    ``chars_left``: characters of its other lines. ``kept``: neither failed nor depleted.
    A null source is a host of its own. Rows that share id and source share
    ``frequent``. An empty table gives an empty one.
    """
    staged = materialize(text_figures(docs), "lines")
    often = frequent_lines(staged, min_docs, min_share)
    each = staged.select("doc_id", "source", F.explode(F.array_distinct("lines.h")).alias("h"))
    hit = (each.alias("e").join(often.alias("o"), (F.col("e.h") == F.col("o.h"))
                                & F.col("e.source").eqNullSafe(F.col("o.source")))
           .groupBy("e.doc_id", "e.source").agg(F.collect_set("e.h").alias("frequent")))
    joined = staged.alias("d").join(
        hit.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("f.source")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stays = F.filter("lines", lambda x: ~F.array_contains(
        F.coalesce("frequent", F.array().cast("array<bigint>")), x.h))
    left = F.aggregate(stays, F.lit(0), lambda a, x: a + x.n)
    return joined.select(
        "d.doc_id", "d.source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"), left.alias("chars_left"), "frequent",
        (~failed & (F.col("frequent").isNull() | (left >= MIN_CHARS_LEFT))).alias("kept"))


def drop_frequent_lines(text: Column, frequent: Column) -> Column:
    """``text`` without the lines whose hashes are in ``frequent`` (null: unchanged)."""
    def stays(line: Column) -> Column:
        return ~F.array_contains(frequent, normal_line(line))
    return F.when(frequent.isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition figures and the verdict of every document."""
    verdicts = quality_rules(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]))
    return verdicts.drop("source", "frequent")
