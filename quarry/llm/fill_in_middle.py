"""Texts with their middle moved to the end, to train models that fill gaps.

Two random token numbers cut a text into prefix, middle and suffix. Where a token
ends is looked up in a learned index: straight lines, fitted to the ends of all tokens
of a batch of texts, predict the place within a fixed error, and the stored difference
(one byte for each token) makes it exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.buffers import text_buffer, text_groups
from quarry.sources.tables import read_table

MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 126       # largest error of a line, so that differences fit in one byte
GROUP_BYTES = 1 << 22
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")])


class RankIndex:
    """Rising offsets by their rank, held as straight lines and one byte each."""

    def __init__(self, offsets: np.ndarray):
        """Each line starts on an offset and runs on while one slope stays within ERROR."""
        starts, slopes, at, span = [], [], 0, 256
        while at < len(offsets):
            steps = np.arange(1, min(span, len(offsets) - at - 1) + 1)
            rise = offsets[at + 1:at + 1 + len(steps)] - offsets[at]
            low = np.maximum.accumulate((rise - ERROR) / steps)
            high = np.minimum.accumulate((rise + ERROR) / steps)
            fits = int(np.count_nonzero(low <= high))
            if fits == len(steps) and at + fits + 1 < len(offsets):
                span *= 2
                continue
            starts.append(at)
            slopes.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
            at, span = at + fits + 1, max(2 * fits, 64)
        self.starts, self.slopes = np.array(starts, "i8"), np.array(slopes)
        self.bases = offsets[self.starts]
        self.differences = (offsets - self._predict(np.arange(len(offsets)))).astype("i1")

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[line] + np.rint(
            self.slopes[line] * (ranks - self.starts[line])).astype("i8")

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.differences[ranks]


def _group_cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens, prefix length and middle length of each text between two ``bounds``."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    ending = np.zeros(len(data), bool)
    ending[:-1] = ~blank[:-1] & blank[1:]
    ending[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(ending)
    # A character starts at every byte that does not continue one.
    characters = np.cumsum((data & 0xC0) != 0x80, dtype="i8")
    index = RankIndex(np.concatenate([[0], characters[ends]]))
    before = np.searchsorted(ends, bounds)
    count = np.diff(before)
    cuts = np.sort(draws % (count + 1), axis=0)
    start, first, second = (index[before[:-1] + k] for k in (0, *cuts))
    return count, first - start, second - first


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    data, bounds = text_buffer(text)
    draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)])
    found = [np.zeros((3, 0), "i8")]
    for a, b in text_groups(bounds, GROUP_BYTES):
        low, high = bounds[a], bounds[b]
        found.append(_group_cuts(data[low:high], bounds[a:b + 1] - low, draws[:, a:b]))
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in np.concatenate(found, axis=1)], CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts tokens: a word with the blanks before it, or the blanks that end the
    text. ``percent`` of the texts are rearranged, ``suffix_first`` percent of those with
    the suffix first (form ``spm``), the others with the prefix first (``psm``). Texts
    that are empty or hold a mark stay as they are (``plain``), with null lengths. Choices
    depend on ``seed`` and doc_id alone, so repeated rows get the same cuts; a null text
    counts as empty, a null doc_id as an empty one.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), *[
        F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)])
    cut = drawn.withColumn("cut", _cuts("text", "h1", "h2"))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= percent), "plain")
            .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    cut = cut.select("doc_id", "text", "cut.*", form.alias("form"))
    rest = F.col("prefix") + F.col("middle")
    prefix = F.substring("text", F.lit(1), F.col("prefix").cast("int"))
    middle = F.substring("text", (F.col("prefix") + 1).cast("int"), F.col("middle").cast("int"))
    suffix = F.substring("text", (rest + 1).cast("int"), F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(
                  F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", F.when(moved, F.col("prefix")).alias("prefix_chars"),
                      F.when(moved, F.col("middle")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def between(start: str, stop: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), stop, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))))


def document_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged, with checksums of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
