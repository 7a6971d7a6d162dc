"""Groups of documents whose sets of word shingles are nearly the same.

1. Each set gets a sketch of 128 coordinates by fast similarity sketching: in every
   round all shingles are thrown into the coordinates, each keeps its smallest hash,
   and only empty ones wait for the next round, so small sets fill up as well.
2. Sketches are cut into bands. Documents that agree in a band are candidates.
3. Equal sets are one class from the start. Within a band's bucket each class is
   compared with the class that shares most buckets, not with every other.
4. Classes of one bucket that this leaves apart may still have links between other
   members. They are found exactly: two sets that are similar enough must share one
   of their rarest shingles, so only such pairs are compared.
5. All links are confirmed on the full sets; groups are the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mix, shingle_sets
from quarry.session import materialize
from quarry.sources.tables import read_table

COORDINATES = 128
BAND = 4           # coordinates in a band: two sets of similarity 0.8 miss all 32 bands
                   # with a probability of 5 in 10 ** 8
SIZE_CLASS = 1.04  # sets of one size class differ by this factor at most
_NONE = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of every set, one row each; ``size`` is a power of two.

    Rounds 0 to size - 1 throw each element into a coordinate of its own hash; rounds
    from there on fill one coordinate from all elements. Values of earlier rounds are
    smaller, so they stay.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, "u8")])
    out = np.full(len(sets) * size, _NONE)
    for turn in range(2 * size):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        place = (hashed % np.uint64(size)).astype("i8") if turn < size else turn - size
        np.minimum.at(out, owner * size + place,
                      np.uint64(turn << 56) | (hashed >> np.uint64(8)))
        waiting = (out.reshape(-1, size) == _NONE).any(axis=1)[owner]
        owner, values = owner[waiting], values[waiting]
    return out.reshape(-1, size)


def _bands(rows: np.ndarray) -> np.ndarray:
    parts = rows.reshape(len(rows), -1, BAND)
    joined = np.arange(parts.shape[1], dtype="u8")[None, :].repeat(len(rows), axis=0)
    for k in range(BAND):
        joined = mix(joined) + parts[:, :, k]
    return mix(joined)


def _sketcher(words: int) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for sets in shingle_sets(frame["text"].tolist(), words):
                bands = _bands(sketches(sets)).view("i8")
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[done:done + len(sets)].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "same": [int(mix(s).sum(dtype="u8").view("i8")) for s in sets],
                    "bands": [b if len(s) else b[:0] for b, s in zip(bands, sets)]})
                done += len(sets)
    return run


def _set_reader(words: int) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for sets in shingle_sets(frame["text"].tolist(), words):
                yield pd.DataFrame({
                    "id": frame["doc_id"].iloc[done:done + len(sets)].to_numpy(),
                    "shingles": [s.view("i8") for s in sets]})
                done += len(sets)
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select(*pairs.columns))


def _rare_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that could still be similar, from ``apart`` (id, root).

    Returns a, b and their groups, a_root and b_root. Only members of different groups
    are paired: the groups that share a key are paired first.

    Sets x and y that reach the similarity share ``least`` shingles. In one order of
    all shingles, rare ones first, they then share one among the first |x| - least + 1
    of x and |y| - least + 1 of y. ``least`` depends on both sizes, so a key holds the
    shingle and the size classes of both sides, and takes no more of either set than
    partners of that class need.
    """
    each = sets.join(apart, "id").select("id", "root", F.size("shingles").alias("n"),
                                         F.explode("shingles").alias("s"))
    often = each.groupBy("s").agg(F.count(F.lit(1)).alias("df"))
    order = Window.partitionBy("id").orderBy("df", "s")
    share, step = percent / 100, math.log(SIZE_CLASS)

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / step).cast("int")

    def least(own: Column, other: Column) -> Column:
        return F.ceil((own + other) * percent / (100 + percent) - 1e-6)

    n = F.col("n")
    smallest = F.greatest(F.pow(F.lit(SIZE_CLASS), F.col("other")), n * share)
    # No partner is smaller than this share of a set, which bounds the places needed.
    first = materialize(
        each.join(often, "s").withColumn("place", F.row_number().over(order) - 1)
        .where((F.col("df") > 1) & (100 * F.col("place") <= (100 - percent) * n))
        .select("s", "id", "root", "n", "place", size_class(n).alias("own"), F.explode(
            F.sequence(size_class(n * share * (1 - 1e-9)), size_class(n / share * (1 + 1e-9)))).alias("other"))
        .where(F.col("place") <= n - least(n, smallest)), "rare")
    key = ["s", "a_class", "b_class"]

    def side(k: str, *columns: Column) -> DataFrame:
        own, other = ("a_class", "b_class") if k == "a" else ("b_class", "a_class")
        return first.select("s", F.col("own").alias(own), F.col("other").alias(other),
                            F.col("root").alias(f"{k}_root"), *columns)

    meet = side("a").distinct().join(side("b").distinct(), key).where("a_root < b_root")
    x, y = (side(k, F.col("id").alias(k), F.col("n").alias(f"{k}_n"), F.col("place").alias(f"{k}_place"))
            for k in "ab")
    needed = least(F.col("a_n"), F.col("b_n"))
    return (meet.join(x, [*key, "a_root"]).join(y, [*key, "b_root"])
            .where((F.col("a_place") <= F.col("a_n") - needed) & (F.col("b_place") <= F.col("b_n") - needed))
            .select("a", "b", "a_root", "b_root").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id that
    links reach. ``doc_id`` is a whole number. Texts without words are linked with
    nothing; an empty table gives an empty one; a null doc_id forms its own group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Ids go to Python as text: pandas would round large ones next to a null.
    known = materialize(docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _sketcher(words), "doc_id string, n_shingles long, same long, bands array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    filled = known.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("same", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    spread = classes.select("id", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > 1)
    buckets = materialize(spread.join(shared, "band"), "buckets")
    weight = buckets.groupBy("id").agg(F.sum("m").alias("w"))
    centre = buckets.join(weight, "id").groupBy("band").agg(
        F.max(F.struct("w", (-F.col("id")).alias("minus"))).alias("c"))
    tried = buckets.join(centre, "band").select(
        F.col("id").alias("a"), (-F.col("c.minus")).alias("b")).where("a != b").distinct()
    sets = materialize(docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id",
                                 "left_semi")
                       .mapInPandas(_set_reader(words), "id long, shingles array<long>"), "sets")
    links = materialize(_confirmed(tried, sets, percent), "confirmed")
    roots = connected_components(links)

    rooted = buckets.join(roots, F.col("id") == F.col("node"), "left").select(
        "id", "band", F.coalesce("root", "id").alias("root"))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("t")).where("r != t")
    apart = materialize(rooted.join(mixed, "band", "left_semi").select("id", "root").distinct(), "apart")
    more = materialize(_confirmed(_rare_pairs(apart, sets, percent), sets, percent), "missed")
    # What these links join are whole groups, so only the groups' roots take part.
    joined = connected_components(more.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))) \
        .select(F.col("node").alias("first_root"), F.col("root").alias("last_root"))

    ends = (classes.select("same", "n_shingles", "id")
            .join(roots, F.col("id") == F.col("node"), "left")
            .withColumn("first_root", F.coalesce("root", "id")).join(joined, "first_root", "left")
            .select("same", "n_shingles", F.coalesce("last_root", "first_root").alias("component")))
    return known.join(ends, ["same", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document by three-word shingles at a similarity of 0.85."""
    groups = near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]), 3, 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
