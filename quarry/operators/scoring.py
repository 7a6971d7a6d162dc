"""Entity scoring: retirement filter, relation aggregates and rank scores.

The entity table has one row per entity and year. Each row names related
entities in a delimited id list; metrics are averaged over those relations and
then turned into score labels by their rank within the year.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ID_DELIMITER, ID_LENGTH, split_ids, split_tokens, year_from_text
from quarry.operators.joins import join_on
from quarry.operators.ordering import rank_in_group, row_number_in_group

# Score labels used by the scoring job: 100, 200, ... 1000.
DEFAULT_LABELS = [100 * i for i in range(1, 11)]

AGGREGATES = {
    "avg": F.avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}


def nan_to_null(c) -> Column:
    """NaN means "missing" in the source files; make it SQL null, keeping the type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def drop_retired(df: DataFrame, retired: DataFrame, key: str = "ID1", year_col: str = "T1",
                 file_col: str = "src_file", date_col: str = "date") -> DataFrame:
    """Remove rows whose entity retired before the latest year of the row's file.

    cutoff(file) = max(year) over the file's rows. A row goes when a retirement
    of its key has year < cutoff (strict). Retirement text gives its year via
    :func:`year_from_text`, so missing or junk dates count as 1900.
    """
    cutoffs = df.groupBy(file_col).agg(F.max(year_col).alias("__cutoff"))
    # The earliest retirement per key decides; repeated rows change nothing.
    earliest = (retired.select(F.col(key).alias("__rkey"),
                               year_from_text(F.col(date_col)).alias("__ryear"))
                .groupBy("__rkey").agg(F.min("__ryear").alias("__ryear")))
    with_cutoff = df.join(cutoffs, file_col, "left")
    kept = with_cutoff.join(
        earliest,
        (with_cutoff[key] == earliest["__rkey"]) & (earliest["__ryear"] < with_cutoff["__cutoff"]),
        "left_anti")
    return kept.select(*df.columns)


def relation_edges(df: DataFrame, row_key: list[str], relation_col: str = "ID2",
                   delimiter: str = ID_DELIMITER, length: int | None = ID_LENGTH,
                   carry: list[str] | None = None) -> DataFrame:
    """One row per (row, related id); rows with no usable id keep one null edge.

    ``length`` keeps only tokens of that many characters (None keeps all).
    """
    tokens = (split_ids(relation_col, delimiter, length) if length is not None
              else split_tokens(relation_col, delimiter))
    return df.select(*row_key, *(carry or []), F.explode_outer(tokens).alias("__token"))


def latest_values(df: DataFrame, id_col: str, group_cols: list[str], value_cols: list[str],
                  order_cols: list[str]) -> DataFrame:
    """One row per (id, group): the values of the row with the greatest order key.

    A ``max_by`` aggregate combines map-side, so a key repeated many times
    costs no more than one row after the partial aggregation.
    """
    chosen = (df.select(id_col, *group_cols, *order_cols,
                        *[nan_to_null(c).alias(c) for c in value_cols])
              .groupBy(id_col, *group_cols)
              .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("__v")))
    return chosen.select(id_col, *group_cols, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def relation_aggregate(df: DataFrame, value_cols: list[str], row_key: list[str],
                       id_col: str = "ID1", relation_col: str = "ID2",
                       group_cols: list[str] | None = None, funcs: tuple[str, ...] = ("avg",),
                       order_cols: list[str] | None = None, delimiter: str = ID_DELIMITER,
                       length: int | None = ID_LENGTH, prefix: str = "rel_",
                       carry: list[str] | None = None, with_count: str | None = None
                       ) -> DataFrame:
    """For each row, aggregate metrics over the rows its relation list names.

    A token names the row with that id in the same group (year; a null year is never
    the same); among several
    such rows the one with the greatest ``order_cols`` supplies the values.
    Unknown tokens are skipped, repeated tokens count each time, null and NaN
    values are skipped per metric. Every input row yields exactly one output
    row, keyed by ``row_key`` and carrying ``carry`` columns.

    Output names: ``{prefix}{metric}`` for a single function, else
    ``{prefix}{func}_{metric}``; all results are double.
    """
    group_cols = group_cols or []
    order_cols = order_cols or row_key
    carry = [c for c in (carry or []) if c not in row_key]
    values = latest_values(df, id_col, group_cols, value_cols, order_cols)
    edges = relation_edges(df, row_key, relation_col, delimiter, length,
                           carry=list(dict.fromkeys(group_cols + carry)))
    vals = values.select(F.col(id_col).alias("__vtoken"),
                         *[F.col(g).alias(f"__g_{g}") for g in group_cols],
                         *[F.col(c).alias(f"__v_{c}") for c in value_cols])
    joined = join_on(edges, vals, ["__token", *group_cols],
                     ["__vtoken", *[f"__g_{g}" for g in group_cols]], "left")
    aggs = []
    for c in value_cols:
        for fn in funcs:
            name = f"{prefix}{c}" if len(funcs) == 1 else f"{prefix}{fn}_{c}"
            aggs.append(AGGREGATES[fn](F.col(f"__v_{c}")).cast("double").alias(name))
    if with_count:
        aggs.append(F.count(F.col(f"__v_{value_cols[0]}")).alias(with_count))
    passthrough = list(dict.fromkeys(group_cols + carry))
    aggs += [F.any_value(F.col(c)).alias(c) for c in passthrough]
    out = joined.groupBy(*row_key).agg(*aggs)
    return out.select(*row_key, *passthrough, *[a for a in out.columns
                                                if a not in row_key and a not in passthrough])


def relation_sum(df: DataFrame, value_col: str, row_key: list[str], id_col: str = "ID1",
                 relation_col: str = "ID2", order_cols: list[str] | None = None,
                 delimiter: str = ID_DELIMITER, name: str = "rel_sum") -> DataFrame:
    """Two-table variant: sum a value over each row's related ids, missing as 0.

    Values: rows with a null or NaN value are dropped, then the first row per id
    by ``order_cols`` supplies it. Tokens are not length-filtered.
    """
    order_cols = order_cols or row_key
    values = (df.select(id_col, nan_to_null(value_col).alias("__val"), *order_cols)
              .where(F.col("__val").isNotNull())
              .groupBy(id_col)
              .agg(F.min_by("__val", F.struct(*order_cols)).alias("__val"))
              .withColumnRenamed(id_col, "__token"))
    edges = relation_edges(df, row_key, relation_col, delimiter, None)
    joined = edges.join(values, "__token", "left")
    return (joined.groupBy(*row_key)
            .agg(F.coalesce(F.sum("__val").cast("double"), F.lit(0.0)).alias(name)))


def group_rank(df: DataFrame, group_cols: list[str], value_col: str, tiebreak: list[str],
               asc_name: str = "rank_asc", desc_name: str = "rank_desc") -> DataFrame:
    """Rank in group, ties sharing the lowest rank; null (and NaN) values get none."""
    clean = df.withColumn("__value", nan_to_null(value_col))
    out = rank_in_group(clean, group_cols, "__value", tiebreak, asc_name, desc_name, "__total")
    return out.drop("__value", "__total")


def group_row_number(df: DataFrame, group_cols: list[str], value_col: str,
                     tiebreak: list[str], name: str = "rn") -> DataFrame:
    """Number rows 1..n in each group by value, ties by ``tiebreak``; null and
    NaN values come last, in tiebreak order."""
    clean = df.withColumn("__value", nan_to_null(value_col))
    order = [F.col("__value").asc_nulls_last()] + [F.col(c).asc() for c in tiebreak]
    return row_number_in_group(clean, group_cols, order, name=name).drop("__value")


def label_for_rank(rank: Column, total: Column, labels: list[int]) -> Column:
    """labels[ceil(rank / total * k) - 1], in double arithmetic in that order."""
    k = len(labels)
    idx = F.ceil(rank.cast("double") / total.cast("double") * F.lit(float(k))).cast("int")
    # element_at over a literal array does not give null for a null index here,
    # so the null case is explicit.
    return F.when(idx.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in labels]), idx))


def rank_score(df: DataFrame, group_cols: list[str], value_col: str, tiebreak: list[str],
               labels: list[int] | None = None, name: str = "score",
               reversed_name: str | None = None) -> DataFrame:
    """Map each row's in-group rank to a score label.

    rank counts values strictly smaller (ties share the lowest rank), total
    counts the group's non-null values. ``reversed_name`` adds the score of the
    descending rank. Null and NaN values get a null score.
    """
    labels = labels or DEFAULT_LABELS
    clean = df.withColumn("__value", nan_to_null(value_col))
    ranked = rank_in_group(clean, group_cols, "__value", tiebreak, "__ra", "__rd", "__total")
    ranked = ranked.withColumn(name, label_for_rank(F.col("__ra"), F.col("__total"), labels))
    if reversed_name:
        ranked = ranked.withColumn(reversed_name,
                                   label_for_rank(F.col("__rd"), F.col("__total"), labels))
    return ranked.drop("__value", "__ra", "__rd", "__total")


def rank_scores(df: DataFrame, group_cols: list[str], value_cols: list[str],
                tiebreak: list[str], labels: list[int] | None = None,
                names: list[str] | None = None) -> DataFrame:
    """:func:`rank_score` for several value columns in one ranking pass.

    The values are unpivoted to (column, value) rows and ranked with the
    column as an extra group key, so one range partitioning serves every
    column; the scores are pivoted back and joined to the rows by
    ``tiebreak`` (which must identify a row).
    """
    labels = labels or DEFAULT_LABELS
    names = names or [f"score_{c}" for c in value_cols]
    melted = df.select(*tiebreak, *[g for g in group_cols if g not in tiebreak], F.inline(
        F.array(*[F.struct(F.lit(c).alias("__metric"),
                           nan_to_null(c).cast("double").alias("__value")) for c in value_cols])))
    ranked = rank_in_group(melted, ["__metric", *group_cols], "__value", tiebreak,
                           "__ra", "__rd", "__total")
    scored = ranked.where(F.col("__ra").isNotNull()).select(
        *tiebreak, "__metric", label_for_rank(F.col("__ra"), F.col("__total"), labels)
        .alias("__score"))
    wide = scored.groupBy(*tiebreak).pivot("__metric", value_cols).agg(F.first("__score"))
    wide = wide.select(*tiebreak, *[F.col(c).alias(n) for c, n in zip(value_cols, names)])
    return df.join(wide, tiebreak, "left")


def pooled_rank_quantiles(group_sizes: list[int], bins: int = 10) -> list[float]:
    """Quantile edges of the pooled ranks 1..n_g of every group.

    The pooled values are known from the group sizes alone: rank r occurs once
    in every group of size >= r. Order statistics come from a binary search on
    the cumulative count, then linear interpolation as in ``numpy.quantile``.
    """
    sizes = np.array(sorted(s for s in group_sizes if s > 0), dtype=np.int64)
    total = int(sizes.sum())
    if total == 0:
        return []

    def order_stat(j: int) -> int:  # j-th smallest pooled rank, 0-based
        lo, hi = 1, int(sizes.max())
        while lo < hi:
            mid = (lo + hi) // 2
            if int(np.minimum(sizes, mid).sum()) > j:
                hi = mid
            else:
                lo = mid + 1
        return lo

    edges = []
    for q in np.linspace(0.0, 1.0, bins + 1):
        h = (total - 1) * float(q)
        lo = math.floor(h)
        a = order_stat(lo)
        b = order_stat(min(lo + 1, total - 1))
        edges.append(a + (h - lo) * (b - a))
    return edges


def quantile_score(df: DataFrame, group_cols: list[str], value_col: str, tiebreak: list[str],
                   bins: int = 10, step: int = 100, descending: bool = False,
                   rn_name: str = "rn", name: str = "score") -> DataFrame:
    """Cut in-group row numbers into quantile bins pooled over all groups.

    rn numbers the non-null values of each group (ties by ``tiebreak``); the
    edges are the 0, 1/bins, ..., 1 quantiles of all rn values pooled; bin i
    holds edge[i-1] < rn <= edge[i] and the minimum goes to bin 1. The score is
    ``step * i``. ``descending`` numbers from the largest value.
    """
    clean = df.withColumn("__value", nan_to_null(value_col))
    valued = clean.where(F.col("__value").isNotNull())
    direction = F.col("__value").desc() if descending else F.col("__value").asc()
    numbered = row_number_in_group(valued, group_cols,
                                   [direction] + [F.col(c).asc() for c in tiebreak],
                                   name=rn_name)
    # Group sizes are one number per group (years): a bounded, tiny result.
    sizes = [r[0] for r in valued.groupBy(*group_cols).count().select("count").collect()]
    edges = pooled_rank_quantiles(sizes, bins)
    if edges:
        upper = F.array(*[F.lit(float(e)) for e in edges[1:]])
        below = F.size(F.filter(upper, lambda e: e < F.col(rn_name).cast("double")))
        binned = numbered.withColumn(name, ((F.least(below, F.lit(bins - 1)) + 1) * step)
                                     .cast("int"))
    else:
        binned = numbered.withColumn(name, F.lit(None).cast("int"))
    key_cols = [c for c in df.columns]
    scored = binned.select(*key_cols, rn_name, name)
    missing = (clean.where(F.col("__value").isNull()).select(*key_cols)
               .withColumn(rn_name, F.lit(None).cast("long"))
               .withColumn(name, F.lit(None).cast("int")))
    return scored.unionByName(missing)


def group_mean_transform(df: DataFrame, group_cols: list[str], value_col: str,
                         name: str = "group_mean") -> DataFrame:
    """Put the group mean of a value on every row (null and NaN skipped).

    Computed as an aggregate joined back rather than a window, so a group
    holding a third of the table is combined map-side instead of in one task.
    """
    means = (df.groupBy(*group_cols).agg(F.avg(nan_to_null(value_col)).alias(name)))
    side = means.select(*[F.col(c).alias(f"__m_{c}") for c in group_cols], name)
    joined = join_on(df, side, group_cols, [f"__m_{c}" for c in group_cols], "left",
                     null_safe=[True] * len(group_cols))
    return joined.select(*df.columns, name)


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value, ordered by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)).orderBy(col))
