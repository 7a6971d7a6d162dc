"""Table changes as DataFrame functions that return the table's next state.

Plain Parquet tables cannot be updated in place, so each change reads the
current table and a source, and returns the next version for the caller to
write to a new path. Keys compare with SQL equality: a null key never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import row_number_in_group


def _on(left: str, right: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
                                       for k in keys])


def _same(left: str, right: str, keys: list[str]) -> Column:
    """Equal keys, where null equals null."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
                                       for k in keys])


def next_ids(rows: DataFrame, existing: DataFrame, order_cols: list[str], id_col: str = "id"
             ) -> DataFrame:
    """Give ``rows`` new ids above every id in ``existing``: max + dense position.

    Positions come from a range-partitioned numbering, so the ids are unique,
    gap-free and the same on every run over the same inputs.
    """
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = row_number_in_group(rows, [], [F.col(c).asc_nulls_last() for c in order_cols],
                                   name="__seq")
    return numbered.withColumn(id_col, (F.lit(int(top)) + F.col("__seq")).cast("long")) \
        .drop("__seq")


def unique_source(source: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """Pass ``source`` through, failing the job when a key occurs twice."""
    rest = [c for c in source.columns if c not in keys]
    grouped = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                        F.any_value(F.struct(*rest)).alias("__r"))
    checked = grouped.withColumn(
        "__n", F.when(F.col("__n") > 1, F.raise_error(F.lit(f"duplicate key in {what}")))
        .otherwise(F.col("__n")))
    return checked.where(F.col("__n") >= 1).select(*keys, "__r.*").select(*source.columns)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], set_cols: list[str],
           id_col: str = "id") -> DataFrame:
    """Insert new keys; for existing keys overwrite only ``set_cols``.

    A supplied null overwrites. Null keys match null keys, so a second run adds
    nothing. Duplicate source keys fail the job. New rows get
    fresh ids and nulls in the columns the source does not carry.
    """
    src = unique_source(source, keys)
    src_flag = src.withColumn("__in", F.lit(True))
    matched = target.alias("t").join(src_flag.alias("s"), _same("t", "s", keys), "left")
    kept = matched.select(*[
        (F.when(F.col("s.__in"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
         if c in set_cols else F.col(f"t.{c}")).alias(c) for c in target.columns])
    fresh = src.alias("s").join(target.alias("t"), _same("s", "t", keys), "left_anti")
    fresh = fresh.select(*[F.col(c) if c in src.columns else
                           F.lit(None).cast(target.schema[c].dataType).alias(c)
                           for c in target.columns if c != id_col])
    fresh = next_ids(fresh, target, keys, id_col).select(*target.columns)
    return kept.unionByName(fresh)


def rows_to_insert(target: DataFrame, source: DataFrame, keys: list[str],
                   order_cols: list[str], id_col: str | None = "id") -> DataFrame:
    """The source rows an insert-ignore adds, shaped like ``target``.

    The first source row per key by ``order_cols`` is a candidate; it is added
    when no target row has its key. Rows with a null key never conflict. New
    rows get fresh ids above the target's.
    """
    rest = [c for c in source.columns if c not in keys]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    firsts = (source.where(has_key).groupBy(*keys)
              .agg(F.min_by(F.struct(*rest), F.struct(*order_cols)).alias("__r"))
              .select(*keys, "__r.*"))
    src = firsts.unionByName(source.where(~has_key))
    fresh = src.alias("s").join(target.alias("t"), _on("s", "t", keys), "left_anti")
    cols = [c for c in target.columns if c != id_col]
    fresh = fresh.select(*[F.col(c).cast(target.schema[c].dataType) if c in fresh.columns
                           else F.lit(None).cast(target.schema[c].dataType).alias(c)
                           for c in cols])
    if id_col:
        fresh = next_ids(fresh, target, keys, id_col)
    return fresh.select(*target.columns)


def insert_ignore(target: DataFrame, source: DataFrame, keys: list[str], order_cols: list[str],
                  id_col: str | None = "id") -> DataFrame:
    """Insert only source rows whose key is new; the first per key by
    ``order_cols`` wins. Rows with a null key never conflict."""
    return target.unionByName(rows_to_insert(target, source, keys, order_cols, id_col))


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column],
                 changed_col: str | None = "changed") -> DataFrame:
    """Set columns on rows where the predicate is true; flag rows that changed."""
    hit = F.coalesce(predicate, F.lit(False))
    out = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})
    if changed_col:
        old = df.select(*[F.col(c).alias(f"__old_{c}") for c in values], *df.columns)
        out = old.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})
        changed = reduce(lambda a, b: a | b,
                         [~F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in values])
        out = out.withColumn(changed_col, changed).drop(*[f"__old_{c}" for c in values])
    return out


def update_from(target: DataFrame, source: DataFrame, keys: list[str], set_cols: list[str],
                correlated: bool = False) -> DataFrame:
    """Set ``set_cols`` from the source row with the same key.

    Unmatched rows keep their values, or get nulls when ``correlated`` (a
    scalar subquery with no row). More than one source row per key fails.
    """
    src = unique_source(source, keys).withColumn("__in", F.lit(True))
    joined = target.alias("t").join(src.alias("s"), _on("t", "s", keys), "left")
    cols = []
    for c in target.columns:
        if c in set_cols:
            new = F.col(f"s.{c}") if correlated else \
                F.when(F.col("s.__in"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
            cols.append(new.alias(c))
        else:
            cols.append(F.col(f"t.{c}"))
    return joined.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where the predicate is true; an unknown (null) keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def get_or_create(target: DataFrame, candidates: DataFrame, unique_sets: list[list[str]],
                  id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Match candidates to existing rows, creating the rest.

    A candidate takes the id of a target row that agrees on any unique key set
    (tried in order), else on all the candidate's columns; the others are new
    rows with fresh ids. Returns (candidates with ``id`` and ``created``, the
    next target table).
    """
    cols = candidates.columns
    found = candidates
    ids = []
    for i, keys in enumerate(unique_sets + [cols]):
        side = target.select(*[F.col(k).alias(f"__k{i}_{k}") for k in keys],
                             F.col(id_col).alias(f"__id{i}")).dropDuplicates(
            [f"__k{i}_{k}" for k in keys])
        cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__k{i}_{k}") for k in keys])
        found = found.join(side, cond, "left").drop(*[f"__k{i}_{k}" for k in keys])
        ids.append(F.col(f"__id{i}"))
    found = found.withColumn(id_col, F.coalesce(*ids)).drop(*[f"__id{i}" for i in
                                                              range(len(ids))])
    matched = found.where(F.col(id_col).isNotNull()).withColumn("created", F.lit(False))
    missing = found.where(F.col(id_col).isNull()).drop(id_col).dropDuplicates(cols)
    created = next_ids(missing.select(*cols), target, cols, id_col).withColumn(
        "created", F.lit(True))
    result = matched.select(*cols, id_col, "created").unionByName(
        created.select(*cols, id_col, "created"))
    inserts = created.select(*[F.col(c).cast(target.schema[c].dataType) if c in created.columns
                               else F.lit(None).cast(target.schema[c].dataType).alias(c)
                               for c in target.columns])
    return result, target.unionByName(inserts)
