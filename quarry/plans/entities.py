"""Entity scoring jobs: retirement, relation aggregates, ranks, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import id_suffixes, split_ids, split_tokens, year_from_text
from quarry.operators import profile as prof
from quarry.operators import scoring as sc
from quarry.operators.ordering import row_number_in_group
from quarry.session import materialize, output_dir
from quarry.sources.entities import ENTITY_COLUMNS, METRICS
from quarry.sources.tables import read_table

ROW_KEY = ["src_file", "src_line"]
SCORED_METRICS = ["F11", "D22A", "M11"]


def entities(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "entities", columns)


def drop_retired_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity rows that survive the retirement list, all columns unchanged."""
    ent = entities(spark, base_dir)
    kept = sc.drop_retired(ent, read_table(spark, base_dir, "retired"))
    return kept.select("ID1", "T1", "src_file", "src_line", "F11")


DROP_RETIRED_SQL = """
WITH cut AS (SELECT src_file, max(T1) AS cutoff FROM entities GROUP BY src_file),
r AS (
  SELECT ID1, CASE WHEN y IS NULL OR y < 1900 THEN 1900 ELSE y END AS ry
  FROM (SELECT ID1, TRY_CAST(split_part(trim(date, ' '), '-', 1) AS INTEGER) AS y FROM retired))
SELECT e.ID1, e.T1, e.src_file, e.src_line, e.F11
FROM entities e JOIN cut USING (src_file)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ID1 = e.ID1 AND r.ry < cut.cutoff)
"""


def relation_average(spark: SparkSession, base_dir: str,
                     metrics: list[str] | None = None) -> DataFrame:
    """Mean of each metric over the rows named in a row's relation list, same year."""
    metrics = metrics or SCORED_METRICS
    ent = entities(spark, base_dir, ["ID1", "ID2", "T1", *ROW_KEY, *metrics])
    return sc.relation_aggregate(ent, metrics, ROW_KEY, group_cols=["T1"], carry=["ID1"]) \
        .select(*ROW_KEY, "ID1", "T1", *[f"rel_{m}" for m in metrics])


def relation_average_all_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of all fifty metrics over the rows named in a row's relation list."""
    return relation_average(spark, base_dir, METRICS)


_RELATED_CTE = """
WITH e AS (SELECT *, CASE WHEN isnan(F11) THEN NULL ELSE F11 END AS f11c,
                     CASE WHEN isnan(D22A) THEN NULL ELSE D22A END AS d22ac,
                     CASE WHEN isnan(M11) THEN NULL ELSE M11 END AS m11c FROM entities),
v AS (SELECT ID1, T1, f11c, d22ac, m11c FROM (
        SELECT *, row_number() OVER (PARTITION BY ID1, T1 ORDER BY src_file DESC, src_line DESC) AS k
        FROM e) WHERE k = 1),
ed AS (SELECT src_file, src_line, T1, UNNEST(list_filter(string_split(ID2, '&&&'),
                                                         lambda x: length(x) = 32)) AS tok FROM e),
j AS (SELECT ed.src_file, ed.src_line, v.f11c, v.d22ac, v.m11c
      FROM ed JOIN v ON v.ID1 = ed.tok AND v.T1 = ed.T1)
"""

RELATION_AVERAGE_SQL = _RELATED_CTE + """
SELECT e.src_file, e.src_line, e.ID1, e.T1,
       avg(j.f11c)::DOUBLE AS rel_F11, avg(j.d22ac)::DOUBLE AS rel_D22A, avg(j.m11c)::DOUBLE AS rel_M11
FROM e LEFT JOIN j USING (src_file, src_line)
GROUP BY e.src_file, e.src_line, e.ID1, e.T1
"""


def relation_extremes(spark: SparkSession, base_dir: str, metric: str = "F11") -> DataFrame:
    """Sum, minimum, maximum and count of a metric over each row's related rows."""
    ent = entities(spark, base_dir, ["ID1", "ID2", "T1", *ROW_KEY, metric])
    out = sc.relation_aggregate(ent, [metric], ROW_KEY, group_cols=["T1"],
                                funcs=("sum", "min", "max"), with_count="n_used")
    return out.select(*ROW_KEY, F.col(f"rel_sum_{metric}").alias("rel_sum"),
                      F.col(f"rel_min_{metric}").alias("rel_min"),
                      F.col(f"rel_max_{metric}").alias("rel_max"), "n_used")


RELATION_EXTREMES_SQL = _RELATED_CTE + """
SELECT e.src_file, e.src_line, sum(j.f11c)::DOUBLE AS rel_sum, min(j.f11c)::DOUBLE AS rel_min,
       max(j.f11c)::DOUBLE AS rel_max, count(j.f11c) AS n_used
FROM e LEFT JOIN j USING (src_file, src_line)
GROUP BY e.src_file, e.src_line
"""


def relation_sum_positive(spark: SparkSession, base_dir: str, metric: str = "F11") -> DataFrame:
    """Sum a value over related ids (missing = 0) and count rows with a positive sum."""
    ent = entities(spark, base_dir, ["ID1", "ID2", *ROW_KEY, metric])
    sums = sc.relation_sum(ent, metric, ROW_KEY)
    # One scalar over the whole table: an aggregate, read back as a literal.
    n_positive = sums.agg(F.count_if(F.col("rel_sum") > 0)).first()[0]
    return sums.withColumn("n_positive", F.lit(n_positive).cast("long"))


RELATION_SUM_POSITIVE_SQL = """
WITH v AS (SELECT ID1, f FROM (
    SELECT ID1, F11 AS f, row_number() OVER (PARTITION BY ID1 ORDER BY src_file, src_line) AS k
    FROM entities WHERE F11 IS NOT NULL AND NOT isnan(F11)) WHERE k = 1),
ed AS (SELECT src_file, src_line, UNNEST(string_split(ID2, '&&&')) AS tok FROM entities),
s AS (SELECT e.src_file, e.src_line, coalesce(sum(v.f), 0)::DOUBLE AS rel_sum
      FROM entities e LEFT JOIN ed USING (src_file, src_line) LEFT JOIN v ON v.ID1 = ed.tok
      GROUP BY e.src_file, e.src_line)
SELECT src_file, src_line, rel_sum, (SELECT count(*) FROM s WHERE rel_sum > 0) AS n_positive FROM s
"""


def rank_score(spark: SparkSession, base_dir: str, metric: str = "F11") -> DataFrame:
    """Score label (100..1000) of each row's in-year rank, both directions."""
    ent = entities(spark, base_dir, [*ROW_KEY, "T1", metric])
    out = sc.rank_score(ent, ["T1"], metric, ROW_KEY, name="score", reversed_name="score_rev")
    return out.select(*ROW_KEY, "T1", "score", "score_rev")


_RANK_CTE = """
WITH v AS (SELECT src_file, src_line, T1, CASE WHEN isnan(F11) THEN NULL ELSE F11 END AS x FROM entities),
r AS (SELECT *, count(x) OVER (PARTITION BY T1) AS n,
        CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY T1, x IS NULL ORDER BY x) END AS ra,
        CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY T1, x IS NULL ORDER BY x DESC) END AS rd
      FROM v),
s AS (SELECT src_file, src_line, T1,
        CAST(100 * CAST(ceil(ra::DOUBLE / n * 10) AS INTEGER) AS INTEGER) AS score,
        CAST(100 * CAST(ceil(rd::DOUBLE / n * 10) AS INTEGER) AS INTEGER) AS score_rev FROM r)
"""

RANK_SCORE_SQL = _RANK_CTE + "SELECT * FROM s"

SCORE_VALUE_COUNTS_SQL = _RANK_CTE + \
    "SELECT score, count(*) AS n FROM s WHERE score IS NOT NULL GROUP BY score"


def score_value_counts(spark: SparkSession, base_dir: str, metric: str = "F11") -> DataFrame:
    """How many rows got each score label."""
    scored = rank_score(spark, base_dir, metric)
    return sc.value_counts(scored, "score")


def quantile_score(spark: SparkSession, base_dir: str, metric: str = "F11") -> DataFrame:
    """Ten quantile bins of in-year row numbers, pooled over all years."""
    ent = entities(spark, base_dir, [*ROW_KEY, "T1", metric])
    out = sc.quantile_score(ent, ["T1"], metric, ROW_KEY)
    return out.select(*ROW_KEY, "rn", "score")


QUANTILE_SCORE_SQL = """
WITH v AS (SELECT src_file, src_line, T1, CASE WHEN isnan(F11) THEN NULL ELSE F11 END AS x FROM entities),
r AS (SELECT src_file, src_line, row_number() OVER (PARTITION BY T1 ORDER BY x, src_file, src_line) AS rn
      FROM v WHERE x IS NOT NULL),
q AS (SELECT quantile_cont(rn, [0.1,0.2,0.30000000000000004,0.4,0.5,0.6000000000000001,
                                 0.7000000000000001,0.8,0.9,1.0]) AS e FROM r)
SELECT v.src_file, v.src_line, r.rn,
       CASE WHEN r.rn IS NULL THEN NULL ELSE
         CAST(100 * (1 + least(9, len(list_filter((SELECT e FROM q), lambda t: t < r.rn)))) AS INTEGER) END AS score
FROM v LEFT JOIN r USING (src_file, src_line)
"""


def group_rank(spark: SparkSession, base_dir: str, metric: str = "D22A") -> DataFrame:
    """Rank of a metric within its year, both directions; nulls unranked."""
    ent = entities(spark, base_dir, [*ROW_KEY, "T1", metric])
    out = sc.group_rank(ent, ["T1"], metric, ROW_KEY)
    return out.select(*ROW_KEY, F.col("rank_asc").cast("long"), F.col("rank_desc").cast("long"))


GROUP_RANK_SQL = """
WITH v AS (SELECT src_file, src_line, T1, CASE WHEN isnan(D22A) THEN NULL ELSE D22A END AS x FROM entities)
SELECT src_file, src_line,
  CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY T1, x IS NULL ORDER BY x) END AS rank_asc,
  CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY T1, x IS NULL ORDER BY x DESC) END AS rank_desc
FROM v
"""


def group_row_number(spark: SparkSession, base_dir: str, metric: str = "M11") -> DataFrame:
    """Row number within the year by a metric, ties in file order, missing last."""
    ent = entities(spark, base_dir, [*ROW_KEY, "T1", metric])
    out = sc.group_row_number(ent, ["T1"], metric, ROW_KEY)
    return out.select(*ROW_KEY, "T1", "rn")


GROUP_ROW_NUMBER_SQL = """
SELECT src_file, src_line, T1, row_number() OVER (
  PARTITION BY T1 ORDER BY CASE WHEN isnan(M11) THEN NULL ELSE M11 END ASC NULLS LAST,
  src_file, src_line) AS rn
FROM entities
"""


def group_mean_transform(spark: SparkSession, base_dir: str, metric: str = "F12") -> DataFrame:
    """Mean of a metric over each (IND, year) group, on every row."""
    ent = entities(spark, base_dir, [*ROW_KEY, "IND", "T1", metric])
    out = sc.group_mean_transform(ent, ["IND", "T1"], metric)
    return out.select(*ROW_KEY, "group_mean")


GROUP_MEAN_TRANSFORM_SQL = """
SELECT src_file, src_line,
  avg(CASE WHEN isnan(F12) THEN NULL ELSE F12 END) OVER (PARTITION BY IND, T1)::DOUBLE AS group_mean
FROM entities
"""


def retired_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retirement year, date and epoch (midnight UTC+8) read from typed text."""
    r = read_table(spark, base_dir, "retired")
    text = F.trim(F.col("date"))
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return r.select("ID1", "date", year_from_text("date").alias("year"), day.alias("day"),
                    (F.unix_date(day).cast("long") * 86400 - 8 * 3600).alias("epoch"))


RETIRED_YEAR_SQL = """
SELECT ID1, date,
  CASE WHEN y IS NULL OR y < 1900 THEN 1900 ELSE y END AS year, d AS day,
  CAST(epoch(d::TIMESTAMP) - 28800 AS BIGINT) AS epoch
FROM (SELECT ID1, date, TRY_CAST(split_part(trim(date, ' '), '-', 1) AS INTEGER) AS y,
        CASE WHEN regexp_full_match(trim(date, ' '), '\\d{4}-\\d{2}-\\d{2}')
             THEN TRY_CAST(trim(date, ' ') AS DATE) END AS d FROM retired)
"""


def relation_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean 32-character id lists, the raw token list and short id suffixes."""
    ent = entities(spark, base_dir, [*ROW_KEY, "ID2"])
    ids = split_ids("ID2")
    tokens = split_tokens("ID2")
    return ent.select(*ROW_KEY, ids.alias("ids"),
                      F.transform(tokens, lambda t: F.coalesce(t, F.lit(""))).alias("blanks"),
                      (F.size(tokens) - F.size(ids)).cast("int").alias("dropped"),
                      id_suffixes(ids, 16).alias("suffixes")) \
        .withColumn("dropped", F.when(F.col("ids").isNull(), None).otherwise(F.col("dropped")))


RELATION_ID_LISTS_SQL = """
SELECT src_file, src_line,
  list_filter(string_split(ID2, '&&&'), lambda x: length(x) = 32) AS ids,
  string_split(ID2, '&&&') AS blanks,
  CAST(len(string_split(ID2, '&&&')) - len(list_filter(string_split(ID2, '&&&'), lambda x: length(x) = 32)) AS INTEGER) AS dropped,
  list_transform(list_filter(string_split(ID2, '&&&'), lambda x: length(x) = 32), lambda x: right(x, 16)) AS suffixes
FROM entities
"""


def with_row_index(df: DataFrame, order_cols: list[str], name: str = "row_idx") -> DataFrame:
    """Dense, global, 0-based row index in ``order_cols`` order."""
    out = row_number_in_group(df, [], [F.col(c).asc() for c in order_cols], name=name)
    return out.withColumn(name, F.col(name) - 1)


def entity_row_index(spark: SparkSession, base_dir: str, lo: int = 1000, hi: int = 1999
                     ) -> DataFrame:
    """Rows lo..hi (inclusive) of the global 0-based index in file order."""
    ent = entities(spark, base_dir, ["ID1", "T1", *ROW_KEY])
    indexed = with_row_index(ent, ROW_KEY)
    return indexed.where(F.col("row_idx").between(lo, hi)) \
        .select("row_idx", "ID1", "T1", *ROW_KEY)


ENTITY_ROW_INDEX_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY src_file, src_line) - 1 AS row_idx,
                      ID1, T1, src_file, src_line FROM entities)
WHERE row_idx BETWEEN 1000 AND 1999
"""


def shortest_unique_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest id suffix length (16, 24 or 32) that keeps entity ids distinct."""
    return prof.shortest_unique_suffix(entities(spark, base_dir, ["ID1"]), "ID1")


SHORTEST_UNIQUE_SUFFIX_SQL = """
WITH k AS (SELECT DISTINCT ID1 FROM entities),
c AS (SELECT l AS length, (SELECT count(*) FROM k) AS n_keys,
             (SELECT count(DISTINCT right(ID1, l)) FROM k) AS n_suffixes
      FROM (VALUES (16), (24), (32)) t(l))
SELECT length::INTEGER AS length, n_keys, n_suffixes, n_suffixes = n_keys AS unique,
       (SELECT min(length) FROM c WHERE n_suffixes = n_keys)::INTEGER AS chosen FROM c
"""


def downcast_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrowest numeric type for each numeric entity column."""
    ent = entities(spark, base_dir, ["T1", "PRO", *METRICS, "src_line"])
    return prof.downcast_numeric(ent)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity columns with nulls, and value sets of columns with <= 2 values."""
    return prof.profile_columns(entities(spark, base_dir))


def describe_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every metric."""
    return prof.describe_table(entities(spark, base_dir, METRICS), METRICS)


def describe_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same statistics for every numeric column: year, code and line number too."""
    columns = [*METRICS, "T1", "PRO", "src_line"]
    return prof.describe_table(entities(spark, base_dir, columns), columns).withColumnRenamed("metric", "column")


def missing_metric_rows(spark: SparkSession, base_dir: str,
                        metrics: tuple[str, ...] = ("F11", "D22A", "M11")) -> DataFrame:
    """Rows missing any of the metrics (NaN is missing), with the gaps filled by 0."""
    ent = entities(spark, base_dir, [*ROW_KEY, *metrics])
    clean = {m: sc.nan_to_null(m) for m in metrics}
    n_missing = sum((clean[m].isNull().cast("int") for m in metrics), F.lit(0))
    out = ent.select(*ROW_KEY, n_missing.alias("n_missing"),
                     *[F.coalesce(clean[m], F.lit(0).cast(ent.schema[m].dataType))
                       .alias(f"{m}_filled") for m in metrics])
    return out.where(F.col("n_missing") > 0)


MISSING_METRIC_ROWS_SQL = """
SELECT * FROM (SELECT src_file, src_line,
  CAST((F11 IS NULL OR isnan(F11))::INT + (D22A IS NULL OR isnan(D22A))::INT + (M11 IS NULL OR isnan(M11))::INT AS INTEGER) AS n_missing,
  CASE WHEN F11 IS NULL OR isnan(F11) THEN 0 ELSE F11 END::FLOAT AS F11_filled,
  CASE WHEN D22A IS NULL OR isnan(D22A) THEN 0 ELSE D22A END::DOUBLE AS D22A_filled,
  CASE WHEN M11 IS NULL OR isnan(M11) THEN 0 ELSE M11 END::FLOAT AS M11_filled
FROM entities) WHERE n_missing > 0
"""


def score_entities(ent: DataFrame, retired: DataFrame, metrics: list[str],
                   labels: list[int] | None = None) -> DataFrame:
    """The scoring pipeline on entity rows: drop retired, relate, rank-score.

    One lazy plan: anti join, explode + join + aggregate, then ranks. Related
    rows come from the surviving rows only.
    """
    kept = sc.drop_retired(ent, retired)
    related = sc.relation_aggregate(kept, metrics, ROW_KEY, group_cols=["T1"], carry=["ID1"])
    # The related averages feed every ranking; cut the lineage once here.
    related = materialize(related)
    scored = sc.rank_scores(related, ["T1"], [f"rel_{m}" for m in metrics], ROW_KEY, labels,
                            [f"score_{m}" for m in metrics])
    return scored.select("ID1", "T1", *ROW_KEY, *[f"rel_{m}" for m in metrics],
                         *[F.col(f"score_{m}").cast("int") for m in metrics])


def entity_scoring_job(spark: SparkSession, base_dir: str,
                       metrics: list[str] | None = None, out_path: str | None = None
                       ) -> DataFrame:
    """Whole scoring job: load, drop retired, relate, score; write Parquet.

    Returns the written table, read back.
    """
    metrics = metrics or SCORED_METRICS
    ent = entities(spark, base_dir, ["ID1", "ID2", "T1", *ROW_KEY, *metrics])
    scored = score_entities(ent, read_table(spark, base_dir, "retired"), metrics)
    path = out_path or output_dir(spark, "entity_scores")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ENTITY_SCORING_JOB_SQL = """
WITH cut AS (SELECT src_file, max(T1) AS cutoff FROM entities GROUP BY src_file),
r AS (SELECT ID1, CASE WHEN y IS NULL OR y < 1900 THEN 1900 ELSE y END AS ry
      FROM (SELECT ID1, TRY_CAST(split_part(trim(date, ' '), '-', 1) AS INTEGER) AS y FROM retired)),
k AS (SELECT e.* FROM entities e JOIN cut USING (src_file)
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ID1 = e.ID1 AND r.ry < cut.cutoff)),
e AS (SELECT *, CASE WHEN isnan(F11) THEN NULL ELSE F11 END AS f11c,
                CASE WHEN isnan(D22A) THEN NULL ELSE D22A END AS d22ac,
                CASE WHEN isnan(M11) THEN NULL ELSE M11 END AS m11c FROM k),
v AS (SELECT ID1, T1, f11c, d22ac, m11c FROM (
        SELECT *, row_number() OVER (PARTITION BY ID1, T1 ORDER BY src_file DESC, src_line DESC) AS q
        FROM e) WHERE q = 1),
ed AS (SELECT src_file, src_line, T1, UNNEST(list_filter(string_split(ID2, '&&&'),
                                                         lambda x: length(x) = 32)) AS tok FROM e),
j AS (SELECT ed.src_file, ed.src_line, v.f11c, v.d22ac, v.m11c
      FROM ed JOIN v ON v.ID1 = ed.tok AND v.T1 = ed.T1),
a AS (SELECT e.ID1, e.T1, e.src_file, e.src_line, avg(j.f11c)::DOUBLE AS rel_F11,
             avg(j.d22ac)::DOUBLE AS rel_D22A, avg(j.m11c)::DOUBLE AS rel_M11
      FROM e LEFT JOIN j USING (src_file, src_line) GROUP BY e.ID1, e.T1, e.src_file, e.src_line)
SELECT ID1, T1, src_file, src_line, rel_F11, rel_D22A, rel_M11,
  CASE WHEN rel_F11 IS NOT NULL THEN CAST(100 * ceil(
    (rank() OVER (PARTITION BY T1, rel_F11 IS NULL ORDER BY rel_F11))::DOUBLE
    / count(rel_F11) OVER (PARTITION BY T1) * 10) AS INTEGER) END AS score_F11,
  CASE WHEN rel_D22A IS NOT NULL THEN CAST(100 * ceil(
    (rank() OVER (PARTITION BY T1, rel_D22A IS NULL ORDER BY rel_D22A))::DOUBLE
    / count(rel_D22A) OVER (PARTITION BY T1) * 10) AS INTEGER) END AS score_D22A,
  CASE WHEN rel_M11 IS NOT NULL THEN CAST(100 * ceil(
    (rank() OVER (PARTITION BY T1, rel_M11 IS NULL ORDER BY rel_M11))::DOUBLE
    / count(rel_M11) OVER (PARTITION BY T1) * 10) AS INTEGER) END AS score_M11
FROM a
"""


def entity_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Write the surviving entity rows as CSV, one file per source file.

    Header line, the 55 schema columns in order, rows by line, floats with six
    decimals, null as an empty field. Returns each written file's source name
    and row count, read back from the files.
    """
    from quarry.sources.csv import write_csv
    out_dir = out_dir or output_dir(spark, "entity_csv")
    ent = entities(spark, base_dir)
    kept = sc.drop_retired(ent, read_table(spark, base_dir, "retired"))
    write_csv(kept.select(*ENTITY_COLUMNS, "src_file", "src_line"), out_dir,
              partition_col="src_file", order_cols=["src_line"], leave_out=["src_line"])
    back = spark.read.option("header", True).csv(out_dir)
    return back.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))


ENTITY_CSV_EXPORT_SQL = """
WITH cut AS (SELECT src_file, max(T1) AS cutoff FROM entities GROUP BY src_file),
r AS (SELECT ID1, CASE WHEN y IS NULL OR y < 1900 THEN 1900 ELSE y END AS ry
      FROM (SELECT ID1, TRY_CAST(split_part(trim(date, ' '), '-', 1) AS INTEGER) AS y FROM retired))
SELECT e.src_file, count(*) AS n_rows FROM entities e JOIN cut USING (src_file)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ID1 = e.ID1 AND r.ry < cut.cutoff)
GROUP BY e.src_file
"""


def convert_entity_csv(spark: SparkSession, paths: list[str] | str, out_dir: str,
                       rows_per_file: int = 500000) -> tuple[DataFrame, DataFrame]:
    """Entity CSV files to two row-aligned Parquet datasets sharing ``row_idx``.

    ``row_idx`` is dense and 0-based over all lines ordered by (file, line).
    The first dataset holds every column but ID2, the second ID1 and ID2.
    Fails when a line does not have the schema's field count.
    """
    from quarry.sources.csv import read_entity_csv, write_parquet
    rows, problems = read_entity_csv(spark, paths)
    bad = problems.limit(5).collect()
    if bad:
        raise ValueError(f"lines without {len(ENTITY_COLUMNS)} fields: {bad}")
    indexed = with_row_index(rows, ["src_file", "line"])
    main, side = f"{out_dir}/entities", f"{out_dir}/relations"
    indexed = materialize(indexed, "entity_rows")
    write_parquet(indexed.drop("ID2"), main, rows_per_file)
    write_parquet(indexed.select("row_idx", "ID1", "ID2"), side, rows_per_file)
    return spark.read.parquet(main), spark.read.parquet(side)


def load_entity_rows(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Typed entity rows from CSV files with their file name and line number.

    Fails when a line does not have the schema's field count.
    """
    from quarry.sources.csv import read_entity_csv
    rows, problems = read_entity_csv(spark, paths)
    bad = problems.limit(5).collect()
    if bad:
        raise ValueError(f"lines without {len(ENTITY_COLUMNS)} fields: {bad}")
    return rows


def _downcast_sql() -> str:
    whole = {"T1": "short", "PRO": "int", "src_line": "long"}
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS col, {repr(whole[c]) if c in whole else 'NULL'} AS whole, CAST({c} AS DOUBLE) AS v FROM entities"
        for c in ["T1", "PRO", *METRICS, "src_line"])
    return f"""
WITH u AS ({parts}),
c AS (SELECT col, whole, min(v) FILTER (WHERE NOT isnan(v)) AS lo, max(v) FILTER (WHERE NOT isnan(v)) AS hi
      FROM u GROUP BY col, whole)
SELECT col AS "column", lo AS min_value, hi AS max_value,
  CASE WHEN whole IS NULL THEN CASE WHEN lo IS NULL OR (lo > -3.4028e38 AND hi < 3.4028e38)
                                    THEN 'float' ELSE 'double' END
       WHEN lo IS NULL THEN whole
       WHEN lo > -128 AND hi < 127 THEN 'byte'
       WHEN lo > -32768 AND hi < 32767 THEN 'short'
       WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
       ELSE 'long' END AS new_type
FROM c
"""


DOWNCAST_NUMERIC_SQL = _downcast_sql()


def _profile_sql() -> str:
    from quarry.sources.entities import ENTITY_COLUMNS
    cols = [*ENTITY_COLUMNS, "src_file", "src_line"]
    floating = set(METRICS)
    parts = []
    for i, c in enumerate(cols):
        # Adding zero turns -0.0 into the 0.0 that it equals.
        value = f"CASE WHEN isnan({c}) THEN NULL WHEN {c} = 0 THEN 0 ELSE {c} END" if c in floating else c
        num = f"CAST({value} AS DOUBLE)" if c not in ("ID1", "ID2", "IND", "src_file") \
            else "CAST(NULL AS DOUBLE)"
        parts.append(f"SELECT {i} AS pos, '{c}' AS col, CAST({value} AS VARCHAR) AS t, {num} AS x "
                     f"FROM entities")
    return f"""
WITH u AS ({" UNION ALL ".join(parts)}),
c AS (SELECT pos, col, count(*) FILTER (WHERE t IS NULL) AS n_null, count(DISTINCT t) AS n_distinct,
             list_sort(list(DISTINCT struct_pack(x := x, t := t)) FILTER (WHERE t IS NOT NULL)) AS vals
      FROM u GROUP BY pos, col)
SELECT col AS "column", n_null, n_distinct,
  CASE WHEN n_distinct <= 2 THEN coalesce(list_transform(vals, lambda s: s.t), []) END AS small_values
FROM c WHERE n_null > 0 OR n_distinct <= 2
"""


PROFILE_COLUMNS_SQL = _profile_sql()
