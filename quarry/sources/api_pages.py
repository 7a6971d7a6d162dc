"""Saved paged API responses: one JSON document per page, flattened to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_pages(pages: DataFrame, doc_col: str, result_schema: T.StructType,
                  keep: list[str] | None = None) -> DataFrame:
    """One row for each record of each page, with the columns ``keep`` of the page.

    Each page document holds ``result`` (a list of records) and optionally ``total`` and
    ``page``, which every record gets as ``total_result`` and ``page``. A page without
    records (an error response, an empty list, another value or text that is cut short)
    gives one row with ``missing_result`` true and null record fields.
    """
    keep = keep or []
    page_schema = T.StructType([
        T.StructField("total", T.LongType()), T.StructField("page", T.LongType()),
        T.StructField("result", T.ArrayType(result_schema))])
    parsed = pages.select(*keep, F.from_json(F.col(doc_col), page_schema).alias("p"))
    return parsed.select(*keep, "p.page", F.col("p.total").alias("total_result"),
                         F.explode_outer("p.result").alias("r")).select(
        *keep, "page", "r.*", "total_result", F.col("r").isNull().alias("missing_result"))
