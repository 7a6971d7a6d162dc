"""Bounded samples of labelled texts that classifiers are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` texts of each label value, picked by a hash of doc_id.

    Returns doc_id, text and label, in a fixed order. Labels, ids and texts that are null
    don't count; of a document's repeated labels the greatest does. Ids are picked before
    any text is fetched, so only the ids shuffle.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
             .join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi"))
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for value in (0, 1)]
    # No more than ``rows`` ids of each label.
    picked = docs.sparkSession.createDataFrame(parts[0].unionByName(parts[1]).collect(), known.schema)
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id").toPandas() \
        .sort_values(["doc_id", "text"], ignore_index=True)
