"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.
A text that resembles the good ones becomes smaller with the good dictionary. The
difference of both sizes, as a share of their sum, and the share of the text that is
left after compression are turned into a probability by a logistic curve, which is
fitted on texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import labelled_sample
from quarry.sources.tables import read_table

SAMPLE_ROWS = 3000           # texts of each label that the model is fitted on
DICTIONARY_BYTES = 110_000
LEVEL = 3
FEW = 20                     # texts of a label under which weights are held back more
GOOD_FROM = 0.3              # scores from here on count as good


def _sizes(texts: list[str | None], dictionaries: list[bytes]) -> np.ndarray:
    """Per text: 1, difference of the compressed sizes, compressed share, log length."""
    tools = []
    for raw in dictionaries:
        built = zstandard.ZstdCompressionDict(raw)
        built.precompute_compress(level=LEVEL)
        tools.append(zstandard.ZstdCompressor(dict_data=built, level=LEVEL))
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        good, bad = (len(t.compress(data)) for t in tools)
        rows.append((1.0, 20 * (bad - good) / (bad + good), good / (len(data) + 20),
                     np.log(len(data) + 20) / 10))
    return np.array(rows).reshape(-1, 4)


def _dictionary(texts: np.ndarray) -> bytes:
    """A trained dictionary, or the texts themselves if they are too few or short to train one."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(parts)[-DICTIONARY_BYTES:] or b"\n"


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Callable | None:
    """A pandas UDF from text to the probability of good quality.

    ``labels`` has doc_id and quality (0 or 1). Fitted on at most ``rows`` texts of
    each label, with more restraint if there are few. If a label has none, there is
    nothing to learn: None.
    """
    sample = labelled_sample(docs, labels, "quality", rows)
    shares = {r["quality"]: r["n"] for r in labels.where("quality is not null").groupBy("quality")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    label = sample["label"].to_numpy()
    fewest = min((label == 0).sum(), (label == 1).sum())
    if not fewest:
        return None
    texts = sample["text"].to_numpy()
    # Two thirds of each label's texts build its dictionary, the others the curve.
    turn = np.zeros(len(label), int)
    for k in (0, 1):
        turn[label == k] = np.arange((label == k).sum())
    building = turn % 3 != 1
    dictionaries = [_dictionary(texts[building & (label == k)]) for k in (1, 0)]
    rest = ~building if fewest > 1 else np.ones(len(label), bool)
    weight = np.array([shares[k] / (label == k).sum() for k in (0, 1)])[label[rest]]
    curve = _logistic(_sizes(texts[rest], dictionaries), label[rest], weight / weight.mean(),
                      ridge=1e-2 * max(1, FEW / fewest))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(_sizes(batch, dictionaries) @ curve, -30, 30))))
    return score


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    model = fit_quality(docs, labels)
    score = model("text") if model else F.lit(0.5)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
