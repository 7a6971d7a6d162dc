"""Severity of toxic language by cumulative-link ordinal regression.

A document has a severity grade: 0 clean, 1 mild, 2 severe. One weight per word and
one threshold per step between grades give P(grade > k) = sigmoid(x . w - t_k), so all
steps share the weights and the thresholds stay in order. The expected grade is the sum
of these probabilities.

Labels only say toxic or not. Toxic texts are split into mild and severe at the median
share of telling words, those that occur almost only in toxic texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import labelled_sample
from quarry.sources.tables import read_table

SAMPLE_ROWS = 3000        # texts of each label that the model is fitted on
WORDS = 1000              # words with a weight, those that tell the labels apart best
MIN_TEXTS = 4             # texts of the sample that a word must occur in
TELLING = 2.5             # log odds from which a word counts as telling
FEW = 20                  # texts of a label under which weights are held back more
TOXIC_FROM = 0.3          # P(grade > 0) from which a document counts as toxic

# ASCII letters in lower case, digits and bytes of other characters; the rest is a gap.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) \
    + bytes(range(128, 256))


def _words(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split())


def _matrix(texts: list[set[bytes]], places: dict[bytes, int]) -> np.ndarray:
    x = np.zeros((len(texts), len(places)), "f4")
    for row, words in zip(x, texts):
        row[[places[w] for w in words & places.keys()]] = 1
    return x


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 600, rate: float = 0.1,
                ridge: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the cumulative-link model, by gradient ascent with momentum.

    Thresholds are a first one and positive gaps, so they can't change places.
    """
    levels = int(grade.max())
    above = (grade[:, None] > np.arange(levels)).astype("f4")
    w, base, gaps = np.zeros(x.shape[1], "f4"), 1.0, np.zeros(levels - 1)
    first, second = np.zeros(len(w) + levels), np.zeros(len(w) + levels)
    for step in range(1, steps + 1):
        cuts = base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        p = 1 / (1 + np.exp(-np.clip((x @ w)[:, None] - cuts, -30, 30)))
        error = ((above - p) / len(x)).astype("f4")
        tail = error.sum(axis=0)[::-1].cumsum()[::-1]      # of each threshold and those above
        slope = np.concatenate([x.T @ error.sum(axis=1) - ridge * w, [-tail[0]], -tail[1:] * np.exp(gaps)])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, base, gaps = (w + move[:len(w)]).astype("f4"), base + move[len(w)], gaps + move[len(w) + 1:]
    return w, base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Callable | None:
    """A pandas UDF from text to an array: P(grade > 0), P(grade > 1).

    ``labels`` has doc_id and toxic (0 or 1). Fitted on at most ``rows`` texts of each
    label, with more restraint if there are few. If a label has none, there is nothing to
    learn: None.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    toxic = sample["label"].to_numpy().astype(bool)
    fewest = min(toxic.sum(), (~toxic).sum())
    if not fewest:
        return None
    texts = [_words(t) for t in sample["text"]]
    counts = pd.Series([w for t in texts for w in t]).value_counts()
    often = counts[counts >= MIN_TEXTS].index
    hits = pd.Series([w for t, y in zip(texts, toxic) if y for w in t]).value_counts() \
        .reindex(often, fill_value=0)
    misses = counts[often] - hits
    odds = np.log((hits + 0.5) / toxic.sum()) - np.log((misses + 0.5) / (~toxic).sum())
    best = (odds.abs() * np.sqrt(counts[often])).sort_index().sort_values(ascending=False, kind="stable")
    places = {w: i for i, w in enumerate(best.index[:WORDS])}
    x = _matrix(texts, places)
    telling = x[:, [places[w] for w in places if odds[w] >= TELLING]].sum(axis=1)
    share = telling / np.sqrt([len(t) + 1 for t in texts])
    grade = np.where(toxic, 1 + (share > np.median(share[toxic])), 0)
    weights, cuts = fit_ordinal(x, grade, ridge=2e-4 * max(1, FEW / fewest))
    weight = dict(zip(places, weights.tolist()))

    @F.pandas_udf("array<double>")
    def above(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sums = np.array([sum(weight[w] for w in sorted(_words(t) & weight.keys())) for t in batch])
            yield pd.Series(list(1 / (1 + np.exp(-np.clip(sums[:, None] - cuts, -30, 30)))), dtype=object)
    return above


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity (0 to 2) of every document and whether it counts as toxic."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels", ["doc_id", "toxic"]))
    above = model("text") if model else F.array(F.lit(0.0), F.lit(0.0))
    return docs.select("doc_id", above.alias("above")).select(
        "doc_id", (F.get("above", F.lit(0)) + F.coalesce(F.get("above", F.lit(1)), F.lit(0.0))).alias("severity"),
        (F.get("above", F.lit(0)) >= TOXIC_FROM).alias("toxic"))
