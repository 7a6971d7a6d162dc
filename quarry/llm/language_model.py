"""How likely a text is under a model of the corpus: bits per byte by context mixing.

Bytes are predicted bit by bit. Predictors look at the one, two or three bytes before,
hashed with the bits already known, and hold how often a 1 followed in the corpus. A
logistic mixer joins them; which weights it uses depends on how much the predictors have
seen. The weights are those under which the whole corpus is most likely. They are fitted
on all its texts, each judged by the counts of other texts only: the corpus is cut into
folds, and a fold's own counts are taken out. While a text is read, its score
shifts towards whichever of two mixers, one of all contexts and one of short ones, has
done better on the text so far.

Given the corpus counts, a byte's probability depends on the three bytes before it only.
So each distinct run of four bytes is evaluated once per batch of texts.

The plain unigram score beside it counts words: common ones are looked up in a table of
bounded size, all others by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import mix, word_hashes
from quarry.session import materialize
from quarry.sources.tables import read_table

SLOTS = (1 << 16, 1 << 18, 1 << 20)   # hashed contexts of one, two and three bytes
FOLDS = 3                 # parts of the corpus; equal texts are in one part
STEPS = 6                 # Newton steps in which the weights are fitted
COMMON = 1 << 19          # words with at least 1 / COMMON of all tokens: at most this many
BLOCK = 32                # bytes after which the mixers are weighed anew
BATCH_BYTES = 1 << 22
_STARTS = np.concatenate([[0], np.cumsum(SLOTS)]).astype("i8")


def _batches(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    first, batch, size = 0, [], 0
    for i, text in enumerate(texts):
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield first, batch
            first, batch, size = i + 1, [], 0
    if batch:
        yield first, batch


def _runs(texts: list[bytes]) -> np.ndarray:
    """Every byte with the three before it as one number; zeros stand before a text."""
    raw = np.frombuffer(b"".join(b"\0\0\0" + t for t in texts), np.uint8).astype("u4")
    inside = np.repeat(np.tile([False, True], len(texts)), [n for t in texts for n in (3, len(t))])
    return ((raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:])[inside[3:]]


def _slots(runs: np.ndarray, bit: int) -> np.ndarray:
    """Slots of the three contexts for one bit of the runs' last byte."""
    runs = runs.astype("u8")
    known = (runs & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return np.stack([
        (mix(((runs >> np.uint64(8)) & np.uint64((1 << 8 * k) - 1)) << np.uint64(9) | known
             | np.uint64(k << 40)) % np.uint64(SLOTS[k - 1])).astype("i8") + _STARTS[k - 1]
        for k in (1, 2, 3)])


def _count_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task function: how often each fold (upper half of the number) has each run."""
    for frame in frames:
        for _, texts in _batches(frame["text"]):
            folds = np.array([zlib.crc32(t) % FOLDS for t in texts], "u8") << np.uint64(32)
            runs, times = np.unique(np.repeat(folds, [len(t) for t in texts]) | _runs(texts),
                                    return_counts=True)
            yield pd.DataFrame({"run": runs.view("i8"), "n": times})


def _by_fold(frame: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    keys, times = frame["run"].to_numpy(), frame["n"].to_numpy()
    for fold in range(FOLDS):
        own = keys >> 32 == fold
        yield fold, (keys[own] & 0xFFFFFFFF).astype("u4"), times[own]


def _count_bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task function: how often a 0 and a 1 followed each hashed context in each fold."""
    total = np.zeros((FOLDS, 2, _STARTS[-1]), "i8")
    for frame in frames:
        for fold, runs, times in _by_fold(frame):
            for bit in range(8):
                ones = (runs >> np.uint32(7 - bit)) & np.uint32(1)
                for slots in _slots(runs, bit):
                    for value in (0, 1):
                        np.add.at(total[fold, value], slots[ones == value], times[ones == value])
    for fold, (zeros, ones) in enumerate(total):
        used = np.flatnonzero(zeros + ones)
        yield pd.DataFrame({"fold": fold, "slot": used, "zeros": zeros[used], "ones": ones[used]})


class Mixer:
    """Bit predictors of hashed contexts and the weights that join them."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray) -> None:
        self.logit = np.log((ones + 0.1) / (zeros + 0.1)).astype("f4")
        self.seen = np.digitize(zeros + ones, [1, 8, 200]).astype("i1")
        self.weights = np.full((2, 16, 3), 0.3)
        self.weights[1, :, 2] = 0              # the second mixer never sees three bytes

    def _inputs(self, runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        slots = _slots(runs, bit)
        return self.logit[slots].T, self.seen[slots[2]] * 4 + self.seen[slots[1]]

    def slopes(self, runs: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per mixer and gate: slope (first row) and curvature of the runs' log likelihood."""
        out = np.zeros((2, 16, 4, 3))
        for bit in range(8):
            x, gate = self._inputs(runs, bit)
            one = (runs >> np.uint32(7 - bit)) & np.uint32(1)
            for k, used in ((0, 3), (1, 2)):
                p = 1 / (1 + np.exp(-np.clip((x * weights[k][gate]).sum(axis=1), -20, 20)))
                for i in range(used):
                    out[k, :, 0, i] += np.bincount(gate, times * (one - p) * x[:, i], 16)
                    for j in range(used):
                        out[k, :, 1 + i, j] += np.bincount(gate, times * p * (1 - p) * x[:, i] * x[:, j], 16)
        return out

    def costs(self, runs: np.ndarray) -> np.ndarray:
        """Natural logarithm of each run's last byte's probability, by each mixer."""
        total = np.zeros((2, len(runs)), "f8")
        for bit in range(8):
            x, gate = self._inputs(runs, bit)
            sign = np.where((runs >> np.uint32(7 - bit)) & np.uint32(1), -1, 1)
            for k in (0, 1):
                total[k] += np.log1p(np.exp(np.clip(
                    sign * (x * self.weights[k][gate]).sum(axis=1), -20, 20)))
        return -total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Natural logarithm of each text's probability."""
        distinct, place = np.unique(_runs(texts), return_inverse=True)
        each = self.costs(distinct)[:, place]
        scores, at = [], 0
        for text in texts:
            if text:
                blocks = np.add.reduceat(each[:, at:at + len(text)], np.arange(0, len(text), BLOCK), axis=1)
                # A mixer's share in the next block follows from its success in those before.
                past = np.cumsum(blocks, axis=1) - blocks
                lead = np.clip(past[0] - past[1], -5, 5)
                share = np.stack([-np.log1p(np.exp(-lead)), -np.log1p(np.exp(lead))])
                scores.append(np.logaddexp(*(share + blocks)).sum())
            else:
                scores.append(0.0)
            at += len(text)
        return np.array(scores)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, texts in _batches(frame["text"]):
            words, times = np.unique(word_hashes(b"\n".join([*texts, b""]).lower())[1], return_counts=True)
            yield pd.DataFrame({"h": words.view("i8"), "n": times})


def _slopes(others: Broadcast, weights: np.ndarray) -> Callable:
    """Task function: sums of the slopes of every fold's runs under the other folds' counts."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 16, 4, 3))
        for frame in frames:
            for fold, runs, times in _by_fold(frame):
                total += others.value[fold].slopes(runs, times, weights)
        yield pd.DataFrame({"at": np.arange(total.size), "v": total.ravel()})
    return run


def fit_mixer(docs: DataFrame) -> Mixer:
    """A mixer with the counts of all ``docs`` (text), its weights fitted on all of them."""
    runs = materialize(docs.select("text").mapInPandas(_count_runs, "run long, n long")
                       .groupBy("run").agg(F.sum("n").alias("n")), "runs")
    counts = (runs.mapInPandas(_count_bits, "fold int, slot int, zeros long, ones long")
              .groupBy("fold", "slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
              .toArrow().to_pandas())    # at most a row per fold and slot
    folds = np.zeros((FOLDS, 2, _STARTS[-1]))
    for value, name in enumerate(("zeros", "ones")):
        folds[counts["fold"], value, counts["slot"]] = counts[name]
    total = folds.sum(axis=0)
    mixer = Mixer(*total)
    # Sent once: each step only adds its weights.
    others = docs.sparkSession.sparkContext.broadcast([Mixer(*(total - own)) for own in folds])
    del counts, folds, total
    start = mixer.weights
    for _ in range(STEPS):
        sums = np.zeros(start.size * 4)
        found = (runs.mapInPandas(_slopes(others, mixer.weights), "at int, v double")
                 .groupBy("at").agg(F.sum("v").alias("v")).toPandas())
        sums[found["at"]] = found["v"]
        sums = sums.reshape(2, 16, 4, 3)
        # Gates that the corpus hardly reaches stay near the start.
        slope = sums[:, :, 0] + start - mixer.weights
        step = np.linalg.solve(sums[:, :, 1:] + np.eye(3), slope[..., None])[..., 0]
        mixer.weights = mixer.weights + np.clip(step, -0.5, 0.5)
    others.destroy()
    mixer.weights = mixer.weights.astype("f4")
    return mixer


def _scorer(mixer: Mixer, common: np.ndarray, logs: np.ndarray) -> Callable:
    """Task function: scores, and the words that the table of common ones lacks."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, texts in _batches(frame["text"]):
                starts, words = word_hashes(b"\n".join([*texts, b""]).lower())
                bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
                place = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[place] == words if len(common) else np.zeros(len(words), bool)
                sums = np.concatenate([[0], np.cumsum(np.where(known, logs[place] if len(common) else 0, 0))])
                hits = np.concatenate([[0], np.cumsum(known)])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[first:first + len(texts)].to_numpy(),
                    "n_words": np.diff(bounds), "hits": np.diff(hits[bounds]), "logs": np.diff(sums[bounds]),
                    "model": mixer.score(texts) / np.log(10), "bytes": [len(t) for t in texts],
                    "rare": [words[a:b][~known[a:b]].view("i8") for a, b in zip(bounds[:-1], bounds[1:])]})
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` under models of ``training`` (both doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (sum
    of log10 unigram probabilities with one added to each count), score (log10 probability
    under the mixer) and bits_per_byte (null for an empty text). Null texts are empty.
    """
    counts = materialize(training.select("text").mapInPandas(_count_words, "h long, n long")
                         .groupBy("h").agg(F.sum("n").alias("n")), "words")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ends = training.count()
    tokens, distinct = size["n"] + ends, size["v"] + (ends > 0)
    common = counts.where(F.col("n") * COMMON >= tokens).toPandas()
    hashes = common["h"].to_numpy("i8").view("u8")
    order = np.argsort(hashes)
    scorer = _scorer(fit_mixer(training), hashes[order], np.log10(common["n"].to_numpy()[order] + 1.0))
    # Ids go to Python as text: pandas would round large ones next to a null.
    scored = materialize(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        scorer, "doc_id string, n_words long, hits long, logs double, model double, bytes long, rare array<long>")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("h")).join(counts, "h").groupBy("row")
            .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    n_tokens = F.col("n_words") + 1
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("hits") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
         - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        F.col("model").alias("score"),
        F.when(F.col("bytes") > 0, -F.col("model") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document; a seventh of them is held out from learning."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
