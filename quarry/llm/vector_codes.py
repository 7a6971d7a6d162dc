"""Vectors as four one-byte codes: an entry of a small codebook for each part.

Codebooks are learned over all vectors in a few rounds. After a full search a vector
keeps how far its second nearest entry is, and the round of that search. Later rounds
compare the distance to its own entry with that bound, less the farthest that another
entry has really moved since: the norm of the summed moves, found from the history of
codebooks, is never more than the sum of their norms. Only vectors that fail are searched
again, so results are exactly those of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import join_on
from quarry.session import materialize
from quarry.sources.tables import read_table

SCALE = 1024
LIMIT = 2**28      # scaled components are held within it, so squares fit in 64 bits
STATE = "codes array<int>, bounds array<double>, searched array<int>"


def _dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact products: in floating point only while every sum stays below 2^53."""
    top = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype("f8") @ y.T.astype("f8")).astype("i8") if top < 2**52 else x @ y.T


def search(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector, the lowest on ties, and the distance of the next."""
    far = (book * book).sum(axis=1) - 2 * _dot(x, book)
    codes = far.argmin(axis=1)
    far[np.arange(len(x)), codes] = np.iinfo("i8").max
    next_best = far.min(axis=1)
    alone = next_best == np.iinfo("i8").max
    return codes, np.where(alone, np.inf, np.sqrt(np.maximum(
        next_best + (x * x).sum(axis=1), 0).astype("f8")))


def refresh(x: np.ndarray, codes: np.ndarray, bounds: np.ndarray, searched: np.ndarray,
            history: list[np.ndarray]) -> np.ndarray:
    """Bring the state of one part up to the newest codebook; returns squared distances."""
    now, turn = history[-1], len(history) - 1
    left = bounds.copy()
    for then in np.unique(searched[searched >= 0]):
        moved = np.sqrt(((now - history[then]) ** 2).sum(axis=1).astype("f8"))
        first = int(moved.argmax())
        second = np.delete(moved, first).max(initial=0)
        mine = searched == then
        left[mine] -= np.where(codes[mine] == first, second, moved[first])
    own = ((x - now[codes]) ** 2).sum(axis=1)
    # A little less than the bound, for rounding; equal distances are searched again.
    again = (searched < 0) | (np.sqrt(own.astype("f8")) >= left * (1 - 1e-9) - 1e-6)
    for some in np.array_split(np.flatnonzero(again), again.sum() // 4096 + 1):
        codes[some], bounds[some] = search(x[some], now)
    searched[again] = turn
    own[again] = ((x[again] - now[codes[again]]) ** 2).sum(axis=1)
    return own


def _matrix(column: pa.Array, rows: int, kind: str) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(kind)


def _lists(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype="i4") * width),
                                    pa.array(matrix.reshape(-1)))


def _assigner(history: list[np.ndarray]) -> Callable:
    """Task function: vectors with their state after the newest codebooks, and their error."""
    parts, _, width = history[-1].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch["vector"], n, "i8")
            codes, searched = _matrix(batch["codes"], n, "i4"), _matrix(batch["searched"], n, "i4")
            bounds, error = _matrix(batch["bounds"], n, "f8"), np.zeros(n, "i8")
            for p in range(parts):
                error += refresh(x[:, p * width:(p + 1) * width], codes[:, p], bounds[:, p],
                                 searched[:, p], [book[p] for book in history])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], _lists(codes), _lists(bounds),
                 _lists(searched), pa.array(error)],
                ["vec_id", "label", "vector", "codes", "bounds", "searched", "error"])
    return run


def _adder(parts: int, entries: int, width: int) -> Callable:
    """Task function: sums and counts of the vectors of each entry, as (cell, total)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), "i8")
        for batch in batches:
            x = _matrix(batch["vector"], batch.num_rows, "i8") if batch.num_rows else None
            for p in range(parts if batch.num_rows else 0):
                codes = _matrix(batch["codes"], batch.num_rows, "i4")[:, p]
                order = np.argsort(codes, kind="stable")
                used, at = np.unique(codes[order], return_index=True)
                totals[p, used, :width] += np.add.reduceat(
                    x[order, p * width:(p + 1) * width], at, axis=0)
                totals[p, used, width] += np.diff(np.append(at, len(codes)))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(totals.reshape(-1)[cells])], ["cell", "total"])
    return run


def _moved(book: np.ndarray, table: DataFrame) -> np.ndarray:
    """The codebooks after each entry has become the floored mean of its vectors."""
    parts, entries, width = book.shape
    rows = (table.select("vector", "codes").mapInArrow(_adder(parts, entries, width), "cell long, total long")
            .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    totals = np.zeros(parts * entries * (width + 1), "i8")       # as many rows as codebook cells
    totals[rows["cell"].to_numpy("i8")] = rows["total"].to_numpy("i8")
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), book)


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with whole components; unusable vectors are left out.

    A vector is unusable if it is null or holds a null or a value that is not finite.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return vectors.where(usable).select("vec_id", "label", whole.alias("vector"))


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, label, embedding) and the codebooks they refer to.

    Returns vec_id, label, codes and error (the squared distance), and an array by part,
    entry and position. Codebooks start as the vectors of the smallest ids; with fewer
    vectors than ``entries`` they have as many entries. Repeated rows count each time and
    a null vec_id comes last. Shorter vectors count as if they ended in zeros. An empty
    table gives no codes and no entries.
    """
    table = scaled_vectors(vectors)
    longest = table.agg(F.max(F.size("vector"))).first()[0] or 0
    size = -(-longest // parts) * parts
    table = table.withColumn("vector", F.slice(
        F.concat("vector", F.array_repeat(F.lit(0), size)), 1, size) if size else F.col("vector"))
    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = np.array([r.vector for r in first], "i8").reshape(len(first), parts, size // parts)
    history = [start.transpose(1, 0, 2)]
    state = table.select("*", *[F.array_repeat(F.lit(v).cast(t), parts).alias(c) for c, t, v in (
        ("codes", "int", 0), ("bounds", "double", 0), ("searched", "int", -1))])
    schema = (f"vec_id {table.schema['vec_id'].dataType.simpleString()}, "
              f"label {table.schema['label'].dataType.simpleString()}, vector array<int>, {STATE}, error long")
    for _ in range(rounds if first and size else 0):
        state = materialize(state.mapInArrow(_assigner(history), schema), "codes").drop("error")
        history.append(_moved(history[-1], state))
    done = state.mapInArrow(_assigner(history), schema).select("vec_id", "label", "codes", "error")
    return materialize(done, "codes"), history[-1]


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The codes of every stored vector, its error and that of all vectors of its label."""
    codes, books = compress(read_table(spark, base_dir, "embeddings", ["vec_id", "label", "embedding"]))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return join_on(codes, labels, ["label"], ["of_label"], "left", [True]).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
