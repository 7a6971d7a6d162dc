"""Passages that an earlier document already holds, removed byte by byte.

A passage is any string of 50 bytes or more. Documents are kept in compressed chunks,
and chunks ask each other, by way of hashed buckets, in two rounds:

1. Every 50-byte window is filed under the 24 bytes in it with the smallest hash, so equal
   windows meet wherever they lie. Neighbouring windows filed under the same place form a
   run, about one for every 14 bytes. Only the runs' hashes are sent. A run that looks the
   same wherever its 24 bytes occur belongs to the earliest document that has it.
2. Where runs differ, at the edges of copied passages, their few bytes are sent as well.
   They are sorted as suffixes, and how far neighbours agree tells which windows are copies.

A chunk sends each string once however often it occurs there, so a passage that a third of
all documents share brings no more rows to a bucket than there are chunks. Where 24 bytes
stand in very many different contexts, each window is sent under its own hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.buffers import text_buffer, text_groups
from quarry.llm.shingles import mix
from quarry.llm.suffixes import PrefixHashes, shared_starts, sort_suffixes
from quarry.session import materialize
from quarry.sources.tables import read_table

LENGTH = 50
CHUNK_BYTES = 4 << 20       # text in a chunk, unless one document is longer
BUCKET_BYTES = 16 << 20     # text for each bucket of questions
HASH_BYTES = 1 << 19        # text hashed at a time
SORT_BYTES = 1 << 20        # text of a bucket sorted at a time, unless one string has more
RUNS_AT_ONCE = 1 << 15      # runs whose windows are listed singly
CROWD = 4096                # contexts of one string, from which windows are filed singly
LAST_ID = np.iinfo("i8").max
FIRST, REPEATED, UNSURE, CROWDED = range(4)
ASK = "bucket int, chunk long, a binary, b binary, c binary, d binary"


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers by byte place, so that unused and constant places vanish."""
    places = values.astype("u8").view("u1").reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(places).tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1)
    return np.ascontiguousarray(places.T).view("u8").reshape(-1)


def _chunker(most: int) -> Callable:
    """Task function: documents joined into chunks, with their ids, sizes in bytes and compressed text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, number = [], [], 0, TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            sizes = [s for _, some in texts for s in some]
            data = zstandard.compress(b"".join(part for part, _ in texts), 3)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([data], pa.binary())], ["chunk", "ids", "sizes", "data"])
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            for a, b in text_groups(bounds, most):
                if ids and held + bounds[b] - bounds[a] > most:
                    yield chunk()
                    ids, texts, held, number = [], [], 0, number + 1
                ids += batch["doc_id"][a:b].to_pylist()
                texts.append((data[bounds[a]:bounds[b]].tobytes(), np.diff(bounds[a:b + 1]).tolist()))
                held += int(bounds[b] - bounds[a])
        if ids:
            yield chunk()
    return run


class Runs(NamedTuple):
    """Runs of windows filed under the same string, sorted by string, context and document."""
    text: np.ndarray        # bytes of the chunk
    bounds: np.ndarray      # where its documents begin, and the end
    start: np.ndarray       # first window of a run
    count: np.ndarray       # its windows
    offset: np.ndarray      # bytes from the first window to the string
    doc: np.ndarray         # document id
    key: np.ndarray         # 40-bit hash of the string
    context: np.ndarray     # index of the distinct (string, context)
    string: np.ndarray      # index of the distinct string
    look: np.ndarray        # 48-bit hash of each context


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _file_windows(text: np.ndarray, bounds: np.ndarray, length: int, size: int) -> list[np.ndarray]:
    """start, count, offset, key and context hash of the runs of some documents."""
    if len(text) < length:
        return [np.zeros(0, "u8")] * 5
    hashes = PrefixHashes(text)
    strings = hashes.windows(size)
    # The place in the low half breaks ties the same way in every copy.
    marked = (strings & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(strings), dtype="u8")
    under = (_sliding_least(marked, length - size + 1) & np.uint64(0xFFFFFFFF)).astype("i8")
    inside = np.ones(len(under), bool)
    crossing = (bounds[1:-1, None] - np.arange(1, length)).ravel()
    inside[crossing[(crossing >= 0) & (crossing < len(under))]] = False
    new = np.ones(len(under), bool)
    new[1:] = (under[1:] != under[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    offset = under[start] - start
    look = mix(hashes.part(start, last + length) + mix((offset * 64 + last - start).astype("u8")))
    # Mixed again, since the smallest hashes were picked and buckets are ranges of keys.
    return [start, last - start + 1, offset, mix(strings[under[start]]), look]


def _read_runs(ids: list, sizes: np.ndarray, data: bytes, length: int) -> Runs:
    """The runs of a chunk: the same ones in the same order each time it is read."""
    text = np.frombuffer(zstandard.decompress(data), "u1") if sizes.sum() else np.zeros(0, "u1")
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    size = max(length // 2 - 1, length - 62)        # at most 63 windows are filed under one string
    found = []
    for a, b in text_groups(bounds, HASH_BYTES):
        low = bounds[a]
        part = _file_windows(text[low:bounds[b]], bounds[a:b + 1] - low, length, size)
        found.append([part[0].astype("i8") + low, *part[1:]])
    start, count, offset, key, look = (np.concatenate(x) for x in zip(*found))
    numbers = np.array([LAST_ID if i is None else i for i in ids], "i8")
    doc = numbers[np.searchsorted(bounds, start, side="right") - 1]
    key, look = key >> np.uint64(24), look >> np.uint64(16)
    order = np.lexsort((start, doc, look, key))
    key, look = key[order], look[order]
    string = np.ones(len(key), bool)
    string[1:] = key[1:] != key[:-1]
    context = string.copy()
    context[1:] |= look[1:] != look[:-1]
    return Runs(text, bounds, start[order], count[order].astype("i8"), offset[order].astype("i8"), doc[order], key,
                np.cumsum(context) - 1, np.cumsum(string) - 1, look)


def _firsts(index: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(index, prepend=-1))


def _rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """(chunk, ids, runs, answers) of every chunk; answers by round, in the order of the questions."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch["ids"][k].as_py()
            runs = _read_runs(ids, batch["sizes"][k].values.to_numpy(), batch["data"][k].as_py(), length)
            answers = []
            for name in ("first", "second"):
                if name in batch.schema.names:
                    parts = batch[name][k].as_py() or []
                    answers.append(np.concatenate([np.zeros(0, "u8"), *(_expand(p["answer"]) for p in parts)]))
            yield batch["chunk"][k].as_py(), ids, runs, answers


def _questions(chunk: int, keys: np.ndarray, buckets: int, columns: Callable) -> Iterator[pa.RecordBatch]:
    """The columns of each bucket's part of ``keys``, which rise and have 40 bits."""
    bucket = (keys.astype("f8") * (buckets / 2.0**40)).astype("i8")
    at = np.append(_firsts(bucket), len(keys))
    rows = [(int(bucket[a]), chunk, *columns(a, b)) for a, b in zip(at[:-1], at[1:])]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
            ["bucket", "chunk", "a", "b", "c", "d"])


def _ask_for_strings(length: int, buckets: int) -> Callable:
    """First round: each string of a chunk with a context, their number and the first document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, runs, _ in _rows(batches, length):
            if not len(runs.key):
                continue
            at = _firsts(runs.string)
            keys, look = runs.key[at], runs.look[at]
            contexts = np.diff(np.append(runs.context[at], runs.context[-1] + 1))
            doc = np.minimum.reduceat(runs.doc, at)
            yield from _questions(chunk, keys, buckets, lambda a, b: (
                _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(look[a:b]),
                _squeeze(contexts[a:b]), _squeeze(doc[a:b])))
    return run


def _answer_strings(crowd: int) -> Callable:
    def answer(keys: list, looks: list, contexts: list, docs: list) -> list[np.ndarray]:
        """For each string of a chunk, whether all its runs are repeated, none, or the windows decide."""
        sizes = [len(k) for k in keys]
        key = np.concatenate([np.cumsum(k, dtype="u8") for k in keys])
        look, count, doc = np.concatenate(looks), np.concatenate(contexts).astype("i8"), np.concatenate(docs).view("i8")
        order = np.argsort(key, kind="stable")
        at = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        repeat = np.diff(np.append(at, len(key)))
        total = np.add.reduceat(count[order], at)
        alike = (np.minimum.reduceat(look[order], at) == np.maximum.reduceat(look[order], at)) & (total == repeat)
        earliest = np.repeat(np.minimum.reduceat(doc[order], at), repeat)
        state = np.where(np.repeat(alike, repeat), np.where(doc[order] > earliest, REPEATED, FIRST),
                         np.where(np.repeat(total, repeat) > crowd, CROWDED, UNSURE))
        out = np.zeros(len(key), "u8")
        out[order] = state
        return np.split(out, np.cumsum(sizes)[:-1])
    return answer


def _unsure_windows(runs: Runs, state: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Second questions of a chunk: run, first window, windows, offset and key, by rising key.

    Of runs with the same context only the earliest document's is asked for.
    """
    first = _firsts(runs.context)
    known = state[runs.string[first]]
    whole, single = first[known == UNSURE], first[known == CROWDED]
    each = np.repeat(single, runs.count[single])
    place = np.arange(len(each)) - np.repeat(np.cumsum(runs.count[single]) - runs.count[single], runs.count[single])
    alone = runs.start[each] + place
    run = np.concatenate([whole, each])
    start = np.concatenate([runs.start[whole], alone])
    count = np.concatenate([runs.count[whole], np.ones(len(each), "i8")])
    offset = np.concatenate([runs.offset[whole], np.zeros(len(each), "i8")])
    own = mix(_window_hashes(runs.text, alone, length)) >> np.uint64(24)
    key = np.concatenate([runs.key[whole], own])
    order = np.argsort(key, kind="stable")
    return run[order], start[order], count[order], offset[order], key[order]


def _window_hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(starts), "u8")
    for k in range(length if len(starts) else 0):
        out = mix(out + text[starts + k])
    return out


def _pieces(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every piece, one after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def _ask_for_windows(length: int, buckets: int) -> Callable:
    """Second round: the text of runs whose string stands in several contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, runs, (state,) in _rows(batches, length):
            which, start, count, offset, keys = _unsure_windows(runs, state, length)
            yield from _questions(chunk, keys, buckets, lambda a, b: (
                _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(offset[a:b] * 64 + count[a:b]),
                _squeeze(runs.doc[which[a:b]]),
                zstandard.compress(runs.text[_pieces(start[a:b], count[a:b] + length - 1)].tobytes(), 3)))
    return run


def _sides(text: np.ndarray, at: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> Callable:
    """A function of n: numbers that are equal for suffixes of a group with the same first n bytes."""
    order = sort_suffixes(PrefixHashes(text), at, lengths, group)
    shared = shared_starts(text, at[order], lengths[order])
    shared[np.diff(group, prepend=-1) > 0] = -1

    def alike(n: int) -> np.ndarray:
        out = np.zeros(len(at), "i8")
        out[order] = np.cumsum(shared < n)
        return out
    return alike


def _copied_windows(text: np.ndarray, shape: np.ndarray, doc: np.ndarray, group: np.ndarray, length: int
                    ) -> np.ndarray:
    """For each run, a bit for every window that an earlier document has; ``text`` holds the runs end to end.

    Runs are sorted twice within their string: by what follows from its start on, and by
    what goes before, read backwards. Windows that begin n bytes before the string are
    equal if their runs agree for n bytes on one side and for the rest on the other.
    """
    offset, count = shape // 64, shape % 64
    size = count + length - 1
    begin = np.cumsum(size) - size
    after = _sides(text, begin + offset, size - offset, group)
    ahead = _sides(text[::-1], len(text) - begin - offset, offset, group)
    bits = np.zeros(len(shape), "u8")
    for n in range(int(offset.max()) + 1):
        some = np.flatnonzero((n <= offset) & (n > offset - count))
        one, two = after(length - n)[some], ahead(n)[some]
        order = np.lexsort((two, one))
        at = np.flatnonzero(np.concatenate([[True], (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)])) \
            if len(some) else order
        own = doc[some[order]]
        earliest = np.repeat(np.minimum.reduceat(own, at), np.diff(np.append(at, len(own)))) if len(at) else own
        copied = some[order[earliest < own]]
        bits[copied] |= np.uint64(1) << (offset[copied] - n).astype("u8")
    return bits


def _answer_windows(length: int, most: int = SORT_BYTES) -> Callable:
    def answer(keys: list, shapes: list, docs: list, texts: list) -> list[np.ndarray]:
        """The copied windows of each run, found for a few strings at a time.

        Hashes and orders take many times the room of the text, and a bucket has the more
        text the more often passages recur. Runs of different strings never meet.
        """
        key = np.concatenate([np.cumsum(k, dtype="u8") for k in keys])
        sort = np.argsort(key, kind="stable")
        group = np.cumsum(np.concatenate([[True], np.diff(key[sort]) != 0])) - 1
        shape, doc, text = np.concatenate(shapes).astype("i8"), np.concatenate(docs).view("i8"), np.concatenate(texts)
        size = shape % 64 + length - 1
        begin = np.cumsum(size) - size
        first = np.append(_firsts(group), len(group))
        out = np.zeros(len(key), "u8")
        for a, b in text_groups(np.append(0, np.cumsum(size[sort]))[first], most):
            some = sort[first[a]:first[b]]
            out[some] = _copied_windows(text[_pieces(begin[some], size[some])], shape[some], doc[some],
                                        group[first[a]:first[b]] - a, length)
        return np.split(out, np.cumsum([len(k) for k in keys])[:-1])
    return answer


def _exchange(questions: DataFrame, answer: Callable, name: str, texts: bool = False) -> DataFrame:
    """Answers to the questions of all chunks: (chunk, ``name``), one list in order of the buckets."""
    def bucket(table: pa.Table) -> pa.Table:
        columns = [[_expand(x.as_py()) for x in table[c]] for c in "abc"]
        last = [np.frombuffer(zstandard.decompress(x.as_py()), "u1") if texts else _expand(x.as_py())
                for x in table["d"]]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "answer": pa.array([_squeeze(x) for x in answer(*columns, last)], pa.binary())})
    return materialize(
        questions.groupBy("bucket").applyInArrow(bucket, "chunk long, bucket int, answer binary")
        .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("bucket", "answer"))).alias(name)), name)


def _remover(length: int) -> Callable:
    """Task function: each document's removed spans and what is left of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, runs, (state, bits) in _rows(batches, length):
            edge = np.zeros(len(runs.text) + 1, "i4")
            if len(runs.key):
                at = _firsts(runs.context)
                earliest = np.minimum.reduceat(runs.doc, at)[runs.context]
                whole = (state[runs.string] == REPEATED) | (runs.doc > earliest)
                np.add.at(edge, runs.start[whole], 1)
                np.add.at(edge, (runs.start + runs.count + length - 1)[whole], -1)
                which, start, count, _, _ = _unsure_windows(runs, state, length)
                # Bits by context hold for all its runs in the earliest document.
                known = np.zeros(len(at), "u8")
                np.bitwise_or.at(known, runs.context[which], bits << (start - runs.start[which]).astype("u8"))
                partly = np.flatnonzero(~whole & (known[runs.context] > 0))
                for k in range(0, len(partly), RUNS_AT_ONCE):
                    some = partly[k:k + RUNS_AT_ONCE]
                    place = _pieces(np.zeros(len(some), "i8"), runs.count[some])
                    again = np.repeat(known[runs.context[some]], runs.count[some]) >> place.astype("u8") & np.uint64(1)
                    windows = (np.repeat(runs.start[some], runs.count[some]) + place)[again == 1]
                    np.add.at(edge, windows, 1)
                    np.add.at(edge, windows + length, -1)
            gone = np.cumsum(edge[:-1], dtype="i4") > 0
            left = np.concatenate([[0], np.cumsum(~gone, dtype="i4")])[runs.bounds]
            change = np.diff(gone.astype("i1"), prepend=0, append=0)
            inner = runs.bounds[1:-1]
            inner = np.unique(inner[(inner > 0) & (inner < len(gone))])
            cut = inner[gone[inner - 1] & gone[inner]]     # spans end with their document
            begins = np.sort(np.concatenate([np.flatnonzero(change == 1), cut]))
            ends = np.sort(np.concatenate([np.flatnonzero(change == -1), cut]))
            of = np.searchsorted(runs.bounds, begins, side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(begins - runs.bounds[of]), pa.array(ends - runs.bounds[of])], ["start", "stop"])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(np.diff(runs.bounds)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(ids) + 1)), pa.int32()), spans),
                pa.Array.from_buffers(pa.binary(), len(ids), [
                    None, pa.py_buffer(left.astype("i4").tobytes()), pa.py_buffer(runs.text[~gone].tobytes())]),
            ], ["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeated(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES,
                    bucket_bytes: int = BUCKET_BYTES, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    Removes every byte covered by a string of ``length`` bytes that also stands in a
    document with a smaller doc_id, judged on the texts as given. ``spans`` lists the
    removed bytes (start, stop), ``kept`` is the rest, as bytes, since a cut can fall within
    a character. Documents with the same id take nothing from each other; those without one
    come after all others. A null text counts as empty; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = materialize(docs.mapInArrow(
        _chunker(chunk_bytes), "chunk long, ids array<long>, sizes array<long>, data binary"), "chunks")
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    # Few chunks to a task, since all of them reach it in one batch.
    chunks = chunks.repartition(buckets, "chunk")
    first = _exchange(chunks.mapInArrow(_ask_for_strings(length, buckets), ASK), _answer_strings(crowd), "first")
    chunks = chunks.join(first, "chunk", "left")
    second = _exchange(chunks.mapInArrow(_ask_for_windows(length, buckets), ASK), _answer_windows(length),
                       "second", texts=True)
    return chunks.join(second, "chunk", "left").mapInArrow(
        _remover(length), "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, with a checksum of the rest."""
    cleaned = remove_repeated(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", gone.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
