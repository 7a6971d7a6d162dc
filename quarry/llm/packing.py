"""Token sequences of one length, cut from all documents joined end to end.

The first pass turns each document into token ids and notes where it starts within
its task; the tasks' totals, summed in order, give every document its place in one
long row of tokens. The second pass cuts that row every 4096 tokens: a document is
split only where a sequence ends, and only the very last sequence has room left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

LENGTH = 4096
END = 2                   # token id after each document
BATCH_CHARS = 1 << 22     # characters of the texts turned into ids at a time
KNOWN_WORDS = 800_000     # words whose ids a worker remembers before it starts anew
_STOP = re.compile(rb"(?<=[a-z])([.,])(?= )")   # after a letter and before a space


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> tuple:
    """The tokenizer and the ids of words met so far, kept while the worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs a task per core
    from tokenizers import Tokenizer
    return Tokenizer.from_str(vocabulary), {}


def _words(text: str) -> list[bytes]:
    """Parts of a text that the tokenizer codes on their own, in order.

    It lower-cases, drops white space and never joins letters with a comma or full
    stop, so these words come in fewer forms. Texts that may name a special token
    keep their letters.
    """
    data = text.encode("utf-8", "replace")
    if b"<|" not in data:
        data = data.lower()
    return _STOP.sub(rb" \1", data.replace(b"\n", b" ")).split(b" ")


def _encoder(vocabulary: str, end: int) -> Callable:
    """Task function: (doc_id, text) to its ids, with its start within the task."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, known = _tokenizer(vocabulary)
        task, begin = TaskContext.get().partitionId(), 0
        closing = np.array([end], "<u4").tobytes()
        for frame in frames:
            done = 0
            for texts in _batches([t or "" for t in frame["text"]]):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                parts = [_words(text) for text in texts]
                new = list(set().union(*parts).difference(known))
                for word, coded in zip(new, tokenizer.encode_batch_fast(
                        [w.decode() for w in new], add_special_tokens=False)):
                    known[word] = np.array(coded.ids, "<u4").tobytes()
                ids = [b"".join([*map(known.__getitem__, words), closing]) for words in parts]
                counts = np.array([len(x) // 4 for x in ids], "int64")
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[done:done + len(texts)].to_numpy(),
                    "ids": ids, "doc_tokens": counts, "task": task,
                    "begin": begin + np.cumsum(counts) - counts})
                done, begin = done + len(texts), begin + int(counts.sum())
    return encode


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of the documents (doc_id, text) in sequences of ``length`` tokens.

    ``vocabulary`` is a tokenizer's JSON text. Returns doc_id, doc_tokens, start and
    length of the piece within its document, sequence_id, offset within the sequence
    and ids (little-endian unsigned 32-bit). A null or empty text gives the end token
    alone; repeated rows are packed each time; an empty table gives no piece.
    """
    # Ids travel as text: pandas would round large numbers in a column with nulls.
    encoded = materialize(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _encoder(vocabulary, end),
        "doc_id string, ids binary, doc_tokens long, task int, begin long")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "tokens")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = (encoded.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
              .select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead")))
    # One row per task of the first pass, so it stays small at any data size.
    placed = encoded.join(F.broadcast(totals), "task").select(
        "doc_id", "doc_tokens", "ids", (F.col("ahead") + F.col("begin")).alias("at"))
    first, last = F.floor(F.col("at") / length), F.floor(
        (F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"), (stop - start).alias("length"), sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int")).alias("ids"))
    return placed.select("doc_id", "doc_tokens",
                         F.inline(F.transform(F.sequence(first, last), piece)))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document, its ids as a checksum."""
    return digest(pack(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                       read_vocabulary(tokenizer)))


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's text; by default the one that TOKENIZER_DIR holds."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
