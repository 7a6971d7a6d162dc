"""Removal of repeated text against a table of all windows, on texts made up here."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from quarry.llm import repeated_text as rt
from quarry.llm.suffixes import PrefixHashes, shared_starts, sort_suffixes

SCHEMA = "doc_id long, text string, kept string"


def expected(rows, length=50):
    """(doc_id, n_bytes, spans, kept) of every row by looking up every window."""
    rows = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in rows:
        for k in range(len(data) - length + 1):
            first[data[k:k + length]] = min(i, first.get(data[k:k + length], i))
    out = []
    for i, data in rows:
        gone = np.zeros(len(data) + 2, bool)
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k + 1:k + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        out.append((i, len(data), list(zip(edges[::2], edges[1::2])), kept))
    return sorted(out)


def actual(table, length=50, **settings):
    return sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
                  for r in rt.remove_repeated(table, length, **settings).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)

    def text(n):
        return "".join(rng.choices("abcdé ", k=n))
    passages = [text(n) for n in (44, 49, 50, 51, 60, 75, 200, 900)]
    made = [(None, None), (3, ""), (4, "x" * 49), (5, "x" * 50), (6, "x" * 300), (7, "ab" * 400), (-9, "ab" * 30)]
    for i in range(300):
        parts = [rng.choice([text(rng.randrange(40)), rng.choice(passages), rng.choice(passages)[rng.randrange(9):]])
                 for _ in range(rng.randrange(1, 6))]
        made.append((rng.randrange(2**60) if i % 2 else i * 10, "".join(parts)))
    return made + [made[50], made[51], (None, made[60][1]), (None, text(80)), (made[70][0], passages[-1]),
                   (2**61, text(30_000) + passages[-2])]


@pytest.mark.parametrize("crowd", [4096, 1])
def test_every_repeated_byte_goes(spark, rows, crowd):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    assert actual(table, chunk_bytes=6000, bucket_bytes=20_000, crowd=crowd) == expected(rows)


def test_other_lengths_and_empty_tables(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows[:80]], SCHEMA)
    assert actual(table, 20) == expected(rows[:80], 20)
    assert actual(table, 100) == expected(rows[:80], 100)
    assert actual(table.limit(0)) == []


def test_chunks_keep_to_their_size(spark):
    table = spark.createDataFrame([(i, "a" * 700) for i in range(40)], "doc_id long, text string").coalesce(1)
    chunks = table.mapInArrow(rt._chunker(2000), "chunk long, ids array<long>, sizes array<long>, data binary").collect()
    assert [sum(c.sizes) for c in chunks] == [1400] * 20
    assert sorted(i for c in chunks for i in c.ids) == list(range(40))


def test_memory_for_a_bucket_of_repeats_stays_small():
    rng = np.random.default_rng(5)
    runs, size = 120_000, 14 + 49
    text = rng.integers(97, 99, (runs, size)).astype("u1")
    text[1::2] = text[::2]                      # every second run is a copy of the one before
    text[1::4, :3] = 120                        # some differ in their first windows
    keys = np.diff(np.arange(runs) // 4, prepend=0).astype("u8")
    shapes = np.full(runs, 13 * 64 + 14, "u8")
    bucket = [keys], [shapes], [np.arange(runs).astype("u8")], [text.ravel()]
    tracemalloc.start()
    bits, = rt._answer_windows(50)(*bucket)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * text.size
    assert set(bits[::2].tolist()) == {0}
    assert set(bits[3::4].tolist()) == {2**14 - 1}
    assert set(bits[1::4].tolist()) == {2**14 - 2**3}


def test_suffixes_sort_like_bytes():
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.integers(97, 99, 3000), np.full(300, 97), rng.integers(97, 99, 900)]).astype("u1")
    starts, group = rng.permutation(4000), np.sort(rng.integers(0, 40, 4000))
    lengths = rng.integers(0, 60, 4000)
    order = sort_suffixes(PrefixHashes(data), starts, lengths, group)
    texts = [data[s:s + n].tobytes() for s, n in zip(starts, lengths)]
    assert order.tolist() == sorted(range(4000), key=lambda k: (group[k], texts[k], k))
    shared = shared_starts(data, starts[order], lengths[order])
    assert shared.tolist() == [k and len(os.path.commonprefix([texts[order[k - 1]], texts[order[k]]]))
                               for k in range(4000)]
