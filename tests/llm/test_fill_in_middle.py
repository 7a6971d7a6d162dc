"""Rearranged texts against plain regular expressions, on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import fill_in_middle as fim

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def expected(doc_id, text, seed=42):
    text = text or ""
    tokens = re.findall(TOKEN, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_match_brute_force_and_restore(spark):
    rng = random.Random(4)
    made = ["".join(rng.choices("ab é\n\t<PS>M𝄞\x0b\xa0", k=rng.randrange(60))) for _ in range(400)]
    texts = [None, "", " ", "\n \t", "x", "marked <P> text", "word" * 50_000, " ".join("abc" * 9 for _ in range(9)),
             " ".join("y" * rng.randrange(1, 30) for _ in range(100_000)), *made, made[5]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id here at all", "x"), (7, texts[7], "x")]
    got = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    got = got.withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
    by_id = {(i, t or "") for i, t, _ in rows}
    assert len(got) == len(rows) and {(r.doc_id, r.again) for r in got} == by_id
    for r in got:
        assert tuple(r)[1:-1] == expected(r.doc_id, r.again)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("steps", [[1] * 5000, [3, 1, 900_000, 2, 2, 7], [0], list(range(3000)), []])
def test_rank_index_is_exact(steps):
    offsets = np.concatenate([[0], np.cumsum(np.array(steps, "i8"))])
    index = fim.RankIndex(offsets)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(index.starts) <= max(1, len(offsets) // 2)
