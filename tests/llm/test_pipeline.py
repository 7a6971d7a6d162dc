"""Documents through all stages, on small tables made up here."""

import random

import corpus_pipeline


def test_rows_without_an_id_pass_every_stage(spark, tmp_path):
    rng = random.Random(11)
    good, other, leaked, named = (
        " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(None, good, None, None), (None, good, None, None), (None, "too short", None, None),
            (None, other, None, "s"), (None, leaked, None, "s"), (2**60 + 1, named, None, "s"),
            (None, named, None, "s")]
    spark.createDataFrame([(i, t, lang, s, len(t)) for i, t, lang, s in rows],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(leaked.split()[10:40]))], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).localCheckpoint()
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(0, good), (0, other), (2**60 + 1, named)])
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 2**60 + 1]
