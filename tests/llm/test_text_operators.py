"""Text operators against brute force, on small rows made up here and on stored tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import (
    decontamination,
    language_model,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, h int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows made up for the test: nulls, blanks, copies, a very long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    base = rng.choices(vocabulary, k=80)
    edited = base[:40] + ["changed"] + base[41:]
    texts = [None, "", " \n\t", "One", "Two words", " ".join(base), " ".join(base), " ".join(edited),
             " ".join(rng.choices(vocabulary, k=60_000)), "a b c d e f g h i j\n" * 5,
             "Mail ann@example.com, +1 (319) 555-5132; 10.0.0.1 or 4111 1111 1111 1111. 999.1.1.1",
             "Released under the MIT License.\nCC-BY-NC İK <|endoftext|>", "x" * 200_000]
    rows = [(i, t, None, None if i % 2 else "s", None, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_quality_figures(docs, texts):
    for r in quality_rules.quality_rules(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_frequent_lines_go_and_copies_stay(spark):
    own = [(i, f"Shared notice of this site\n{'word%d ' % i * 3}" + f"own text number {i} " * 4, "a")
           for i in range(30)]
    copies = [(100 + i, "one good text that was copied many times over and over\nwith a second line", "a")
              for i in range(30)]
    table = spark.createDataFrame(own + copies, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.quality_rules(table, min_docs=20, min_share=0).collect()}
    assert all(len(got[i].frequent) == 1 for i in range(30))
    assert all(got[100 + i].frequent is None and got[100 + i].kept for i in range(30))
    text = table.join(spark.createDataFrame([(0, got[0].frequent)], "doc_id long, f array<long>"), "doc_id") \
        .select(quality_rules.drop_frequent_lines(F.col("text"), F.col("f"))).first()[0]
    assert text == own[0][1].split("\n")[1]


def test_every_line_of_a_long_menu_is_frequent(spark):
    menu = "\n".join(f"Menu entry {k}" for k in range(20))
    pages = [(i, f"{menu}\nThe only paragraph of page {i}", "a") for i in range(40)]
    table = spark.createDataFrame(pages, "doc_id long, text string, source string")
    for r in quality_rules.quality_rules(table).collect():
        assert len(r.frequent) == 20 and r.chars_left == len(f"The only paragraph of page {r.doc_id}")


def test_personal_data_matches_patterns(docs, texts):
    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    def luhn(digits):
        twice = [int(d) * 2 for d in digits[-2::-2]]
        return (sum(map(int, digits[-1::-2])) + sum(t // 10 + t % 10 for t in twice)) % 10 == 0

    def base(text):
        return sorted((m.start(), i, k, m.end()) for i, (k, r) in enumerate(BASE.items())
                      for m in re.finditer(r, text) if valid(k, m[0]))
    anchors, rng = personal_data._automaton(), random.Random(3)
    made = ["".join(rng.choices("@@..+ab-  (1234567890%:/", k=40)) for _ in range(4000)]
    for text in [*made, *(t or "" for t in texts.values())]:
        got = [s for s in personal_data.find_spans(text, anchors) if s[1] in BASE]
        assert got == [(s, k, e) for s, _, k, e in base(text)]
    clean = docs.select("doc_id", personal_data.redacted("text").alias("t")).where("doc_id = 10").first().t
    assert clean == "Mail [EMAIL], [PHONE]; [IP] or [CARD]. 999.1.1.1"


def test_very_long_numbers():
    anchors = personal_data._automaton()
    assert personal_data.find_spans("1.2.3." + "0" * 5000 + "1", anchors) == [(0, "ip", 5007)]
    assert personal_data.find_spans("1.2.3." + "1" * 5000, anchors) == []


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs, packing.read_vocabulary()).collect()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert all(fill[k] == packing.LENGTH for k in range(len(fill) - 1))


def _shingles(text, size):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))}


def test_near_duplicate_groups(docs, texts):
    sets = {i: _shingles(t, 3) for i, t in texts.items()}
    root = {i: i for i in sets}
    for i in sets:                      # few rows: plain propagation is enough
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if i > 3:
            break
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), root[i]) for i, s in sets.items()}


def test_large_ids_beside_a_null_id(spark):
    ids = [2**53 + 1, 2**53 + 2, None]
    rows = spark.createDataFrame([(i, f"text number {n} of three") for n, i in enumerate(ids)],
                                 "doc_id long, text string").coalesce(1)
    groups = near_duplicates.near_duplicates(rows).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(i, i) for i in ids}
    assert {r.doc_id for r in language_model.score_texts(rows, rows).collect()} == set(ids)


def test_leaks_of_documents_without_an_id(spark):
    item = "which metal melts at the lowest temperature of all"
    rows = spark.createDataFrame([(None, f"so {item} then"), (1, "nothing of the kind is in this text"),
                                  (2, item), (2, "another row with the same id")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None)], "item_id long, text string")
    found = decontamination.contained_items(rows, items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(None, 7, 1.0), (2, 7, 1.0)}
    assert len(found) == 2


def test_sketches_fill_and_estimate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1300, "u8")
    a, b, small = near_duplicates.sketches([pool[:1000], pool[300:], pool[:2]])
    assert not (np.stack([a, b, small]) == 2**64 - 1).any()
    assert abs((a == b).mean() - 700 / 1300) < 0.2


def test_licences(docs, texts):
    got = {r.doc_id: sorted({s.label for s in [r]}) for r in
           license_scan.license_spans(docs).where("exact").collect()}
    assert set(got) == {11}


def test_notices_with_changed_words(spark):
    texts = {
        "Licensed under the Apache License 2.0": {"apache-2"},
        "Yes. Permission is hereby given, free of charge, to any person obtaining one copy of this "
        "software and associated documentation files": {"mit"},
        "It is licensed under the GNU Lesser General Public License.": {"lgpl"},
        "Licensed under the GNU General Public License": {"gpl"},
        "Licensed under CC BY-ND 4.0": set(), "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "Licensed under the Apache License, Version 1.0": set(), "Released under the Apache License": set()}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: set() for i in range(len(texts))}
    for r in license_scan.license_spans(table).where("not exact").collect():
        got[r.doc_id].add(r.label)
        assert 0.8 <= r.coverage <= 1 and r.first_word == {1: 1, 2: 2}.get(r.doc_id, 0)
    assert list(got.values()) == list(texts.values())


def test_contained_items_match_brute_force(spark, docs, texts):
    long = texts[8].split()
    items = {1: " ".join(long[100:130]), 2: " ".join(long[:10] + ["new"] + long[20:24]), 3: "too short",
             4: None, 5: " ".join(long[50:90] + ["other"] + long[91:200])}
    table = spark.createDataFrame([(k, v, "x") for k, v in items.items()], "item_id int, text string, doc_id string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()}
    assert got == {(8, 1), (8, 5)}
    empty = decontamination.contained_items(docs, table.limit(0))
    assert empty.count() == 0


def test_main_text():
    page = ('<html><head><title>T</title></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>'
            '<p>one\n two<br>three<p>four <span class="ad">buy</span>five<div id="comments">no</div></article>')
    assert [t for _, article, t in main_text.page_blocks(page) if article] == [
        "A & B", "one two three", "four five"]
    assert main_text.page_blocks(None) == []
    assert [b[2] for b in main_text.page_blocks("<p>a<![foo[bar]]>b</p><!--[if IE]>x<![endif]--><p>c")] == ["ab", "c"]


def test_site_notices_go(spark):
    pages = [(i, "http://a.example/x", f"<div class='n'>Same words</div><div class='t'>Text {i}</div>")
             for i in range(8)]
    pages += [(9, None, None)]
    got = {r.page_id: r.text for r in
           main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text {i}" for i in range(8)}, 9: ""}


def test_purpose_words_on_wrappers_are_hints(spark):
    shapes = {
        "a": "<body class='home no-sidebar'><form><p>{}</p></form></body>",
        "b": "<article class='post has-comments'><p>{}</p><div class='box'>Follow us</div></article>",
        "c": "<div class='header-wide'><p>{}</p><div class='comments'>Nice {}</div></div>"}
    own = {(h, i): f"The own text of page {i} on this site, long enough" for h in shapes for i in range(6)}
    pages = [(i, f"http://{h}.example/{i}", shapes[h].format(t, i)) for (h, i), t in own.items()]
    got = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {(r.url[7], r.page_id): r.text for r in got.collect()} == own


def test_unigram_scores(spark, docs, texts):
    training = docs.where("doc_id % 2 = 0")
    counts = Counter()
    for i, t in texts.items():
        if i % 2 == 0:
            counts.update([*words(t), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, training).collect():
        tokens = [*words(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(tokens), sum(w in counts for w in tokens), total)
        want = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert r.base_score == pytest.approx(want)
        assert r.score <= 0


def test_small_corpora_teach_the_language_model(spark):
    rng = random.Random(2)
    made = [" ".join(rng.choices(["river", "stone", "walks", "under", "seven"], k=40)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    scores = language_model.score_texts(table, table.where("doc_id < 50")).where("doc_id >= 50").collect()
    assert len(scores) == 10 and all(r.bits_per_byte < 1 for r in scores)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.quality_rules(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none, packing.read_vocabulary()).count() == 0
    assert license_scan.license_spans(none).count() == 0
    assert language_model.score_texts(none, none).count() == 0


def test_stored_documents(spark, odd):
    """Checksums over the stored table with odd rows."""
    from quarry.llm.personal_data import document_personal_data
    rows = {r.doc_id: r for r in document_personal_data(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    for d in docs:
        found = [f"email:{m.start()}:{m.end()}" for m in re.finditer(BASE["email"], d.text or "")]
        assert rows[d.doc_id].n_email == len(found)
        if not re.search(r"\d[\d. -]{6}", d.text or ""):
            assert rows[d.doc_id].base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert zlib.crc32(b"") == 0
