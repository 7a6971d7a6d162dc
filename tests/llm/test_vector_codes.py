"""Vector codes against a full search in every round, on vectors made up here."""

import numpy as np

from quarry.llm import vector_codes as vc

SCHEMA = "vec_id long, label int, embedding array<float>, codes string"


def full_search(x, parts, entries, rounds):
    width, codes, books = x.shape[1] // parts, [], []
    error = np.zeros(len(x), "i8")
    for p in range(parts):
        part = x[:, p * width:(p + 1) * width]
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = np.stack([((part - c) ** 2).sum(axis=1) for c in book], axis=1)
            near = far.argmin(axis=1)
            for k in np.unique(near) if turn < rounds else []:
                book[k] = part[near == k].sum(axis=0) // (near == k).sum()
        error += far.min(axis=1)
        codes.append(near)
        books.append(book)
    return np.stack(codes, axis=1), error, np.stack(books)


def test_codes_match_full_search(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(600, 12)) + rng.integers(0, 4, (600, 1))).astype("f4").round(1)
    x[50:80] = x[20]                    # repeated vectors, so entries tie
    rows = [(i, i % 3 or None, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(1000, 1, None, "x"), (1001, 1, [None] * 12, "x"), (1002, 1, [float("nan")] * 12, "x"),
           (1003, 1, [float("-inf")] * 12, "x")]
    table = spark.createDataFrame(odd + rows[::-1], SCHEMA).repartition(5)
    found, books = vc.compress(table, entries=32)
    codes, error, want = full_search(np.floor(x.astype("f8") * 1024).astype("i8"), 4, 32, 4)
    assert (books == want).all()
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == {
        i: (codes[i].tolist(), error[i]) for i in range(len(x))}


def test_bounds_save_searches(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-9000, 9000, (8, 4))
    x = centres[rng.integers(0, 8, 2000)] + rng.integers(-50, 50, (2000, 4))
    seen, search = [], vc.search
    monkeypatch.setattr(vc, "search", lambda some, book: seen.append(len(some)) or search(some, book))
    codes, bounds, searched = np.zeros(2000, "i4"), np.zeros(2000), np.full(2000, -1, "i4")
    history = [centres + 20]
    for _ in range(4):
        vc.refresh(x, codes, bounds, searched, history)
        history.append(np.stack([x[codes == k].sum(axis=0) // (codes == k).sum() for k in range(8)]))
    assert sum(seen) == 2000


def test_few_and_odd_vectors(spark):
    few = spark.createDataFrame([(2, None, [1.0, 2.0, 3.0], "x"), (None, 1, [], "x"), (1, 1, [5e9] * 5, "x")], SCHEMA)
    codes, books = vc.compress(few)
    assert books.shape == (4, 3, 2) and {r.error for r in codes.collect()} == {0}
    codes, books = vc.compress(few.limit(0))
    assert codes.count() == 0 and books.size == 0
    codes, _ = vc.compress(few.where("vec_id is null"))
    assert [(r.codes, r.error) for r in codes.collect()] == [([0] * 4, 0)]
