"""Vector codes against a plain version with whole-number arithmetic. Vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.llm import vector_codes


def plain_codes(vectors: dict[int, list[float]], parts=8, entries=16, rounds=6):
    cut = {i: [[math.floor(4096 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)]
           for i, v in sorted(vectors.items())}

    def near(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(book))

    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for v in cut.values():
                groups.setdefault(near(book, v[p])[1], []).append(v[p])
            for k, members in groups.items():
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [near(books[p], v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [3, 16, 90])
def test_equals_a_plain_version(spark, n):
    rng = np.random.default_rng(n)
    # Coarse values make many ties and equal parts.
    vectors = {int(i): (rng.integers(-3, 4, 16) / 4).tolist() for i in rng.permutation(200)[:n]}
    table = spark.createDataFrame([(i, v, 1.5) for i, v in vectors.items()], "vec_id long, embedding array<float>, error double")
    codes, books = vector_codes.compress(table.repartition(3))
    want, want_books = plain_codes(vectors)
    assert {r.vec_id: (r.entries, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_search_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for n, spread in ((1, 5), (5, 1), (300, 3), (300, 10_000)):
        entries, points = rng.integers(-spread, spread, (n, 4)), rng.integers(-spread, spread, (500, 4))
        found, error = vector_codes.nearest(entries, points)
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (found == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [float("nan")]), (4, [None, 1.0]), (5, [float("inf")]), (6, []), (6, [1e38]), (None, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes, books = vector_codes.compress(table, parts=2)
    assert sorted((r.vec_id or 0, len(r.entries), r.error) for r in codes.collect()) == [(0, 2, 0), (1, 2, 0), (6, 2, 0), (6, 2, 0)]
    codes, books = vector_codes.compress(table.limit(0))
    assert codes.collect() == [] and books.size == 0


def test_result_columns(spark, tmp_path):
    vectors = {i: [((i * k) % 7 - 3) / 5 for k in range(16)] for i in range(40)}
    labels = {i: None if i % 3 == 0 else i % 3 for i in vectors}
    table = spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    floats = {i: np.array(v, np.float32).tolist() for i, v in vectors.items()}
    want, books = plain_codes(floats)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    of_label = {label: sum(want[i][1] for i in want if labels[i] == label) for label in set(labels.values())}
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    assert found == {i: ("".join(f"{k:02x}" for k in code), error, of_label[labels[i]], digest) for i, (code, error) in want.items()}
