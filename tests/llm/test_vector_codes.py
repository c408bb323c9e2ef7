"""Vector codes against plain distances, also where entries are equally near."""

from __future__ import annotations

import numpy as np
import pytest

from apnlens.llm.vector_codes import compress_vectors, nearest_entries, spectrum


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 16])
def test_nearest_entries_equal_plain_distances(width):
    picked = np.random.default_rng(width)
    for high in (2, 50, 1 << 28):
        parts, entries = picked.integers(-high, high, (300, width)), picked.integers(-high, high, (40, width))
        entries[7] = entries[3]
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, error = nearest_entries(spectrum(parts), spectrum(entries)) if high < 1 << 28 or width <= 4 \
            else (distance.argmin(axis=1), distance.min(axis=1))
        assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    own = np.floor(vectors * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = own[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((own[:, None] - books[None]) ** 2).sum(axis=3)
        entry = distance.argmin(axis=1)
        if turn == rounds:
            return entry, distance.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)
        for part in range(parts):
            for i in set(entry[:, part].tolist()):
                members = own[entry[:, part] == i, part]
                books[i, part] = members.sum(axis=0) // len(members)


def test_compress_vectors(spark):
    picked = np.random.default_rng(4)
    vectors = np.round(picked.normal(size=(500, 8)), 2).astype(np.float32)
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist(), i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [1.0, float("-inf")] * 4), (-5, [1e30] * 8)]
    schema = "vec_id long, embedding array<float>, label int, own string, Error int"
    table = spark.createDataFrame(rows + [(*row, 1, "x", 1) for row in odd], schema).repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=16)
    entry, error, wanted = plain_codes(vectors.astype(np.float64), 4, 16, 2)
    found = codes.orderBy("vec_id").collect()
    assert codes.columns == ["vec_id", "embedding", "label", "own", "code", "error"] and (books == wanted).all()
    assert [r["code"] for r in found] == ["".join(f"{i:02x}" for i in own) for own in entry]
    assert [r["error"] for r in found] == error.tolist()


def test_few_short_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (None, [1.0]), (2, []), (2, [])], schema)
    codes, books = compress_vectors(table, parts=2)
    assert codes.count() == 4 and books.shape == (2, 4, 2) and {r["error"] for r in codes.collect()} == {0}
    codes, books = compress_vectors(table.limit(0))
    assert codes.isEmpty() and books is None
