"""Vector codes against a direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def direct(vectors: np.ndarray, entries: int, rounds: int):
    found, errors, books = [], 0, []
    for part in np.split(vectors, 4, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            for k in range(len(book)) if turn < rounds else ():
                if (near == k).any():
                    book[k] = part[near == k].sum(axis=0) // (near == k).sum()
        found.append(near)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return np.column_stack(found), errors, books


@pytest.mark.parametrize("rows, entries", [(700, 16), (5, 256)])
def test_codes_equal_a_direct_computation(spark, rows, entries):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(size=(rows, 8)).astype(np.float32)
    vectors[rows // 2:] = vectors[:rows - rows // 2]
    vectors[: rows // 3] = np.round(vectors[: rows // 3])
    good = [(3 * i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    bad = [(1, None, 1, "x"), (2, [float("nan")] * 8, 1, "x"), (4, [0.5] * 7 + [float("inf")], 1, "x"), (5, [None] + [0.5] * 7, 1, "x"), (6000, [0.5], 1, "x")]
    out, books = codes.compressed(spark.createDataFrame(good + bad, SCHEMA).repartition(5), entries=entries, rounds=3)
    got = {r.vec_id: r for r in out.collect()}
    whole = np.array([[math.floor(1024 * x) for x in v.tolist()] for v in vectors])
    want, errors, want_books = direct(whole, entries, 3)
    assert all((a == b).all() for a, b in zip(books, want_books))
    assert {i: (r.codes, r.error) for i, r in got.items()} == {3 * i: (want[i].tolist(), errors[i]) for i in range(rows)}


def test_many_parts_with_common_beginnings():
    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(0, 5, size=(6000, 6)), axis=0)
    book = rng.integers(0, 5, size=(30, 6))
    distance = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    entry, error = codes.nearest(parts, book)
    assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_huge_components_and_no_rows(spark):
    out, books = codes.compressed(spark.createDataFrame([(1, [1e30, -1e30, 0.0, 0.0], 1, "x")], SCHEMA))
    assert [r.error for r in out.collect()] == [0] and books[0].tolist() == [[codes.LARGEST]]
    out, books = codes.compressed(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert out.collect() == [] and books == []
