import hashlib
import math
import os

import numpy as np
import pytest

from pulseroll.llm.reports import embedding_codes
from pulseroll.llm.vector_codes import _search, compress_vectors, reassign


def plain_codes(rows, parts=4, size=256, rounds=4, scale=1024):
    """The same codes by comparing every part with every entry in each round."""
    whole = sorted((key, [math.floor(scale * float(x)) for x in vector]) for key, vector in rows
                   if vector is not None and all(x is not None and math.isfinite(x) for x in vector))
    x = np.array([v for _, v in whole], np.int64).reshape(len(whole), parts, -1)
    books = x[:size].copy()
    for step in range(rounds + 1):
        squares = ((x[:, None] - books[None]) ** 2).sum(-1)
        own = squares.argmin(1)
        if step < rounds:
            for p in range(parts):
                for entry in np.unique(own[:, p]):
                    mine = x[own[:, p] == entry, p]
                    books[entry, p] = mine.sum(0) // len(mine)
    return {key: (own[i].tolist(), int(squares[i].min(0).sum())) for i, (key, _) in enumerate(whole)}, books.swapaxes(0, 1)


def coded(table, **settings):
    frame, books = compress_vectors(table, **settings)
    return {row["vec_id"]: (row["codes"], row["error"]) for row in frame.collect()}, books


@pytest.mark.parametrize("close", [1, 8])
def test_equals_plain_rounds(spark, close):
    rng = np.random.default_rng(close)
    rows = [(i * 3, (rng.normal(0, 0.1, 8) + rng.integers(0, 3, 8)).astype(np.float32).tolist()) for i in range(900)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    got, books = coded(table, size=40, close=close)
    expected, plain_books = plain_codes(rows, size=40)
    assert got == expected and (books == plain_books).all()


def test_bounds_leave_out_nothing():
    rng = np.random.default_rng(4)
    x, entries = rng.integers(-50, 50, (3000, 3)), rng.integers(-50, 50, (30, 3))
    bounds, _ = _search(x, entries, 5)
    for spread in (0, 1, 3, 30):
        after = entries + rng.integers(-spread, spread + 1, entries.shape)
        bounds, error, needed = reassign(x, after, np.sqrt(((after - entries) ** 2).sum(1)), bounds, 5)
        squares = ((x[:, None] - after) ** 2).sum(-1)
        assert (bounds.own == squares.argmin(1)).all() and (error == squares.min(1)).all()
        assert spread > 1 or (needed < 6).any()
        entries = after


def test_rows_of_any_kind(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5] * 4, None, [1.0, None, 2.0, 3.0], [nan, 0.0, 0.0, 0.0], [0.0, inf, 0.0, 0.0], [0.5] * 4, [-1.0, 2.0, 0.0, 9.0], [0.1, 0.2, 0.3, 0.4]]
    rows = [(i, v, "x", i % 2) for i, v in enumerate(vectors)] + [(0, vectors[0], None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string, error int")
    got, _ = coded(table)
    assert got == plain_codes([(r[0], r[1]) for r in rows])[0]
    odd_lengths = spark.createDataFrame([(1, [0.0] * 4), (2, []), (3, [1.0] * 5), (4, [1.0] * 8), (5, [3e38] * 4)], "vec_id long, embedding array<float>")
    assert set(coded(odd_lengths)[0]) == {1, 5}
    assert coded(table.limit(0))[0] == coded(table.where("embedding IS NULL"))[0] == {}


def test_codes_of_sample(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected, books = plain_codes([row[:2] for row in rows])
    labels, errors = {row[0]: row[2] for row in rows}, {}
    for key, (_, error) in expected.items():
        errors[labels[key]] = errors.get(labels[key], 0) + error
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    got = {tuple(row) for row in embedding_codes(spark, folder).collect()}
    assert got == {(key, bytes(codes).hex(), error, errors[labels[key]], digest) for key, (codes, error) in expected.items()}
