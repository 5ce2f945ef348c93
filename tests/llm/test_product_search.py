"""The exact search against all products."""

import numpy as np
import pytest

from formtable.llm import product_search
from formtable.llm.product_search import greatest_products

SCHEMA = "vec_id long, embedding array<float>, rank int, label string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, -1, "own") for i, v in rows], SCHEMA)


def all_products(queries, vectors, k):
    def steps(v):
        return None if v is None or any(x is None or not np.isfinite(x) for x in v) else [
            int(np.floor(256 * np.float64(np.float32(x)))) for x in v]

    held = [(i, s) for i, v in vectors if i is not None and (s := steps(v)) is not None]
    out = []
    for i, v in sorted({i: (i, v) for i, v in queries if i is not None and steps(v) is not None}.values()):
        q = steps(v)
        best = sorted((-sum(a * b for a, b in zip(q, s)), j) for j, s in held if j != i)[:k]
        out += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return out


def found(df):
    return sorted(tuple(r) for r in df.collect())


def made_up(seed, n):
    """Vectors of very different lengths, a third of them equal, near copies, and odd ones."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        v = draw.normal(size=12) * draw.choice([0.05, 0.3, 1, 4])
        if i % 3 == 0:
            v = np.linspace(-1, 1, 12)
        elif i % 7 == 0:
            v = np.array(rows[-2][1] or [0.0]) * 1.01
        rows.append((i, [float(x) for x in v]))
    return rows + [(n, None), (n + 1, []), (n + 2, [None, 1.0]), (n + 3, [float("nan")] * 12), (n + 4, [float("inf"), 0.0]),
                   (None, [1.0] * 12), (n + 5, [0.0] * 12), (n + 6, [2.0, -1.0])]


@pytest.mark.parametrize("small", [False, True])
def test_same_as_all_products(spark, monkeypatch, small):
    if small:  # several blocks of queries and shares of vectors, and more buckets
        for name, value in {"LONGEST": 8, "CELL_BYTES": 6_000, "LEAST_IN_CELL": 64, "BUCKET": 16}.items():
            monkeypatch.setattr(product_search, name, value)
    rows = made_up(1, 700)
    queries = [r for r in rows if r[0] is None or r[0] % 5 == 0]
    assert found(greatest_products(table(spark, queries), table(spark, rows), 4)) == all_products(queries, rows, 4)


def test_few_rows_and_none(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])]
    got = found(greatest_products(table(spark, rows[:1]), table(spark, rows)))
    assert got == [(1, 1, 2, 32768), (1, 2, 2, 32768), (1, 3, 3, -65536)]
    assert found(greatest_products(table(spark, rows), table(spark, []))) == []
    assert found(greatest_products(table(spark, []), table(spark, rows))) == []


def test_sharp_bounds_use_coordinates():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(500, 16))
    index = product_search.Coordinates(vectors, np.linalg.norm(vectors, axis=1))
    for q in vectors[:20] + 0.02:
        direction = q / np.linalg.norm(q)
        near = index.near(direction, 0.95)
        assert set(np.flatnonzero(index.directions @ direction >= 0.95)) <= set(near)
        assert len(near) < 250
