"""Whitening and exact search against dense algebra on small tables, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import inner_products, whitening
from tillroll.llm.vectors import on_grid

SCHEMA = "vec_id long, embedding array<double>, label int, x string, query int, squares string"


def rows_of(vectors):
    return [(k, None if v is None else [None if c is None else float(c) for c in v], k % 3, "x", 1, "s") for k, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors: stretched along some axes, many copies, and rows that can take no part."""
    rng = np.random.default_rng(3)
    dense = rng.standard_normal((900, 40)) * np.linspace(3, 0.5, 40) + 1
    copies = [dense[5]] * 300
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0], [0.0] * 40]
    rows = rows_of([*dense, *copies, *odd])
    rows += [(None, rows[0][1], 0, "", 1, ""), rows[100], rows[100]]
    return spark.createDataFrame(rows, SCHEMA).cache()


def usable(df):
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    return [(i, v) for i, v in rows if v is not None and len(v) == 40 and None not in v and np.isfinite(v).all()]


def test_whitening_equals_dense_eigenvectors(odd_vectors):
    held = usable(odd_vectors)
    x = np.floor(64 * np.array([v for _, v in held])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = (x * n - total) / n
    spread = (distinct * n - total) / n
    values, vectors = np.linalg.eigh(spread.T @ spread / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    grid = on_grid(odd_vectors, "embedding", 64, 1_000_000)
    got = whitening.whiten(grid, whitening.fit(grid)).collect()
    assert len(got) == 16 * len(held)
    expected = centred @ vectors[:, :16] / np.sqrt(values[:16])
    rows = {i: e for (i, _), e in zip(held, expected)}  # rows of one id are copies here
    made = np.array([r["whitened"] for r in got]).reshape(-1, 16)
    expected = np.array([rows[r["vec_id"]] for r in got[::16]])
    signs = np.sign((made * expected).sum(axis=0))
    assert np.abs(made * signs - expected).max() < 1e-8
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9
    far = {i: int(((n * v - total) ** 2).sum()) for (i, _), v in zip(held, x)}
    assert all(r["deviation"] == far[r["vec_id"]] for r in got)
    assert np.allclose([r["explained"] for r in got[:16]], values[:16] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1, 2]], 0), ([[1, 2]] * 3, 0), ([[1, 2], [3, 2], [5, 2]], 1), ([[1, 0], [0, 1], [3, 3]], 2)])
def test_directions_without_variance_are_no_components(spark, vectors, components):
    grid = on_grid(spark.createDataFrame(rows_of(vectors), SCHEMA), "embedding", 64)
    assert whitening.whiten(grid, whitening.fit(grid)).count() == components * len(vectors)


def test_filter_finds_close_eigenvalues():
    rng = np.random.default_rng(9)
    turn, _ = np.linalg.qr(rng.standard_normal((120, 120)))
    values = np.r_[[9.0, 9.0], np.linspace(2.0, 1.0, 118)]  # a double one, then an even crowd
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 120, 16)
    assert np.allclose(found, values[:16], atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def plain_search(held, asked, k):
    found = {}
    for q, a in asked:
        scored = sorted((-int(np.dot(a, b)), i is None, i or 0) for i, b in held if i != q)
        found[q] = [(None if missing else i, -s) for s, missing, i in scored[:k]]
    return found


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_search_equals_all_products(odd_vectors, k, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_ENTRIES", 40 * 64)  # many blocks and waves
    monkeypatch.setattr(inner_products, "WAVE_ENTRIES", 40 * 10)
    held = [(i, np.floor(1024 * np.array(v)).astype(np.int64)) for i, v in usable(odd_vectors)]
    grid = on_grid(odd_vectors, "embedding", 1024)
    asked = {i: v for i, v in held if i is not None and i % 50 == 0}
    got = {}
    for r in inner_products.top_inner_products(grid.where(F.col("vec_id") % 50 == 0), grid, k).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == plain_search(held, asked.items(), k)


def test_search_without_candidates_or_queries(spark, odd_vectors):
    grid = on_grid(odd_vectors, "embedding", 1024)
    assert inner_products.top_inner_products(grid, grid.limit(0)).count() == 0
    assert inner_products.top_inner_products(grid.limit(0), grid).count() == 0
    alone = on_grid(spark.createDataFrame(rows_of([[1, 2]]), SCHEMA), "embedding", 1)
    assert inner_products.top_inner_products(alone, alone).count() == 0


def test_large_products_stay_exact(spark):
    grid = on_grid(spark.createDataFrame(rows_of([[2**30, 1], [2**30, 3], [2**30 - 1, 5], [2**30, 2]]), SCHEMA), "embedding", 1)
    got = inner_products.top_inner_products(grid.where("vec_id = 0"), grid).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 2**60 + 3), (3, 2**60 + 2), (2, 2**60 - 2**30 + 5)]
