"""The operators on vectors against plain loops, on small tables built here, odd rows included."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import contour_eigen, pivot_search, vector_codes, whitening

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, id STRING, vector INT, row INT, cell INT"


def _vectors(n: int, width: int = 8) -> list[list[float]]:
    """Clustered vectors, some repeated."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, width))
    rows = centres[draw.integers(6, size=n)] + draw.normal(scale=0.1, size=(n, width))
    rows[n // 2 : n // 2 + n // 5] = rows[3]
    return rows.astype(np.float32).tolist()


@pytest.fixture(scope="module")
def table(spark):
    """Vectors with ties, a repeated row and id, unusable ones, and columns whose names the operators use themselves."""
    rows = [(i, v, [None, 1, 2][i % 3]) for i, v in enumerate(_vectors(400))]
    rows += [rows[50], (50, rows[7][1], 1), (None, rows[9][1], 2), (1000, [0.5, -0.25], 1)]
    bad = [None, [None] + [0.1] * 7, [math.nan] * 8, [math.inf] * 8]
    rows += [(2000 + 50 * i, v, 1) for i, v in enumerate(bad)]
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA).repartition(5)


def _whole(table, scale):
    """(id, label, whole numbers) of the usable rows, in plain Python."""
    rows = []
    for r in table.collect():
        v = r["embedding"]
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            rows.append((r["vec_id"], r["label"], [math.floor(scale * x) for x in v + [0.0] * (8 - len(v))]))
    return rows


def _by_loops(rows, size):
    """Codes, errors and codebooks of product quantisation, one distance at a time."""

    def cut(v):
        return [v[i : i + 2] for i in range(0, 8, 2)]

    first = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:size]
    books = [[cut(r[2])[p] for r in first] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            taken = [[] for _ in book]
            for r in rows:
                taken[nearest(cut(r[2])[p], book)[1]].append(cut(r[2])[p])
            books[p] = [[sum(c) // len(t) for c in zip(*t, strict=True)] if t else e for t, e in zip(taken, book, strict=True)]
    found = [[nearest(part, book) for part, book in zip(cut(r[2]), books, strict=True)] for r in rows]
    coded = [(r[0], r[1], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)]
    return coded, ",".join(str(x) for b in books for e in b for x in e)


def test_codes_equal_those_of_plain_loops(table):
    coded, entries = _by_loops(_whole(table, 1024), 256)
    digest = hashlib.sha256(entries.encode()).hexdigest()
    errors = {}
    for _, label, _, error in coded:
        errors[label] = errors.get(label, 0) + error
    expected = sorted((str(i), code, error, errors[label], digest) for i, label, code, error in coded)
    got = vector_codes.compress(table)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == expected
    assert vector_codes.compress(table.limit(0)).count() == 0


def test_nearest_entries_share_prefixes_without_changing_distances():
    draw = np.random.default_rng(1)
    for high, kind in ((3, int), (40, int), (1 << 24, int)):
        parts, entries = draw.integers(-high, high, size=(3000, 5)).astype(kind), draw.integers(-high, high, size=(20, 5))
        rows, shared, which = vector_codes.distinct_parts(parts)
        assert (rows[which] == parts).all() and len(np.unique(parts, axis=0)) == len(rows)
        best, least = vector_codes.nearest_entries(rows, shared, entries)
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (best[which] == distances.argmin(axis=1)).all() and (least[which] == distances.min(axis=1)).all()


def test_a_code_restores_a_vector_near_the_original(table):
    books = vector_codes.train(table)
    for r in vector_codes.encode(table, books, {"embedding": "embedding"}).limit(20).collect():
        away = books.restored(r["code"])[: len(r["embedding"])] - r["embedding"]
        assert abs(away).max() <= math.sqrt(r["error"]) / 1024 + 0.001


@pytest.mark.parametrize("cell", [pivot_search.CELL, 3])
def test_matches_equal_those_of_all_comparisons(table, cell, monkeypatch):
    if cell == 3:  # Many small cells, slices and annuli.
        monkeypatch.setattr(pivot_search, "SMALL_SLICE", 40)
    rows = _whole(table, 256)
    expected = []
    for at, (i, _, v) in enumerate(rows):
        if i is not None and i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w, strict=True)), j is None, j or 0) for o, (j, _, w) in enumerate(rows) if o != at]
            expected += [(i, rank + 1, None if none else j, -s) for rank, (s, none, j) in enumerate(sorted(scores)[:5])]
    got = pivot_search.top_matches(table, F.col("vec_id") % 10 == 0, cell=cell)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_few_or_no_rows_give_few_or_no_matches(table):
    assert pivot_search.top_matches(table.limit(0), F.lit(True)).count() == 0
    three = table.where("vec_id in (1, 2, 3)")
    assert pivot_search.top_matches(three, F.lit(True)).count() == 6
    assert pivot_search.top_matches(three, F.lit(None).cast("boolean")).count() == 0


def test_contour_integration_finds_the_largest_eigenpairs():
    draw = np.random.default_rng(2)
    turn, _ = np.linalg.qr(draw.normal(size=(40, 40)))
    for values in (np.arange(40.0), np.r_[np.zeros(38), 1e6, 1e6], np.r_[np.ones(20), np.full(20, 1 + 1e-6)], np.ones(40), np.zeros(40)):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = contour_eigen.largest_eigenpairs(matrix, 5)
        expected = np.sort(values[values > 0])[::-1][:5]
        assert found.shape == expected.shape and np.allclose(found, expected, rtol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * values.max()
        reduced = contour_eigen.tridiagonal(matrix)
        assert [contour_eigen.count_above(reduced, s) for s in (-1.0, 16.5, values.max() + 1)] == [40, (values > 16.5).sum(), 0]


def test_whitened_vectors_equal_a_direct_decomposition(table):
    rows = [(i, np.array(v) + 1000000) for i, _, v in _whole(table, 64)]
    distinct = np.array(sorted({tuple(v) for _, v in rows}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = whitening.whiten(table, 16).collect()
    assert len(got) == 8 * len(rows)
    expected = {}
    for i, v in rows:
        white = (v - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
        for c in range(8):
            expected.setdefault((i, c + 1), []).append((int(((n * v - sums) ** 2).sum()), abs(white[c])))
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-10
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / values.sum(), rel_tol=1e-9)
        assert any(r["deviation"] == d and math.isclose(abs(r["whitened"]), w, abs_tol=1e-8) for d, w in expected[r["vec_id"], r["component"]])


def test_nothing_to_whiten(table):
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 3")).count() == 0
