"""Whitening against exact arithmetic and a dense eigensolver. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tipoff.llm import whitening


def test_counts_and_pairs_match_a_dense_solver():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 30):
        a = rng.standard_normal((size, size))
        v = a @ a.T if size != 5 else np.diag([3.0, 3.0, 3.0, 1.0, 0.0])  # with equal eigenvalues and a zero
        truth = np.linalg.eigvalsh(v)[::-1]
        indefinite = a + a.T
        for shift in (-1.0, 0.0, 0.7, 2.5):
            assert whitening.eigenvalues_above(indefinite, shift) == (np.linalg.eigvalsh(indefinite) > shift).sum()
        values, vectors = whitening.leading_eigenpairs(v, 4)
        assert len(values) == min(4, (truth > 1e-9).sum())
        assert values == pytest.approx(truth[: len(values)], rel=1e-12)
        assert np.abs(v @ vectors - vectors * values).max() < 1e-11 * truth[0]
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [3, 1, 0.5, 0.5, 0.2, 90]).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [math.inf] + [0.0] * 5, [], [0.25, -0.001]]
    data = [(i, v, "x", 1.5) for i, v in enumerate([*vectors, *vectors[:150], *odd])] + [(None, vectors[0], None, None)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label string, whitened double")


def test_whitened_vectors(rows):
    model, error = whitening.fit(rows)
    exact = {}
    for r in rows.collect():
        v = r["embedding"]
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            exact[r["vec_id"]] = [math.floor(256 * x) for x in v] + [0] * (6 - len(v))
    fit = {tuple(x) for x in exact.values()}
    sums = [sum(c) for c in zip(*fit)]
    found = whitening.whiten(rows, model).collect()
    assert model.n == len(fit) and error < 1e-9 and {r["vec_id"] for r in found} == set(exact)
    for r in found:
        assert r["deviation"] == sum((len(fit) * x - s) ** 2 for x, s in zip(exact[r["vec_id"]], sums))
        assert len(r["whitened"]) == 4 and r["label"] in ("x", None)
    x = np.array(sorted(fit), float)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    best = np.abs((x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    by_row = {tuple(exact[r["vec_id"]]): np.abs(r["whitened"]) for r in found}
    assert np.allclose([by_row[tuple(int(c) for c in row)] for row in x], best, atol=1e-9)


def test_no_or_equal_vectors(spark, rows):
    for part in (rows.limit(0), rows.where("vec_id is null"), rows.where("embedding is null")):
        model, error = whitening.fit(part)
        assert error == 0 and all(r["whitened"] == [] for r in whitening.whiten(part, model).collect())


def test_huge_entries(spark):
    rows = spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e300, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    model, _ = whitening.fit(rows)
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(rows, model).collect()}
    assert found == {1: None, 2: None, 3: (512 + 256) ** 2}
