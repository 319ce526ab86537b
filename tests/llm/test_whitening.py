"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from cartwheel.llm import whitening
from cartwheel.llm.spectra import Spectrum
from cartwheel.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>"


def check(x, spectrum):
    away = x - x.mean(axis=0)
    assert spectrum.n == len(x)
    assert np.allclose(spectrum.mean, x.mean(axis=0))
    v = spectrum.vectors
    assert np.allclose(v.T @ v, np.eye(x.shape[1]), atol=1e-9)
    assert np.allclose((v * spectrum.values) @ v.T, away.T @ away, atol=1e-9 * (1 + np.square(away).sum()))


@pytest.mark.parametrize("kind", ["full", "flat", "copies", "whole", "far"])
def test_rank_one_updates(kind):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 9)) * 100
    if kind == "flat":
        x[:, 4:] = x[:, :5]  # fewer directions than dimensions
    if kind == "copies":
        x[:] = x[0]
    if kind == "whole":
        x = np.sign(x)  # many equal eigenvalues on the way
    if kind == "far":
        x += 1e5
    parts = [Spectrum.empty(9) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 2].add(row)
    parts[2].merge(parts[0])
    parts[2].merge(parts[1])
    check(x, parts[2])


def test_whitened_columns(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_PER_TASK", 40)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(500, 8)) @ random.normal(size=(8, 8))
    vectors[50:200] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [float("inf")]), (3, vectors[3].tolist())]
    found = whitening.whiten(whole_vectors(spark.createDataFrame(rows, SCHEMA))).collect()
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 501
    assert {r.n for r in found} == {n} and len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    sign = {}
    for r in found:
        e, v = values[-r.component], basis[:, -r.component]
        expected = (x[r.vec_id] - sums / n) @ v / np.sqrt(e)
        sign.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign[r.component] * expected, abs=1e-10)
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-10)
        assert int(r.deviation) == int(((n * x[r.vec_id] - sums) ** 2).sum())


def test_few_vectors(spark):
    whiten = lambda rows: sorted(map(tuple, whitening.whiten(whole_vectors(spark.createDataFrame(rows, SCHEMA))).collect()))
    assert whiten([]) == []
    assert [r[4:6] for r in whiten([(1, [1.0, 2.0]), (2, [1.0, 2.0])])] == [(None, 0.0)] * 4
    found = whiten([(1, [1.0]), (2, [1.0, 2.0])])  # the shorter one ends in 0
    assert [(r[0], r[1], r[4] and abs(r[4]), r[5]) for r in found] == [(1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)]
