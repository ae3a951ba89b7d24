"""Whitening against numpy's eigenvalues over all vectors at once."""

import numpy as np
import pytest

from marketlake.llm.whitening import Spectrum, Whitener, whiten


def _spectra():
    rng = np.random.default_rng(1)
    yield "apart", rng.random(40) * 100
    yield "in fours", np.repeat(rng.random(8), 4)
    yield "nearly equal", 1 + np.arange(20) * 1e-9
    yield "few directions", np.r_[rng.random(5), np.zeros(20)]
    yield "one", np.array([3.0])


@pytest.mark.parametrize("values", [pytest.param(x, id=name) for name, x in _spectra()])
def test_components_and_counts(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    spectrum = Spectrum(matrix)
    assert [spectrum.above(x) for x in (-1.0, 200.0)] == [len(values), 0]
    middle = (values.max() + values.min()) / 2 + 1e-7
    assert spectrum.above(middle) == (values > middle).sum()
    found, vectors = spectrum.leading(12)
    want = np.sort(values[values > 1e-9])[::-1][:12]
    assert np.allclose(found, want, rtol=0, atol=1e-13 * max(1, values.max()))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max()) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def _table(spark, vectors):
    return spark.createDataFrame([(i, x, "x") for i, x in enumerate(vectors)], "id long, embedding array<float>, white string").repartition(5)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:1]])
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = sorted(whiten(_table(spark, vectors.tolist() + odd), most=4).collect(), key=lambda x: x.id)
    assert [x.id for x in rows] == list(range(301))
    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    assert [x.white.deviation for x in rows] == [sum((301 * int(v) - int(s)) ** 2 for v, s in zip(row, whole.sum(axis=0))) for row in whole]
    values, parts = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    want, got = (whole - whole.mean(axis=0)) @ parts / np.sqrt(values), np.array([x.white.whitened for x in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(rows[0].white.explained, values / np.cov(whole.T, bias=True).trace()) and rows[0].white.identity_error < 1e-9


def test_few_and_equal_vectors(spark):
    assert whiten(_table(spark, [[1.0]]).where("false")).count() == 0
    for vectors in ([[1.0, 2.0]], [[1.0, 2.0]] * 3):
        rows = whiten(_table(spark, vectors)).collect()
        assert [(x.white.n, x.white.deviation, x.white.whitened) for x in rows] == [(len(vectors), 0, [])] * len(vectors)
    with pytest.raises(Exception, match="same number of entries"):
        whiten(_table(spark, [[1.0], [1.0, 2.0]]).coalesce(1)).count()


def test_deviations_beyond_64_bits():
    fitted = Whitener(3_000_000_000, [0, 0], np.zeros((2, 0)), [])
    assert fitted.deviations(np.array([[1, 0], [2, 0]])) == [9 * 10**18, None]
