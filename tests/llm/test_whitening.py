"""Whitening against a plain eigendecomposition of the whole covariance."""

import math
import random

import numpy as np
import pytest

from starmart.llm.whitening import Spectrum, fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component int, whitened string"


def made_up_vectors(size, n):
    rng = np.random.default_rng(size)
    return (rng.standard_normal((n, size)) * np.linspace(0.02, 0.4, size)).astype(np.float32)


@pytest.mark.parametrize("kind", ["random", "repeated", "flat", "one direction"])
def test_spectrum_follows_every_vector(kind):
    rng = np.random.default_rng(3)
    x = np.floor(100 * rng.standard_normal((60, 7))).astype(np.int64)
    if kind == "repeated":  # equal eigenvalues: every axis both ways
        x = np.vstack([np.eye(7, dtype=np.int64) * 5, -np.eye(7, dtype=np.int64) * 5])
    if kind == "flat":
        x[:, 3:] = x[:, :1]
    if kind == "one direction":
        x = np.outer(np.arange(60), [1, 2, 0, 0, -1, 0, 3])
    parts = [Spectrum.empty(7) for _ in range(3)]
    for k, vector in enumerate(x):
        parts[k % 2].add(vector)
    found = parts[2].combine(parts[0]).combine(parts[1])
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert found.n == len(x) and (found.sums == x.sum(axis=0)).all()
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(7), atol=1e-12)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, scatter, atol=1e-12 * np.trace(scatter))


def test_whitening_matches_plain_decomposition(spark):
    vectors = made_up_vectors(6, 300)
    rows = [(k, [float(c) for c in v], None, "own") for k, v in enumerate(vectors)]
    rows += rows[:40]  # repeated rows count once in the fit and get a result each
    odd = [(500, None), (501, [None] * 6), (502, [math.nan] * 6), (503, [0.5] * 3), (504, [])]
    rows += [(*row, 1, "own") for row in odd] + [(None, [0.25] * 6, 1, "own")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = whiten(table, fit_whitening(table)).collect()

    scaled = {r[0]: np.floor(256 * np.array(r[1])).astype(int) for r in rows if r[0] not in dict(odd)}
    fit = np.unique(np.stack(list(scaled.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * (300 + 40 + 1)
    signs = {}
    for r in got:
        x, value, direction = scaled[r.vec_id], values[-r.component], directions[:, -r.component]
        expected = (x - sums / n) @ direction / math.sqrt(value)
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, rel=1e-9, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums)))
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_tables(spark):
    def result(rows):
        table = spark.createDataFrame(rows, SCHEMA)
        return [(r.vec_id, r.component, r.n, r.deviation, abs(r.whitened)) for r in whiten(table, fit_whitening(table)).collect()]

    assert result([]) == []
    assert result([(1, [0.5, 0.5], 1, ""), (2, [0.5, 0.5], 1, "")]) == []
    # Two vectors differ in one direction only, so there is one component; the deviation of the second pair exceeds 64 bits.
    assert sorted(result([(1, [0.0, 0.5], 1, ""), (2, [1.0, 0.5], 1, "")])) == [(1, 1, 2, 256**2, 1.0), (2, 1, 2, 256**2, 1.0)]
    assert sorted(result([(1, [0.0] * 600, 1, ""), (2, [1e30] * 600, 1, "")]))[0][:4] == (1, 1, 2, None)
