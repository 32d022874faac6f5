"""Whitening, against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cragcast.llm import whitening
from cragcast.llm.spectrum import Spectrum, rank_one_update


@pytest.mark.parametrize("values, z", [
    ([0, 1, 2, 5], [1, 1, 1, 1]), ([0, 0, 3, 3, 3, 9], [1, 2, 0, 1e-3, 4, 1]), ([1, 1 + 1e-15, 2], [1, 1, 0]),
    ([0.0], [2]), ([0, 1e-9, 1e9], [1e-5, 1, 3])])
def test_rank_one_update(values, z):
    values, z = np.array(values, float), np.array(z, float)
    found, vectors = rank_one_update(values, z)
    whole = np.diag(values) + np.outer(z, z)
    assert np.allclose(vectors.T @ vectors, np.eye(len(z)), atol=1e-12)
    assert np.allclose(vectors * found @ vectors.T, whole, atol=1e-11 * whole.max())


def test_spectra_of_parts_merge_to_that_of_the_whole():
    rows = np.random.default_rng(1).normal(size=(90, 6)) * [1, 2, 3, 4, 5, 0] + 1000
    rows[10:40] = rows[3]
    merged = Spectrum(6)
    for part in (rows[:50], rows[50:51], rows[:0], rows[51:]):
        found = Spectrum(6)
        for row in part:
            found.add(row)
        merged.merge(found)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert merged.count == len(rows) and np.allclose(merged.mean, rows.mean(axis=0))
    assert np.allclose(merged.vectors * merged.values @ merged.vectors.T, scatter, atol=1e-7)


def table(spark, rows):
    return spark.createDataFrame([(i, row, 0.5) for i, row in rows], "vec_id long, embedding array<long>, n double")


def test_components_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(700, 12)) * (1 + np.arange(12)) * 300).astype(int) + 100_000
    rows[100:300] = rows[7]
    good = [(i // 2, row) for i, row in enumerate(rows.tolist())]  # every id twice
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [1, 2]), (904, [5] * 11 + [None])]
    usable = whitening.usable_vectors(table(spark, good + odd))
    fit = whitening.fit_whitening(usable, rows_per_task=50)
    centred = (len(rows) * rows - rows.sum(axis=0)) / len(rows)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(fit.values, values[:3:-1], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(fit.directions * vectors[:, :3:-1], axis=0)), 1, atol=1e-12)
    found = whitening.whitened_components(table(spark, good + odd)).toPandas()
    assert len(found) == 8 * len(rows) and found["identity_error"].max() < 1e-10
    deviations = np.sort(((len(rows) * rows - rows.sum(axis=0)) ** 2).sum(axis=1))
    assert (np.sort(found[found["component"] == 1]["deviation"]) == deviations).all()
    assert np.allclose(found.groupby("component")["explained"].first(), values[:3:-1] / values.sum())


def test_fewer_components_than_asked_for(spark):
    flat = table(spark, [(i, [i, 2 * i, 7]) for i in range(9)])
    assert {(r["component"], r["n"]) for r in whitening.whitened_components(flat).collect()} == {(1, 9)}
    for rows in ([], [(1, [4, 5])], [(i, [4, 5]) for i in range(5)]):
        assert whitening.whitened_components(table(spark, rows)).count() == 0
