"""Latent features against NumPy's singular value decomposition."""

import os

import numpy as np

from icurisk.operators import cohort, latent, text
from icurisk.plans import jobs
from icurisk.sources.tables import load


def check(features: np.ndarray, matrix: np.ndarray) -> None:
    """Lengths of the features are the singular values, and no two features overlap, within 1%."""
    k = features.shape[1]
    want = np.pad(np.linalg.svd(matrix, compute_uv=False), (0, k))[:k]
    products = features.T @ features
    assert np.allclose(np.sqrt(np.diag(products)), want, rtol=0.01, atol=1e-6)
    assert np.all(np.abs(products - np.diag(np.diag(products))) <= 0.01 * np.outer(want, want) + 1e-6)


def run(spark, matrix, k):
    rows = [(int(i) * 7, int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]
    got = {r.hadm_id // 7: r.features for r in latent.latent_features(spark.createDataFrame(rows, "hadm_id long, term_id int, value double"), k).collect()}
    assert sorted(got) == np.flatnonzero(matrix.any(axis=1)).tolist()
    return np.array([got.get(i, [0.0] * k) for i in range(len(matrix))])


def test_features_of_many_small_blocks(spark, monkeypatch):
    """A matrix made up for the test, with singular values that hardly differ, in 8 x 5 blocks."""
    monkeypatch.setattr(latent, "BLOCK", 16)
    monkeypatch.setattr(latent, "TOGETHER", 3)
    random = np.random.default_rng(5)
    matrix = np.log1p(random.poisson(0.4, (120, 75)) * (random.random((120, 75)) < 0.5))
    matrix[17] = 0
    got = run(spark, matrix, 6)
    check(got, matrix)
    axes = np.linalg.svd(matrix)[2][:1]
    assert np.allclose(np.abs(got[:, 0]), np.abs(matrix @ axes[0]), atol=0.05)


def test_low_rank_and_empty_matrices(spark):
    """Made up for the test: rank 2, so features from the third on are zero."""
    matrix = np.outer(np.arange(1.0, 9), [1, 0, 2, 1]) + np.outer(np.arange(8) % 2, [0, 3.0, 0, 1])
    got = run(spark, matrix, 4)
    check(got, matrix)
    assert np.allclose(got[:, 2:], 0, atol=1e-6)
    assert latent.latent_features(spark.createDataFrame([], "hadm_id long, term_id int, value double"), 4).count() == 0


def test_every_admission_with_early_notes_has_features(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.hadm_id: r.features for r in jobs.latent_note_features(spark, folder).collect()}
    notes = cohort.notes_in_window(text.with_note_key(load(spark, folder, "noteevents")), load(spark, folder, "icustays"), 24).persist()
    ids = sorted(r.hadm_id for r in notes.select("hadm_id").distinct().collect())
    assert sorted(got) == ids
    vocabulary = text.build_vocabulary(text.top_terms(text.group_tfidf(notes, load(spark, folder, "stopwords")), 500)).persist()
    matrix = np.zeros((len(ids), vocabulary.count()))
    for r in text.admission_term_counts(notes, vocabulary).collect():
        matrix[ids.index(r.hadm_id), r.term_id] = np.log1p(r["count"])
    check(np.array([got[i] for i in ids]), matrix)
