"""Learned steps: SVM optimality, the EM topic-matrix law, and separation on easy data."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from icurisk.operators import classify, cohort, text, topics
from icurisk.operators.sampling import split_side
from icurisk.plans import experiments
from icurisk.sources.tables import load


def _dual_coordinate_descent(x, y, reg, sweeps=3000):
    """Exact-enough minimiser of mean hinge + reg/2 |w|^2 (no intercept), for checking."""
    m = len(y)
    c = 1.0 / (reg * m)
    alpha = np.zeros(m)
    w = np.zeros(x.shape[1])
    q = (x * x).sum(axis=1)
    for _ in range(sweeps):
        for i in np.random.default_rng(0).permutation(m):
            if q[i] == 0:
                continue
            g = y[i] * x[i].dot(w) - 1.0
            new = min(max(alpha[i] - g / q[i], 0.0), c)
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


def _objective(x, y, w, reg):
    return np.maximum(0.0, 1.0 - y * x.dot(w)).mean() + reg / 2.0 * w.dot(w)


def test_linear_svc_reaches_the_minimum(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    vectors = classify.baseline_vectors(cohort.baseline_cohort(load(spark, d, "severity"), load(spark, d, "patients")))
    train = vectors.filter(split_side("subject_id") == "train")
    w = np.array(classify.train_svm(train, max_iter=100))
    rows = train.select("features", "label").collect()
    x = np.array([r.features for r in rows])
    y = np.array([2.0 * r.label - 1.0 for r in rows])
    best = _dual_coordinate_descent(x, y, 0.01, sweeps=300)
    assert _objective(x, y, w, 0.01) <= 1.01 * _objective(x, y, best, 0.01) + 1e-9
    assert classify.hinge_objective(train, w.tolist()) == pytest.approx(_objective(x, y, w, 0.01), rel=1e-9)


def test_svm_separates_separable_data(spark):
    df = spark.range(400).select(
        F.array((F.col("id") % 20 - 9.5).cast("double"), F.lit(1.0)).alias("features"),
        (F.col("id") % 20 >= 10).cast("double").alias("label"),
    )
    for weights in (classify.train_svm(df), classify.train_svm_sgd(df, iterations=200)):
        scored = classify.score_margin(df, weights)
        assert classify.roc_auc(scored).first().auc == pytest.approx(1.0)


def test_lda_matrix_law_and_feature_law(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    notes = text.with_note_key(load(spark, d, "noteevents").filter(F.col("hadm_id").isNotNull()))
    windowed = cohort.notes_in_window(notes, load(spark, d, "icustays"), 24)
    run = experiments.topic_features(windowed, load(spark, d, "stopwords"), k=5, n=20, lda_iterations=5)
    counts = text.count_vectors(text.with_note_key(run.notes), run.vocabulary)
    corpus = {r.term_id: r.c for r in counts.groupBy("term_id").agg(F.sum("count").alias("c")).collect()}
    mat = {r.term_id: r.weights for r in run.matrix.collect()}
    assert len(mat) == run.vocabulary.count()
    for t, c in corpus.items():
        assert sum(mat[t]) == pytest.approx(c, rel=1e-6)
    # sum of an admission's features = mean over its notes of sum_t count(t) * corpus_count(t)
    per_note = counts.groupBy(text.NOTE_KEY, "hadm_id").agg(
        F.sum(F.col("count") * F.udf(lambda t: float(corpus[t]), "double")("term_id")).alias("s")
    )
    sizes = text.group_sizes(run.notes)
    expect = {r.hadm_id: r.v for r in per_note.groupBy("hadm_id").agg(F.sum("s").alias("tot")).join(sizes, "hadm_id")
              .select("hadm_id", (F.col("tot") / F.col("n_notes")).alias("v")).collect()}
    got = {r.hadm_id: sum(r.features) for r in run.features.collect()}
    assert set(got) == {r.hadm_id for r in sizes.collect()}
    for h, v in expect.items():
        assert got[h] == pytest.approx(v, rel=1e-6)
    run.release()


def test_lda_separates_disjoint_vocabularies(spark):
    # Made up for the test: two groups of notes with no word in common.
    a = "fever cough sputum wheeze " * 5
    b = "fracture cast splint bone " * 5
    rows = [(i, 1, i, None, "c", a if i % 2 else b) for i in range(40)]
    notes = text.with_note_key(
        spark.createDataFrame(rows, "row_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, category string, text string")
    )
    stop = spark.createDataFrame([("the",)], "term string")
    run = experiments.topic_features(notes, stop, k=2, n=10, lda_iterations=30)
    described = topics.describe_topics(run.matrix, run.vocabulary, 4).collect()
    by_topic = {}
    for r in described:
        by_topic.setdefault(r.topic, set()).add(r.term)
    groups = [set(a.split()), set(b.split())]
    assert sorted(sorted(g) for g in by_topic.values()) == sorted(sorted(g) for g in groups)
    run.release()
