"""The experiments end to end with few topics, against counts and features computed by DuckDB and NumPy."""

import os

import numpy as np
import pytest

import oracle
from icurisk.functions.sampling import unit_draw_sql
from icurisk.operators import classify, cohort, text, topics
from icurisk.operators.sampling import CLASS_COUNTS_SQL
from icurisk.plans import experiments, jobs
from icurisk.sources.tables import load


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def duck(tables_dir):
    return oracle.duck(tables_dir)


def _tables(spark, d, *names):
    return [load(spark, d, name) for name in names]


def _plan(df):
    return df._jdf.queryExecution().toString()


def _auc(score, label):
    pairs = score[label == 1][:, None] - score[label == 0][None, :]
    return ((pairs > 0) + 0.5 * (pairs == 0)).mean()


def test_baseline_auc_follows_the_subgradient_rule(spark, duck, tables_dir):
    rows = duck.execute(
        f"SELECT features, label, {unit_draw_sql('split', 'subject_id')} < 0.7 FROM ({classify.BASELINE_VECTORS_SQL})").fetchall()
    x, label, train = (np.array(c, dtype=kind) for c, kind in zip(zip(*rows), (float, float, bool)))
    y, w = 2 * label[train] - 1, np.zeros(3)
    for t in range(1, 101):
        missed = y * (x[train] @ w) < 1
        step = 1 / np.sqrt(t)
        after = w * (1 - 0.01 * step) + step * (y[missed] @ x[train][missed]) / train.sum()
        moved, w = np.linalg.norm(after - w), after
        if t > 1 and moved < 0.001 * max(np.linalg.norm(w), 1):
            break
    got = jobs.baseline_model(spark, tables_dir).first()
    assert (got.n_train, got.n_test, got.n_test_positive) == (train.sum(), (~train).sum(), label[~train].sum())
    assert got.auc == pytest.approx(_auc(x[~train] @ w, label[~train]), abs=1e-6)


def test_notes_model_counts_and_labels(spark, duck, tables_dir):
    run = experiments.notes_model(*_tables(spark, tables_dir, "icustays", "noteevents", "admissions", "stopwords"),
                                  k=3, n=20, lda_iterations=3, svm_iterations=5)
    labels = dict(duck.execute(f"SELECT hadm_id, label FROM ({classify.ATTACH_LABELS_SQL})").fetchall())
    vectors = run.vectors.collect()
    assert {v.hadm_id: v.label for v in vectors} == labels and len(vectors) == len(labels)
    assert all(len(v.features) == 3 for v in vectors)
    got = run.result.first()
    counts = duck.execute(f"SELECT dead, alive FROM ({CLASS_COUNTS_SQL})").fetchone()
    assert (got.dead, got.alive) == counts
    assert got.n_modelled == got.n_train + got.n_test == len(labels)
    run.release()


def test_combined_model_adds_the_patient_features(spark, duck, tables_dir):
    run = experiments.combined_model(
        *_tables(spark, tables_dir, "icustays", "noteevents", "admissions", "severity", "patients", "stopwords"),
        k=3, n=20, lda_iterations=3, svm_iterations=5)
    expected = duck.execute(
        f"SELECT hadm_id, icustay_id, label, gender_code, age, sapsii FROM ({classify.JOIN_FEATURE_SETS_SQL}) "
        "WHERE gender_code IS NOT NULL AND sapsii IS NOT NULL ORDER BY ALL").fetchall()
    got = sorted((v.hadm_id, v.icustay_id, v.label, *v.features[-3:]) for v in run.vectors.collect())
    assert np.array(got) == pytest.approx(np.array(expected, dtype=float))
    topic_part = {r.hadm_id: r.features for r in run.topics.features.collect()}
    assert all(v.features[:-3] == topic_part[v.hadm_id] for v in run.vectors.collect())
    run.release()


def test_features_do_not_read_the_notes_again(spark, tables_dir):
    stays, notes, stopwords = _tables(spark, tables_dir, "icustays", "noteevents", "stopwords")
    windowed = cohort.notes_in_window(text.admission_notes(notes), stays, 24)
    run = experiments.topic_features(windowed, stopwords, k=2, n=5, lda_iterations=2)
    run.release()
    assert "noteevents" not in _plan(run.features) and "FileScan" not in _plan(run.features)
    assert "FileScan" not in _plan(run.sizes)


def test_matrix_read_from_the_saved_model(spark):
    """Three notes made up for the test; the last vocabulary term occurs in none of them."""
    notes = text.with_note_key(spark.createDataFrame(
        [(1, 1, "pain fever pain"), (2, 1, "fever"), (3, 2, "nothing known")], "row_id bigint, hadm_id bigint, text string"))
    vocabulary = spark.createDataFrame([("fever", 0), ("pain", 1), ("unseen", 2)], "term string, term_id int")
    vectors = topics.document_vectors(notes, vocabulary)
    assert sorted(tuple(r.vector.toArray()) for r in vectors.collect()) == [(1, 0, 0), (1, 2, 0)]
    model = topics.fit_topics(vectors, k=2, max_iter=3)
    got = {r.term_id: r.weights for r in topics.topic_matrix(model, vocabulary).collect()}
    assert np.array([got[i] for i in range(3)]) == pytest.approx(model.topicsMatrix().toArray())
    assert got[2] == [0.0, 0.0]


def test_notes_are_counted_before_the_window_join(spark, tables_dir):
    for job in (jobs.attach_labels, jobs.horizon_window_counts):
        plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        scan = next(i for i, line in enumerate(plan) if "charttime" in line and "Relation" in line)
        above = [line.strip(" :+-") for line in plan[:scan]]
        nearest = next(line for line in reversed(above) if line.startswith(("Aggregate", "Join")))
        assert nearest.startswith("Aggregate")


def test_fitted_intercept_is_the_last_weight(spark):
    rows = spark.range(40).selectExpr("array(double(id)) AS features", "double(id >= 30) AS label")
    weights = classify.train_svm(rows, reg_param=0.0001, fit_intercept=True)
    assert len(weights) == 2 and 25 < -weights[1] / weights[0] < 32
