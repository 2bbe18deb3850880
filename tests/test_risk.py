"""Standardized SVM, the saved risk model and its streamed scores, and the reports by outcome."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from icurisk.operators import classify, cohort, outcomes, stats, text, topics
from icurisk.plans import experiments, risk
from icurisk.sources import keyed_table
from icurisk.sources.tables import load, table_path
from icurisk.streaming import notes as streams
from icurisk.streaming.risk import note_totals, stream_risk_trajectory


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model(spark, tables_dir, tmp_path_factory):
    """A small model of the earlier admissions, saved and loaded again."""
    stays, notes, admissions, stopwords = (load(spark, tables_dir, t) for t in ("icustays", "noteevents", "admissions", "stopwords"))
    past = admissions.filter("dischtime < timestamp_ntz'2035-01-01'")
    path = str(tmp_path_factory.mktemp("model"))
    assert not risk.is_saved(spark, path)
    risk.save(risk.train(stays, notes, past, stopwords, k=4, n=30, lda_iterations=5), path)
    assert risk.is_saved(spark, path)
    return risk.load(spark, path)


def _later(spark, tables_dir):
    return load(spark, tables_dir, "admissions").filter("admittime >= timestamp_ntz'2035-01-01'")


def _overlapping_classes():
    """Made-up features on very different scales; the last one never varies."""
    rng = np.random.default_rng(3)
    label = (rng.random(240) < 0.3).astype(float)
    x = rng.normal(size=(240, 6)) + label[:, None] * np.array([0.9, 0.6, 0.3, 0, 0, 0])
    return np.hstack([x * 10.0 ** np.arange(-2, 4) + 5, np.full((240, 1), 0.1)]), label


def _frame(spark, x, label):
    return spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, label)], "features array<double>, label double")


def _least_objective(x, y, reg):
    """A lower bound of the SVM objective from its dual, by coordinate ascent; the intercept is all but unpenalised."""
    z = np.hstack([x, np.full((len(x), 1), 10.0)])
    m, size, a, w = len(y), (z**2).sum(axis=1), np.zeros(len(y)), np.zeros(z.shape[1])
    for _ in range(1500):
        for i in range(m):
            new = min(max(a[i] + (1 - y[i] * (z[i] @ w)) * reg * m / size[i], 0.0), 1.0)
            w += (new - a[i]) * y[i] * z[i] / (reg * m)
            a[i] = new
    return a.mean() - reg / 2 * w @ w


def test_standardized_svm_is_near_its_minimum_and_ignores_scales(spark):
    x, label = _overlapping_classes()
    model = classify.train_standardized_svm(_frame(spark, x, label))
    scaled, y = (x - np.array(model.mean)) * np.array(model.scale), 2 * label - 1
    assert model.scale[-1] == 0 and np.allclose(scaled[:, :-1].std(axis=0, ddof=1), 1)
    w = np.array(model.weights)
    reached = np.maximum(0, 1 - y * (scaled @ w + model.intercept)).mean() + 0.005 * w @ w
    assert reached <= 1.01 * _least_objective(scaled, y, 0.01)
    scores = [r.score for r in classify.score_standardized(_frame(spark, x, label), model).collect()]
    assert scores == pytest.approx(scaled @ w + model.intercept)
    x[:, 1] *= 1000
    other = classify.train_standardized_svm(_frame(spark, x, label))
    assert [r.score for r in classify.score_standardized(_frame(spark, x, label), other).collect()] == pytest.approx(scores, abs=1e-3)


def test_one_class_trains_no_model(spark):
    rows = _frame(spark, np.ones((3, 2)), [0.0, 0.0, 0.0])
    assert classify.train_standardized_svm(rows) is None
    assert {r.score for r in classify.score_standardized(rows, None).collect()} == {None}


def test_medians_of_odd_even_and_empty_groups(spark):
    rows = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 1.0), ("b", 4.0), ("b", 1.0), ("b", None), ("c", None)], "g string, v double")
    assert {r.g: r["median"] for r in stats.exact_medians(rows, ["g"], "v").collect()} == {"a": 1.0, "b": 2.5}


def test_scores_are_margins_of_mean_projections(spark, tables_dir, model):
    stays, notes, later = load(spark, tables_dir, "icustays"), load(spark, tables_dir, "noteevents"), _later(spark, tables_dir)
    got = {r.hadm_id: (r.n_notes, r.score) for r in risk.score_admissions(model, stays, notes, later).collect()}
    windowed = text.with_note_key(cohort.notes_in_window(notes, stays).join(later.select("hadm_id"), "hadm_id", "left_semi"))
    sizes = text.group_sizes(windowed)
    features = topics.pooled_projection(text.admission_term_counts(windowed, model.vocabulary), model.matrix, sizes, 4)
    want = {r.hadm_id: (r.n_notes, r.score) for r in classify.score_standardized(features, model.classifier).join(sizes, "hadm_id").collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for admission, (n_notes, score) in want.items():
        assert got[admission] == (n_notes, pytest.approx(score, abs=1e-9))


def test_contributions_add_up_to_the_scores(spark, tables_dir, model):
    stays, notes, later = load(spark, tables_dir, "icustays"), load(spark, tables_dir, "noteevents"), _later(spark, tables_dir)
    scores = {r.hadm_id: r for r in risk.score_admissions(model, stays, notes, later).collect()}
    every = risk.explain_scores(model, stays, notes, later, top=10**6).toPandas()
    base, total = model.classifier.unscaled()[1], every.groupby("hadm_id").contribution.sum()
    assert all(scores[h].score == pytest.approx(base + v, abs=1e-9) for h, v in total.items()) and len(total) > 10
    unit = every.contribution * every.n_notes / every.mentions
    assert (unit.groupby(every.term).agg(lambda w: w.max() - w.min()) < 1e-9).all()
    strongest = risk.explain_scores(model, stays, notes, later, top=3).toPandas()
    for admission, own in every.groupby("hadm_id"):
        want = sorted(zip(-own.contribution.abs(), own.term))[:3]
        assert [t for _, t in want] == strongest[strongest.hadm_id == admission].sort_values("rank").term.tolist()
    assert risk.explain_scores(risk.RiskModel(model.vocabulary, model.matrix, None), stays, notes, later).count() == 0


def test_explained_words_are_counted_within_each_note(spark, tables_dir, model):
    explained = risk.explain_scores(model, load(spark, tables_dir, "icustays"), load(spark, tables_dir, "noteevents"), _later(spark, tables_dir))
    assert "Generate" not in explained._jdf.queryExecution().optimizedPlan().toString()  # which would make a row of every token


def _never_falling(pairs):
    """Least squares of a function that never falls, by pooling neighbours that fall."""
    pools = []
    for score in sorted({s for s, _ in pairs}):
        labels = [y for s, y in pairs if s == score]
        pools.append([sum(labels), len(labels), [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, held = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + held]
    return {s: total / n for total, n, held in pools for s in held}


def test_probabilities_never_fall_and_follow_the_calibration_rows(spark):
    rng = np.random.default_rng(6)
    score = rng.normal(size=300).round(1)
    rows = [(i, bool(i % 3), float(rng.random() < 1 / (1 + np.exp(-2 * s))), float(s)) for i, s in enumerate(score)] + [(900, True, 1.0, None), (901, False, 0.0, 50.0), (902, False, 0.0, -50.0)]
    schema = "hadm_id long, calibration boolean, label double, score double"
    got = {r.hadm_id: r.probability for r in risk.death_probabilities(spark.createDataFrame(rows, schema)).collect()}
    fitted = _never_falling([(s, y) for _, used, y, s in rows if used and s is not None])
    xs = sorted(fitted)
    for i, _, _, s in rows:
        assert got[i] is None if s is None else got[i] == pytest.approx(np.interp(s, xs, [fitted[x] for x in xs]))
    none = risk.death_probabilities(spark.createDataFrame([(1, False, 1.0, 0.5)], schema)).collect()
    assert [r.probability for r in none] == [None]


def test_streamed_scores_equal_batch_scores_at_every_horizon(spark, tables_dir, model, scratch):
    stays, notes, later = load(spark, tables_dir, "icustays"), load(spark, tables_dir, "noteevents"), _later(spark, tables_dir)
    arrived, table = os.path.join(scratch, "arrived"), pq.read_table(table_path(tables_dir, "noteevents"))
    os.makedirs(arrived)
    third = table.num_rows // 3 + 1
    totals, scores, checkpoint = (os.path.join(scratch, name) for name in ("totals", "scores", "checkpoint"))
    for part in (2, 0, 1):  # the last notes come first, and the stream stops after each file
        pq.write_table(table.slice(part * third, third), os.path.join(arrived, f"{part}.parquet"))
        stream_risk_trajectory(streams.read_note_stream(spark, arrived), stays, later, model, totals, scores, checkpoint)
    found = keyed_table.read_keyed(spark, scores)
    for hours in (12, 24, 72):
        got = {r.hadm_id: (r.n_notes, r.score) for r in found.filter(F.col("hours") == hours).collect()}
        want = {r.hadm_id: (r.n_notes, r.score) for r in risk.score_admissions(model, stays, notes, later, hours).collect()}
        assert got.keys() == want.keys()
        for admission, (n_notes, score) in want.items():
            assert got[admission] == (n_notes, pytest.approx(score, abs=1e-9))


def test_words_are_counted_before_they_meet_their_weights(spark):
    """One note made up for the test says the same word a hundred times."""
    notes = spark.sql("SELECT 1L AS hadm_id, timestamp_ntz'2035-01-01 05:00:00' AS charttime, repeat('pain ', 100) AS text")
    spans = spark.sql("SELECT 1L AS hadm_id, timestamp_ntz'2035-01-01 00:00:00' AS intime, 24 AS last")
    totals = note_totals(notes, spans, spark.createDataFrame([("pain", 0.5)], "term string, weight double"))
    assert [tuple(r) for r in totals.collect()] == [(1, 12, 1, 50.0)]
    plan = [line.strip(" :+-") for line in totals._jdf.queryExecution().analyzed().toString().splitlines()]
    assert [line.split()[0] for line in plan if line.startswith(("Aggregate", "Join"))][:3] == ["Aggregate", "Join", "Aggregate"]


def test_feature_sets_share_rows_and_split(spark):
    x, label = _overlapping_classes()
    rows = [(i, float(v), r.tolist()) for i, (r, v) in enumerate(zip(x, label))]
    found = experiments.compare_feature_sets(spark.createDataFrame(rows, "hadm_id bigint, label double, features array<double>"), k=4).collect()
    assert [(r.feature_set, r.n_features) for r in found] == [("structured", 3), ("topics", 4), ("combined", 7)]
    assert len({(r.n_train, r.n_test, r.n_test_positive) for r in found}) == 1 and found[0].n_train + found[0].n_test == 240
    auc = {r.feature_set: r.auc for r in found}
    assert auc["topics"] > 0.7 and auc["structured"] < 0.65  # only the first features differ by class


def test_topic_shares_by_outcome(spark):
    """Four admissions made up for the test; one has no counted term."""
    features = spark.createDataFrame([(1, [3.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0, 5.0]), (4, [0.0, 0.0])], "hadm_id bigint, features array<double>")
    admissions = spark.createDataFrame([(1, "2031"), (2, None), (3, None), (4, "2031")], "hadm_id bigint, deathtime string")
    described = spark.createDataFrame([(0, 2, "b"), (0, 1, "a"), (1, 1, "c")], "topic int, rank int, term string")
    found = sorted(tuple(r) for r in outcomes.topic_outcomes(features, admissions, described).collect())
    assert found == [(0, ["a", "b"], 0.75, 0.25, 1, 2), (1, ["c"], 0.25, 0.75, 1, 2)]
