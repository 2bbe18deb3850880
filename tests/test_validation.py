"""Folds trained together, ROC areas by group, and intervals of their differences, against separate plain computations."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from icurisk.operators import classify, validation
from icurisk.plans import experiments


def made_up(spark, n=400, seed=1):
    """Several rows a patient, with features on very different scales, one of which never varies."""
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 2, n)
    x = np.column_stack([rng.normal(label, 1.5), 1e4 + 100 * rng.normal(-0.5 * label, 1), np.full(n, 7.0), rng.normal(size=n)])
    rows = [(i, int(i // 3), 1000 + i, float(label[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "hadm_id long, subject_id long, icustay_id long, label double, features array<double>").repartition(5)


def plain_area(rows):
    dead, alive = ([s for s, y in rows if y == side] for side in (1.0, 0.0))
    return sum((a > b) + (a == b) / 2 for a in dead for b in alive) / (len(dead) * len(alive)) if dead and alive else None


def test_each_fold_equals_a_run_of_its_own(spark):
    vectors = made_up(spark)
    got = validation.cross_validated_auc(vectors, penalties=(0.001, 0.1), folds=4).collect()
    assert len(got) == 8
    sided = vectors.withColumn("fold", validation.fold_of("subject_id", 4)).persist()
    assert sided.groupBy("subject_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    for r in got:
        train, test = sided.where(f"fold != {r.fold}"), sided.where(f"fold = {r.fold}")
        model = classify.train_standardized_svm(train, reg_param=r.penalty)
        scores = classify.score_standardized(test, model).select("score", "label").collect()
        assert r.auc == pytest.approx(plain_area(scores), abs=0.002)
        assert (r.n_train, r.n_test, r.n_test_positive) == (train.count(), len(scores), sum(y for _, y in scores))
    for penalty in (0.001, 0.1):
        own = [r for r in got if r.penalty == penalty]
        assert sum(r.n_test for r in own) == 400 and all(r.mean_auc == pytest.approx(np.mean([o.auc for o in own])) for r in own)


def test_folds_without_a_class_or_rows(spark):
    one = made_up(spark).withColumn("label", F.when(F.col("subject_id") == 5, 1.0).otherwise(0.0))
    got = validation.cross_validated_auc(one, penalties=(0.01,), folds=3).collect()
    assert len(got) == 3 and all(r.auc is None and r.mean_auc is None for r in got)
    assert validation.cross_validated_auc(one.limit(0)).count() == 0


def test_executors_need_no_installed_package(tmp_path):
    """A session started elsewhere, whose Python workers cannot import this package, trains all the same."""
    root = Path(classify.__file__).parents[2]
    code = f"""
import sys
sys.path.insert(0, {str(root)!r})
from pyspark.sql import SparkSession
from icurisk.operators import classify, validation
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", {str(tmp_path / "checkpoints")!r}).config("spark.sql.shuffle.partitions", "2").getOrCreate()
rows = spark.createDataFrame([(i, float(i % 2), [float(i % 7 + i % 2), 1.0]) for i in range(60)], "subject_id long, label double, features array<double>")
assert classify.train_standardized_svm(rows) is not None and len(classify.train_svm_sgd(rows, iterations=2)) == 2
assert validation.cross_validated_auc(rows, penalties=(0.01,), folds=2).where("auc > 0").count() == 2
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]


def test_features_that_are_no_numbers_raise(spark):
    bad = spark.createDataFrame([([float("nan"), 1.0], 1.0), ([0.0, 1.0], 0.0)], "features array<double>, label double")
    with pytest.raises(ValueError, match="finite"):
        classify.train_svm_newton(bad)


def test_areas_by_group_match_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(rng.integers(0, 6)), float(rng.integers(0, 2))) for g in ("a", "b", "c") for _ in range(50)] + [("one class", 1.0, 1.0), ("unscored", None, 1.0), ("unscored", None, 0.0)]
    got = {r.g: r for r in classify.roc_areas(spark.createDataFrame(rows, "g string, score double, label double"), ["g"]).collect()}
    for g in got:
        assert got[g].auc == (None if g == "unscored" else pytest.approx(plain_area([(s, y) for own, s, y in rows if own == g])))
    assert len(got) == 5


def test_placements_match_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.integers(0, 2)), float(rng.integers(0, 5)), float(rng.normal()), None) for i in range(80)]
    got = {r.k: r for r in classify.placements(spark.createDataFrame(rows, "k long, label double, s double, t double, u double"), "k", ["s", "t", "u"]).collect()}
    for k, label, *scores in rows:
        for at in (0, 1):
            others = [r[2 + at] for r in rows if r[1] != label]
            sign = 1 if label else -1
            right = np.mean([(sign * scores[at] > sign * o) + (scores[at] == o) / 2 for o in others])
            assert got[k].placements[at] == pytest.approx(right)
        assert got[k].placements[2] is None


def test_intervals_follow_from_the_areas(spark):
    """Made-up vectors of two topics and three structured features; repeated rows of an admission count once."""
    rng = np.random.default_rng(4)
    label = rng.integers(0, 2, 300)
    x = np.column_stack([rng.normal(label, 1), rng.normal(size=300), rng.normal(size=300), rng.normal(size=300), rng.normal(0.5 * label, 1)])
    rows = [(i, 10 * i + j, float(label[i]), (x[i] + j).tolist()) for i in range(300) for j in range(1 + i % 2)]
    vectors = spark.createDataFrame(rows, "hadm_id long, icustay_id long, label double, features array<double>")
    got = experiments.auc_intervals(vectors, 2).collect()
    plain = {r.feature_set: r.auc for r in experiments.compare_feature_sets(vectors.where("icustay_id = 10 * hadm_id"), 2).collect()}
    assert [(r.first_set, r.second_set) for r in got] == [("structured", "topics"), ("structured", "combined"), ("topics", "combined")]
    for r in got:
        assert (r.auc_first, r.auc_second) == pytest.approx((plain[r.first_set], plain[r.second_set]), abs=0.003)
        assert r.difference == pytest.approx(r.auc_second - r.auc_first) and 0.005 < r.standard_error < 0.1
        assert (r.low, r.high) == pytest.approx((r.difference - 1.96 * r.standard_error, r.difference + 1.96 * r.standard_error))
    none = experiments.auc_intervals(vectors.withColumn("label", F.lit(1.0)), 2).collect()
    assert all(r.auc_first is r.standard_error is r.low is None and r.n_negative == 0 for r in none)
