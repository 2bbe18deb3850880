"""Feature assembly, linear SVM training, margin scoring and ROC evaluation.

Features travel as ``array<double>`` columns; they become ML vectors only at the
estimator boundary.  The SVM is unscaled and has no intercept, except for the standardized one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from icurisk.functions.sampling import unit_draw_sql
from icurisk.operators.cohort import BASELINE_COHORT_SQL, notes_in_window_sql
from icurisk.operators.sampling import REBALANCE_SQL
from icurisk.operators.ordering import running_totals
from icurisk.session import ensure_checkpoint_dir

DEFAULT_REG_PARAM = 0.01


# ---------------------------------------------------------------- feature assembly


def baseline_vectors(cohort: DataFrame) -> DataFrame:
    """``[gender_code, whole-year age, sapsii]`` per baseline row; rows with a null feature dropped."""
    return cohort.filter(F.col("gender_code").isNotNull() & F.col("sapsii").isNotNull()).select(
        "subject_id",
        "icustay_id",
        "label",
        F.array(
            F.col("gender_code").cast("double"),
            F.col("age_years").cast("double"),
            F.col("sapsii").cast("double"),
        ).alias("features"),
    )


def attach_labels(sizes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Admissions with windowed notes, counted in ``sizes`` as ``(hadm_id, n_notes)``, and their labels."""
    return sizes.join(labelled.select("hadm_id", "subject_id", "label"), "hadm_id").select(
        "hadm_id", "subject_id", "label", "n_notes"
    )


def topic_vectors(labelled_admissions: DataFrame, topic_features: DataFrame) -> DataFrame:
    """Labelled admissions with their topic features."""
    return labelled_admissions.join(topic_features, "hadm_id").select("hadm_id", "label", "features")


def join_feature_sets(labelled_admissions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each labelled notes admission paired with its patient's baseline cohort rows."""
    c = cohort.select("subject_id", "icustay_id", "gender_code", "age", "sapsii")
    return labelled_admissions.select("hadm_id", "subject_id", "label").join(c, "subject_id").select(
        "hadm_id", "subject_id", "icustay_id", "label", "gender_code", "age", "sapsii"
    )


def combined_vectors(pairs: DataFrame, topic_features: DataFrame) -> DataFrame:
    """Topic features followed by ``[gender_code, age, sapsii]`` (concatenated, age not truncated)."""
    kept = pairs.filter(F.col("gender_code").isNotNull() & F.col("sapsii").isNotNull())
    return kept.join(topic_features, "hadm_id").select(
        "hadm_id",
        "subject_id",
        "icustay_id",
        "label",
        F.concat(
            F.col("features"),
            F.array(F.col("gender_code").cast("double"), F.col("age").cast("double"), F.col("sapsii").cast("double")),
        ).alias("features"),
    )


# ---------------------------------------------------------------- training


def dot(features: Column | str, weights: list[float]) -> Column:
    """``w . x`` for an array column.  The weights are one array literal, so the generated
    code does not change when only the weight values do."""
    x = F.col(features) if isinstance(features, str) else features
    w = F.lit([float(v) for v in weights])
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _matrices(train: DataFrame, features: str, label: str, rows_per_partition: int) -> tuple[RDD, int, int]:
    """The rows as one cached pair of a matrix and labels -1 or 1 per partition, with numbers of rows and features."""
    rows = train.select(F.col(features).alias("x"), (F.col(label).cast("double") * 2.0 - 1.0).alias("y"))
    stats = rows.agg(F.count(F.lit(1)).alias("m"), F.max(F.size("x")).alias("d")).first()
    m, d = int(stats["m"]), int(stats["d"] or 0)

    def stack(part: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = [(r["x"], r["y"]) for r in part]
        if held:
            yield np.array([x for x, _ in held], dtype=float), np.array([y for _, y in held], dtype=float)

    # A reliable checkpoint cuts the lineage, so each iteration's tasks stay small.
    ensure_checkpoint_dir(train.sparkSession)
    data = rows.repartition(max(1, math.ceil(m / rows_per_partition))).checkpoint(eager=True).rdd.mapPartitions(stack)
    return data.persist(StorageLevel.MEMORY_AND_DISK), m, d


def train_svm_sgd(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    iterations: int = 100,
    step: float = 1.0,
    reg_param: float = DEFAULT_REG_PARAM,
    convergence_tol: float = 0.001,
    rows_per_partition: int = 100_000,
) -> list[float]:
    """Linear SVM by full-batch subgradient descent with a ``step / sqrt(t)`` schedule.

    With ``y = 2 * label - 1`` and ``m`` rows, each iteration is one distributed aggregate:

        w <- w * (1 - step * reg / sqrt(t)) + (step / sqrt(t)) * (1/m) * sum(y * x over y (w . x) < 1)

    starting from zero, stopping after step t >= 2 once
    ``|w_t - w_(t-1)| < tol * max(|w_t|, 1)``.  Returns the weights.

    The training rows are stacked once into one NumPy matrix per partition of about
    ``rows_per_partition`` rows and cached, so an iteration is a matrix product per partition
    and a tree sum of gradients.  Rows with missing features are not allowed.
    """
    data, m, d = _matrices(train, features, label, rows_per_partition)
    w = np.zeros(d)
    if m == 0 or d == 0:
        return w.tolist()
    try:
        for t in range(1, iterations + 1):

            def gradient(block: tuple[np.ndarray, np.ndarray], w: np.ndarray = w) -> np.ndarray:
                x, y = block
                return np.where(y * (x @ w) < 1.0, y, 0.0) @ x

            grad = data.map(gradient).treeReduce(np.add) / m
            rate = step / math.sqrt(t)
            w_next = w * (1.0 - rate * reg_param) + rate * grad
            converged = t >= 2 and np.linalg.norm(w_next - w) < convergence_tol * max(np.linalg.norm(w_next), 1.0)
            w = w_next
            if converged:
                break
        return w.tolist()
    finally:
        data.unpersist()


def train_svm(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    reg_param: float = DEFAULT_REG_PARAM,
    fit_intercept: bool = False,
    standardization: bool = False,
) -> list[float]:
    """Linear SVM minimising mean hinge loss + ``reg_param / 2 * |w|^2`` with ``LinearSVC``.

    With ``fit_intercept`` the intercept follows the weights of the features as one more
    weight, for :func:`score_margin` over features that end in a constant 1.
    """
    vec = train.select(array_to_vector(F.col(features)).alias("_vec"), F.col(label).cast("double").alias("_label"))
    model = LinearSVC(
        featuresCol="_vec",
        labelCol="_label",
        maxIter=max_iter,
        regParam=reg_param,
        fitIntercept=fit_intercept,
        standardization=standardization,
    ).fit(vec)
    weights = [float(v) for v in model.coefficients.toArray()]
    return [*weights, float(model.intercept)] if fit_intercept else weights


def rounded_hinge() -> tuple[Callable, Callable]:
    """Two sums of the hinge loss with a corner rounded over ``width``, over rows ``x`` with labels -1 or 1.

    ``slopes(x, y, w, width)`` gives slope and curvature at weights ``w`` that end in an intercept,
    ``losses(x, y, tried, width)`` the loss of each column of ``tried``.  Functions made here go to the
    executors by value, so this package need not be installed there.
    """

    def slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray, width: float) -> np.ndarray:
        x = np.hstack([x, np.ones((len(x), 1))])
        gap = 1.0 - y * (x @ w)
        bent = x[(gap > 0) & (gap < width)]
        return np.vstack([-(y * np.clip(gap / width, 0.0, 1.0)) @ x, bent.T @ bent / width])

    def losses(x: np.ndarray, y: np.ndarray, tried: np.ndarray, width: float) -> np.ndarray:
        gap = np.maximum(0.0, 1.0 - y[:, None] * (x @ tried[:-1] + tried[-1]))
        return np.where(gap < width, gap**2 / (2.0 * width), gap - width / 2.0).sum(axis=0)

    return slopes, losses


class HingeSearch:
    """The search for one SVM: weights and an unpenalised intercept that minimise mean hinge loss + ``reg_param / 2 * |w|^2``.

    The hinge's corner is rounded over a width that shrinks until its effect is below ``tolerance``
    of the objective; Newton steps then need few passes over the rows, where gradient methods stall
    at the corner.  From the slopes at ``w``, :meth:`propose` makes steps of several dampings, and from
    their losses :meth:`choose` takes the best.
    """

    DAMPINGS = 10.0 ** np.arange(-8, 5)

    def __init__(self, features: int, reg_param: float, rows: int, tolerance: float = 0.005) -> None:
        self.penalty, self.rows, self.tolerance = reg_param * np.append(np.ones(features), 0.0), rows, tolerance
        self.w, self.width, self.tried, self.done = np.zeros(features + 1), 4.0, None, False

    def propose(self, total: np.ndarray) -> None:
        if not np.isfinite(total).all():
            raise ValueError("features must be finite numbers")
        slope, curvature = total[0] / self.rows + self.penalty * self.w, total[1:] / self.rows + np.diag(self.penalty)
        steps = [np.linalg.solve(curvature + damping * np.eye(len(self.w)), slope) for damping in self.DAMPINGS]
        self.tried = self.w[:, None] - np.stack([*steps, np.zeros(len(self.w))], axis=1)  # the last is no step

    def choose(self, total: np.ndarray) -> None:
        value = total / self.rows + self.penalty @ self.tried**2 / 2.0
        best = int(value.argmin())
        self.w = self.tried[:, best]
        if value[-1] - value[best] <= 0.1 * self.tolerance * value[best]:
            self.done = self.width / 2.0 <= self.tolerance * value[best] or self.width < 1e-9
            self.width /= 4.0


def train_svm_newton(
    train: DataFrame, features: str = "features", label: str = "label", reg_param: float = DEFAULT_REG_PARAM,
    tolerance: float = 0.005, rows_per_partition: int = 100_000,
) -> tuple[list[float], float]:
    """Weights and intercept of the linear SVM, found by a :class:`HingeSearch`.

    A pass sums slope and curvature per partition, whose size depends on the number of features
    only.  Features should be of similar scale, and both classes present; one that is not a finite
    number raises ``ValueError``.
    """
    data, m, d = _matrices(train, features, label, rows_per_partition)
    search, (slopes, losses) = HingeSearch(d, reg_param, m, tolerance), rounded_hinge()
    try:
        while not search.done:
            search.propose(data.map(lambda block, w=search.w, width=search.width: slopes(*block, w, width)).treeReduce(np.add))
            search.choose(data.map(lambda block, tried=search.tried, width=search.width: losses(*block, tried, width)).treeReduce(np.add))
        return search.w[:-1].tolist(), float(search.w[-1])
    finally:
        data.unpersist()


@dataclass(frozen=True)
class StandardizedModel:
    """A linear model over ``(x - mean) * scale``; ``scale`` is 0 for features that do not vary."""

    mean: list[float]
    scale: list[float]
    weights: list[float]
    intercept: float

    def unscaled(self) -> tuple[list[float], float]:
        """Weights and intercept that give the same scores for features as they are."""
        weights = np.array(self.weights) * np.array(self.scale)
        return weights.tolist(), float(self.intercept - weights @ np.array(self.mean))


def train_standardized_svm(
    train: DataFrame, features: str = "features", label: str = "label", reg_param: float = DEFAULT_REG_PARAM,
) -> StandardizedModel | None:
    """Linear SVM with an unpenalised intercept on features with mean 0 and deviation 1 over ``train``.

    None when ``train`` lacks a class.
    """
    moments = Summarizer.metrics("mean", "std").summary(array_to_vector(F.col(features)))
    known = train.agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg"), moments.alias("m")
    ).select("pos", "neg", vector_to_array("m.mean").alias("mean"), vector_to_array("m.std").alias("std")).first()
    if not known["pos"] or not known["neg"]:
        return None
    mean, std = np.array(known["mean"]), np.array(known["std"])
    varies = std > 1e-9 * np.abs(mean)  # less is rounding
    scale = np.where(varies, 1.0 / np.where(varies, std, 1.0), 0.0).tolist()
    centred = F.zip_with(F.col(features), F.lit(mean.tolist()), lambda x, m: x - m)
    scaled = train.select(F.zip_with(centred, F.lit(scale), lambda x, s: x * s).alias("x"), F.col(label).alias("label"))
    weights, intercept = train_svm_newton(scaled, "x", "label", reg_param)
    return StandardizedModel(mean.tolist(), scale, weights, intercept)


def score_standardized(df: DataFrame, model: StandardizedModel | None, features: str = "features") -> DataFrame:
    """Adds ``score`` = ``w . x + b`` over standardized features; null without a model."""
    if model is None:
        return df.withColumn("score", F.lit(None).cast("double"))
    weights, intercept = model.unscaled()
    return df.withColumn("score", dot(features, weights) + F.lit(intercept))


def hinge_objective(df: DataFrame, weights: list[float], features: str = "features", label: str = "label",
                    reg_param: float = DEFAULT_REG_PARAM) -> float:
    """Mean hinge loss plus ``reg_param / 2 * |w|^2`` of ``weights`` over ``df``."""
    y = F.col(label).cast("double") * 2.0 - 1.0
    loss = df.agg(F.avg(F.greatest(F.lit(0.0), 1.0 - y * dot(features, weights)))).first()[0] or 0.0
    return float(loss) + reg_param / 2.0 * float(np.dot(weights, weights))


def weights_frame(spark: SparkSession, weights: list[float]) -> DataFrame:
    """Weights as rows ``(position, weight)``."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "position int, weight double")


def score_margin(df: DataFrame, weights: list[float], features: str = "features") -> DataFrame:
    """Adds ``score`` = the raw margin ``w . x`` (threshold cleared: not a class, not a probability)."""
    return df.withColumn("score", dot(features, weights))


# ---------------------------------------------------------------- evaluation


def _class_counts(label: str):
    pos = F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos")
    neg = F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("neg")
    return pos, neg


def _auc_from_groups(groups: DataFrame, below: str) -> DataFrame:
    """AUC from per-group class counts and the negatives ranked strictly below each group.

    A positive beats every negative below its group and ties half the negatives in it.
    """
    agg = groups.agg(
        F.sum(F.col("pos") * (F.col(below) + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    p = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    auc = F.when((p > 0) & (n > 0), F.col("_num") / (p.cast("double") * n.cast("double")))
    return agg.select(auc.alias("auc"), p.alias("positives"), n.alias("negatives"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve; a tied positive-negative pair counts one half.

    Rows are first reduced to one per distinct score (so a hot score costs nothing), then a
    range-partitioned running total gives the negatives below each score.  One row:
    ``auc`` (null when a class is empty), ``positives``, ``negatives``.
    """
    per_score = (
        scored.filter(F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0))
        .groupBy(F.col(score).cast("double").alias("_score"))
        .agg(*_class_counts(label))
    )
    cum = running_totals(per_score, ["_score"], {"_cum_neg": F.col("neg")})
    return _auc_from_groups(cum.withColumn("_below", F.col("_cum_neg") - F.col("neg")), "_below")


def roc_areas(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """:func:`roc_auc` of each group: ``(<groups>, auc, positives, negatives)``.

    All groups share one running total, less what comes before each, so a large one is not sorted in one task.
    """
    per_score = scored.filter(F.col(label).isin(0.0, 1.0)).groupBy(*groups, F.col(score).cast("double").alias("_score")).agg(*_class_counts(label))
    before = F.col("_cum_neg") - F.col("neg")
    sums = running_totals(per_score, [*groups, "_score"], {"_cum_neg": F.col("neg")}).groupBy(*groups).agg(
        F.sum(F.col("pos") * (before + 0.5 * F.col("neg"))).alias("_num"), F.min(before).alias("_start"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.count_if(F.col("_score").isNull()).alias("_unscored"))
    share = F.col("_num") / F.col("positives") - F.col("_start")
    known = (F.col("positives") > 0) & (F.col("negatives") > 0) & (F.col("_unscored") == 0)
    return sums.select(*groups, F.when(known, share / F.col("negatives")).alias("auc"), "positives", "negatives")


def placements(scored: DataFrame, key: str, scores: list[str], label: str = "label") -> DataFrame:
    """``(key, label, placements array)``: per score column, the share of the other class that the row is on the right side of.

    For a positive row these are the negatives that score lower, for a negative one the positives
    that score higher; ties count half.  Their mean over either class is the ROC area.  Null where the
    score is null or the other class is empty.  ``key`` must be unique.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("at"), F.col(name).cast("double").alias("score")) for i, name in enumerate(scores)])
    rows = scored.filter(F.col(label).isin(0.0, 1.0)).select(key, F.col(label).alias("label"), F.explode(pairs).alias("s")).select(key, "label", "s.at", "s.score")
    per_score = rows.where("score IS NOT NULL").groupBy("at", "score").agg(*_class_counts("label"))
    cum = running_totals(per_score, ["at", "score"], {"_pos": F.col("pos"), "_neg": F.col("neg")})
    ends = cum.groupBy("at").agg(F.max("_pos").alias("_last"), F.min(F.col("_neg") - F.col("neg")).alias("_first"), F.sum("pos").alias("_n_pos"), F.sum("neg").alias("_n_neg"))
    right = F.when(F.col("label") == 1.0, (F.col("_neg") - F.col("_first") - F.col("neg") / 2) / F.nullif("_n_neg", F.lit(0))).otherwise(
        (F.col("_last") - F.col("_pos") + F.col("pos") / 2) / F.nullif("_n_pos", F.lit(0)))
    placed = rows.join(cum.join(F.broadcast(ends), "at"), ["at", "score"], "left").select(key, "label", "at", right.alias("placement"))
    each = [F.max(F.when(F.col("at") == i, F.col("placement"))) for i in range(len(scores))]
    return placed.groupBy(key, "label").agg(F.array(*each).alias("placements"))


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label", num_bins: int = 1000,
                   accuracy: int = 100_000) -> DataFrame:
    """Approximate ROC area through at most ``num_bins`` points.

    Bin edges are approximate quantiles of the scores (a bounded list of ``num_bins - 1``
    values brought to the driver); rows are bucketed on the JVM and reduced to per-bin
    class counts, so the final cumulative pass runs over at most ``num_bins`` rows.
    """
    rows = scored.filter(F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0)).select(
        F.col(score).cast("double").alias("_score"), F.col(label).alias(label)
    )
    probs = [i / num_bins for i in range(1, num_bins)]
    edges = rows.agg(F.percentile_approx("_score", probs, accuracy).alias("e")).first()["e"] or []
    splits = [-math.inf] + sorted({float(e) for e in edges if e is not None and math.isfinite(e)}) + [math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin", handleInvalid="keep").transform(rows)
    per_bin = binned.groupBy("_bin").agg(*_class_counts(label))
    below_w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("neg").over(below_w), F.lit(0)))
    return _auc_from_groups(per_bin, "_below")


# ---------------------------------------------------------------- expected results as DuckDB SQL


BASELINE_VECTORS_SQL = f"""
SELECT subject_id, icustay_id, label,
       [gender_code, CAST(age_years AS DOUBLE), CAST(sapsii AS DOUBLE)] AS features
FROM ({BASELINE_COHORT_SQL}) WHERE gender_code IS NOT NULL AND sapsii IS NOT NULL
"""

ROC_AUC_SQL = f"""
WITH c AS (SELECT CAST(sapsii AS DOUBLE) AS s, label FROM ({BASELINE_COHORT_SQL}) WHERE sapsii IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS num
  FROM (SELECT s FROM c WHERE label = 1.0) p, (SELECT s FROM c WHERE label = 0.0) n),
k AS (SELECT count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives FROM c)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS auc,
       positives, negatives
FROM pairs, k
"""


def attach_labels_sql(hours: int = 24) -> str:
    return f"""
SELECT w.hadm_id, r.subject_id, r.label, count(*) AS n_notes
FROM ({notes_in_window_sql(hours)}) w JOIN ({REBALANCE_SQL}) r ON w.hadm_id = r.hadm_id
GROUP BY w.hadm_id, r.subject_id, r.label
"""


ATTACH_LABELS_SQL = attach_labels_sql(24)

JOIN_FEATURE_SETS_SQL = f"""
SELECT a.hadm_id, a.subject_id, c.icustay_id, a.label, c.gender_code, c.age, c.sapsii
FROM ({ATTACH_LABELS_SQL}) a JOIN ({BASELINE_COHORT_SQL}) c ON a.subject_id = c.subject_id
"""

COHORT_CLASS_COUNTS_SQL = f"""
WITH a AS (
  SELECT label, CASE WHEN {unit_draw_sql('split', 'hadm_id')} < 0.7 THEN 'train' ELSE 'test' END AS side
  FROM ({ATTACH_LABELS_SQL}))
SELECT s.split,
       count(a.label) FILTER (WHERE a.label = 1.0) AS dead,
       count(a.label) FILTER (WHERE a.label = 0.0) AS alive
FROM (VALUES ('all'), ('train'), ('test')) s(split)
LEFT JOIN a ON s.split = 'all' OR s.split = a.side
GROUP BY s.split
"""

HORIZON_WINDOW_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT {h} AS hours, count(*) AS notes, count(DISTINCT w.hadm_id) AS admissions,
       count(DISTINCT w.hadm_id) FILTER (WHERE a.deathtime IS NOT NULL) AS dead_admissions
FROM ({notes_in_window_sql(h)}) w LEFT JOIN admissions a ON w.hadm_id = a.hadm_id
"""
    for h in (6, 12, 24, 48)
)
