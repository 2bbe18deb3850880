"""Cross-validation of the standardized SVM: every fold and penalty trained in the same passes over the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from icurisk.functions.sampling import unit_draw
from icurisk.operators.classify import HingeSearch, StandardizedModel, roc_areas, rounded_hinge
from icurisk.session import ensure_checkpoint_dir

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # features, labels -1 or 1, folds


def fold_of(key: str, folds: int = 10) -> Column:
    """The fold of ``key``, from 0; all rows of one key share it."""
    return F.floor(unit_draw("fold", key) * folds).cast("int")


def _blocks(rows: DataFrame, rows_per_partition: int) -> RDD:
    def stack(part: Iterator[Row]) -> Iterator[Block]:
        held = list(part)
        if held:
            yield np.array([r["features"] for r in held], dtype=float), np.array([2.0 * r["label"] - 1.0 for r in held]), np.array([r["fold"] for r in held])

    parts = max(1, math.ceil(rows.count() / rows_per_partition))
    return rows.select("features", "label", "fold").repartition(parts).rdd.mapPartitions(stack).persist(StorageLevel.MEMORY_AND_DISK)


def _moments(data: RDD, folds: int) -> np.ndarray:
    """Per fold, over the rows of all others: number, positives, mean and standard deviation of each feature."""

    def sums(block: Block, middle: np.ndarray | float) -> np.ndarray:
        x, y, fold = block
        x = x - middle
        own = [fold == f for f in range(folds)]
        return np.stack([np.stack([np.full(x.shape[1], o.sum()), np.full(x.shape[1], (y[o] > 0).sum()), x[o].sum(axis=0), (x[o] ** 2).sum(axis=0)]) for o in own])

    first = data.map(lambda block: sums(block, 0.0)).treeReduce(np.add).sum(axis=0)
    middle = first[2] / first[0]  # near every fold's mean, so that little is lost when squares are subtracted
    own = data.map(lambda block: sums(block, middle)).treeReduce(np.add)
    n, positives, total, squares = np.moveaxis(own.sum(axis=0) - own, 1, 0)
    mean = total / np.maximum(n, 1)
    variance = np.maximum(squares - n * mean**2, 0.0) / np.maximum(n - 1, 1)
    return np.stack([n, positives, mean + middle, np.sqrt(variance)], axis=1)


def train_folds(rows: DataFrame, folds: int, penalties: tuple[float, ...] = PENALTIES, rows_per_partition: int = 100_000) -> dict[tuple[int, float], StandardizedModel]:
    """A standardized SVM for each fold of ``(features, label, fold)`` and each penalty, trained on the other folds' rows.

    Each equals a model trained by itself.  A fold whose other rows lack a class has none.
    """
    data = _blocks(rows, rows_per_partition)
    try:
        if data.isEmpty():
            return {}
        scaling, searches = {}, {}
        for fold, (n, positives, mean, std) in enumerate(_moments(data, folds)):
            if 0 < positives[0] < n[0]:
                varies = std > 1e-9 * np.abs(mean)
                scaling[fold] = mean, np.where(varies, 1.0 / np.where(varies, std, 1.0), 0.0)
                searches |= {(fold, penalty): HingeSearch(len(mean), penalty, int(n[0])) for penalty in penalties}

        def over_rows(loss: Callable, points: dict[tuple[int, float], tuple[np.ndarray, float]]) -> Iterator[np.ndarray]:
            """``loss`` at the point of each search over the rows that it learns from, all in one pass."""

            def measure(block: Block) -> np.ndarray:
                x, y, fold = block
                others = {f: ((x[fold != f] - scaling[f][0]) * scaling[f][1], y[fold != f]) for f in {f for f, _ in points}}
                return np.stack([loss(*others[f], *point) for (f, _), point in points.items()])

            return iter(data.map(measure).treeReduce(np.add))

        slopes, losses = rounded_hinge()
        while running := {key: search for key, search in searches.items() if not search.done}:
            for search, total in zip(running.values(), over_rows(slopes, {key: (s.w, s.width) for key, s in running.items()})):
                search.propose(total)
            for search, total in zip(running.values(), over_rows(losses, {key: (s.tried, s.width) for key, s in running.items()})):
                search.choose(total)
        return {(f, p): StandardizedModel(*map(np.ndarray.tolist, scaling[f]), s.w[:-1].tolist(), float(s.w[-1])) for (f, p), s in searches.items()}
    finally:
        data.unpersist()


def cross_validated_auc(vectors: DataFrame, key: str = "subject_id", penalties: tuple[float, ...] = PENALTIES, folds: int = 10) -> DataFrame:
    """``(penalty, fold, auc, mean_auc, n_train, n_test, n_test_positive)`` for each penalty and fold that has rows.

    ``vectors`` hold ``(key, label, features)``; all rows of a key are in one fold.  ``auc`` is null
    where the fold or the other rows lack a class.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("features", "label", fold_of(key, folds).alias("fold")).checkpoint()
    models = train_folds(rows, folds, penalties)
    plain = {at: model.unscaled() for at, model in models.items()}
    weights = F.array(*[F.array(*[F.lit([*plain[f, p][0], plain[f, p][1]] if (f, p) in plain else None).cast("array<double>") for p in penalties]) for f in range(folds)])
    own = F.explode(F.arrays_zip(F.array(*map(F.lit, penalties)).alias("penalty"), F.get(weights, F.col("fold")).alias("w")))
    product = F.zip_with(F.concat("features", F.array(F.lit(1.0))), "m.w", lambda x, w: x * w)
    scored = rows.select("fold", "label", "features", own.alias("m")).select(
        "fold", "label", "m.penalty", F.aggregate(product, F.lit(0.0), lambda total, v: total + v).alias("score"))
    areas = roc_areas(scored, ["penalty", "fold"])
    n_test = F.col("positives") + F.col("negatives")
    return areas.select(
        "penalty", "fold", "auc", F.avg("auc").over(Window.partitionBy("penalty")).alias("mean_auc"),
        (F.sum(n_test).over(Window.partitionBy("penalty")) - n_test).alias("n_train"), n_test.alias("n_test"), F.col("positives").alias("n_test_positive"))
