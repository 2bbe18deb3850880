"""Whitening against a plain covariance and eigenvectors in one process."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from icurisk.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitened_vectors_match_plain_eigenvectors(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.7, 0.4]).astype(np.float32)
    odd = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5]
    vectors = [*good.tolist(), *good[:40].tolist(), *odd]
    got = whitening.whitened_components(table(spark, vectors), zero_point=1_000_000, components=4).toPandas()
    x = np.floor(64 * np.vstack((good, good[:40])).astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert set(got.vec_id) == set(range(340)) and (got.groupby("vec_id").component.apply(list).map(lambda c: c == [1, 2, 3, 4])).all()
    exact = [int(sum(int(d) ** 2 for d in n * row - sums)) for row in x]
    assert all(int(d) == exact[i] for i, d in zip(got.vec_id, got.deviation)) and set(got.n) == {n}
    centred = x - x.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / n)
    plain = (centred @ found[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    made = got.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(made * np.sign((made * plain).sum(axis=0)), plain, atol=1e-9)
    assert np.allclose(got.explained, (values[::-1] / values.sum())[got.component - 1], rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_vectors_without_variance_or_rows(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    same = whitening.whitened_components(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.explained is None and r.identity_error is None and r.deviation == 0 for r in same)
    line = whitening.whitened_components(table(spark, [[float(i), 1.0] for i in range(5)])).where("component = 2").collect()
    assert len(line) == 5 and all(r.whitened is None for r in line)
    assert whitening.whitened_components(table(spark, [None])).count() == 0
    assert whitening.whitened_components(table(spark, [[1.0]]).limit(0)).columns == [
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_large_values_keep_an_exact_deviation(spark):
    model = whitening.Whitening(10**9, np.array([0, 10**15]), 1.0, np.ones(2), np.eye(2))
    row = spark.createDataFrame([([5 * 10**8, -(10**9)],)], "v array<long>").select(whitening.deviation(F.col("v"), model).alias("d")).first()
    assert int(row.d) == (5 * 10**17) ** 2 + (10**18 + 10**15) ** 2


@pytest.mark.parametrize("values", [np.arange(1.0, 41), np.repeat([4.0, 2.0, 1.0, 1e-4], 10), 1 + 1e-9 * np.arange(40), np.zeros(40), np.r_[np.zeros(20), np.ones(20)]])
def test_eigenvectors_of_single_and_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    a = (turn * values) @ turn.T
    found, x = whitening.eigenvectors((a + a.T) / 2)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size + 1e-300
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13 and np.abs(a @ x - x * found).max() <= 1e-13 * size
