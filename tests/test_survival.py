"""Survival curves, the log-rank statistic and the hazard model against plain computations."""

import os

import numpy as np
import pytest

import oracle
from icurisk.operators import survival
from icurisk.plans import jobs

COHORT = "subject_id long, day int, died boolean, gender double, age double, sapsii int"


@pytest.fixture(autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def made_up(n, seed, last=40):
    rng = np.random.default_rng(seed)
    age, score, sex = rng.uniform(20, 100, n).round(1), rng.integers(5, 80, n), rng.integers(0, 2, n)
    time = rng.exponential(30 / np.exp(0.02 * (np.minimum(age, 90) - 60) + 0.03 * (score - 40) - 0.3 * sex))
    return [(i, int(min(t, last)), bool(t < last and rng.random() < 0.8), float(s), float(a), int(p))
            for i, (t, s, a, p) in enumerate(zip(time, sex, age, score))]


def plain_curves(rows):
    band = lambda score: max([b for b in survival.BANDS if b <= score], default=0)
    curves, excess, variance = {}, np.zeros(4), np.zeros((4, 4))
    left = dict.fromkeys(survival.BANDS, 1.0)
    for day in sorted({r[1] for r in rows if r[2]}):
        n = np.array([sum(r[1] >= day and band(r[5]) == b for r in rows) for b in survival.BANDS], dtype=float)
        d = np.array([sum(r[1] == day and r[2] and band(r[5]) == b for r in rows) for b in survival.BANDS], dtype=float)
        for i, b in enumerate(survival.BANDS):
            if d[i]:
                left[b] *= 1 - d[i] / n[i]
                curves[b, day] = (int(n[i]), int(d[i]), left[b])
        share = n / n.sum()
        excess += d - d.sum() * share
        if n.sum() > 1:
            variance += d.sum() * (n.sum() - d.sum()) / (n.sum() - 1) * (np.diag(share) - np.outer(share, share))
    return curves, float(excess[1:] @ np.linalg.solve(variance[1:, 1:], excess[1:])) if np.linalg.matrix_rank(variance) == 3 else None


def test_curves_and_log_rank_match_a_plain_count(spark):
    rows = made_up(300, 1)
    got = survival.survival_curves(spark.createDataFrame(rows, COHORT)).collect()
    curves, chi_square = plain_curves(rows)
    assert {(r.band, r.day): (r.at_risk, r.deaths) for r in got} == {k: v[:2] for k, v in curves.items()}
    assert all(r.survival == pytest.approx(curves[r.band, r.day][2]) and r.chi_square == pytest.approx(chi_square) for r in got)


def test_two_groups_give_the_textbook_statistic(spark):
    """Times of 6-MP and placebo patients in remission (Freireich, 1963): the log-rank statistic is 16.79."""
    treated = [(6, 1)] * 3 + [(6, 0), (7, 1), (9, 0), (10, 1), (10, 0), (11, 0), (13, 1), (16, 1), (17, 0), (19, 0), (20, 0), (22, 1), (23, 1),
                              (25, 0), (32, 0), (32, 0), (34, 0), (35, 0)]
    placebo = [(t, 1) for t in (1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23)]
    rows = [(0, t, bool(d), 0.0, 50.0, 10) for t, d in treated] + [(0, t, bool(d), 0.0, 50.0, 45) for t, d in placebo]
    got = survival.survival_curves(spark.createDataFrame(rows, COHORT)).collect()
    assert got[0].chi_square == pytest.approx(16.79, abs=0.005)
    assert min(r.survival for r in got if r.band == 40) == 0 and {r.band for r in got} == {0, 40}
    # With Efron's rule the hazard ratio of the two groups is e^1.572.
    x = spark.createDataFrame([(r[1], r[2], [float(r[5] > 30)]) for r in rows], "day int, died boolean, x array<double>")
    weights, inverse = survival.fit_hazards(x)
    assert weights[0] == pytest.approx(1.572, abs=0.001) and inverse[0, 0] ** 0.5 == pytest.approx(0.412, abs=0.001)


def test_bands_that_cannot_be_compared(spark):
    alone = survival.survival_curves(spark.createDataFrame([(1, 3, True, 0.0, 50.0, 10), (2, 5, False, 0.0, 50.0, 12)], COHORT)).collect()
    assert [(r.day, r.at_risk, r.survival, r.chi_square) for r in alone] == [(3, 2, 0.5, None)]
    together = survival.survival_curves(spark.createDataFrame([(1, 3, True, 0.0, 50.0, 10), (2, 3, True, 0.0, 50.0, 60)], COHORT)).collect()
    assert [(r.survival, r.chi_square) for r in together] == [(0.0, None)] * 2
    assert survival.survival_curves(spark.createDataFrame([], COHORT)).count() == 0


def plain_hazards(rows):
    """Newton steps on the partial likelihood, one death at a time."""
    day, died = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([(r[3], min(r[4], 90.0), r[5]) for r in rows], dtype=float)
    mean, beta = x.mean(axis=0), np.zeros(3)
    x = x - mean
    for _ in range(30):
        gradient, information, w = np.zeros(3), np.zeros((3, 3)), np.exp(x @ beta)
        for t in np.unique(day[died]):
            now, risk = (day == t) & died, day >= t
            gradient += x[now].sum(axis=0)
            for turn in range(now.sum()):
                part = w * risk - turn / now.sum() * w * now
                m = part @ x / part.sum()
                gradient -= m
                information += (x.T * part) @ x / part.sum() - np.outer(m, m)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazards_match_a_plain_fit(spark):
    rows = made_up(250, 2)
    got = {r.covariate: r for r in survival.hazard_model(spark.createDataFrame([*rows, (999, 3, True, None, 50.0, 20)], COHORT)).collect()}
    beta, error = plain_hazards(rows)
    assert list(got) == ["gender", "age", "sapsii"] and {(r.n_patients, r.n_deaths) for r in got.values()} == {(250, sum(r[2] for r in rows))}
    for i, r in enumerate(got.values()):
        assert (r.coefficient, r.standard_error, r.hazard_ratio) == pytest.approx((beta[i], error[i], np.exp(beta[i])), rel=1e-6)


@pytest.mark.parametrize("rows", [
    [],
    [(i, i, False, float(i % 2), 40.0 + i, 10 + i * i % 7) for i in range(12)],  # nobody dies
    [(i, i, True, 1.0, 40.0 + i * i % 11, 10 + i * i % 7) for i in range(12)],  # one sex only
    [(i, i, True, float(i % 2), 80.0 - i, 10 + i * i % 7) for i in range(12)],  # the oldest always dies first
])
def test_hazards_without_a_finite_maximum_are_null(spark, rows):
    got = survival.hazard_model(spark.createDataFrame(rows, COHORT)).collect()
    assert len(got) == 3 and all(r.coefficient is r.standard_error is r.hazard_ratio is None and r.n_patients == len(rows) for r in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_match_expected_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables here")
    con = oracle.duck(folder)
    curves = jobs.survival_curves(spark, folder)
    got, want = oracle.rows_of_spark(curves.drop("chi_square")), oracle.rows_of_duck(con, survival.SURVIVAL_CURVES_SQL)
    assert got == want, oracle.diff(got, want)
    rows = [tuple(r) for r in con.execute(f"SELECT * FROM ({survival.FOLLOW_UP_SQL})").fetchall()]
    assert curves.first().chi_square == pytest.approx(plain_curves(rows)[1])
    beta, _ = plain_hazards([r for r in rows if r[3] is not None])
    assert [r.coefficient for r in jobs.hazard_model(spark, folder).collect()] == pytest.approx(list(beta), rel=1e-6)
