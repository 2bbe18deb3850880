"""Survival after entering intensive care: curves by severity, and the effect of sex, age and severity.

Time is counted in whole days.  All sums over the patients at risk are therefore running sums
over one row per day of follow-up, however many patients there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from icurisk.functions.clinical import encode_gender
from icurisk.operators.cohort import ADULTS_SQL

BANDS = (0, 30, 40, 50)  # lowest severity score of each band
OLDEST = 90.0  # birth dates of the very old are shifted, so their ages above this are unknown
COVARIATES = ("gender", "age", "sapsii")
NEWTON_STEPS = 50


def follow_up(adults: DataFrame, admissions: DataFrame) -> DataFrame:
    """``(subject_id, day, died, gender, age, sapsii)``: one row per adult patient.

    ``adults`` are the patients' scored records at their youngest age; the highest severity counts.
    ``day`` is the last day on which the patient was observed, from ICU entry to death or to the end
    of follow-up, the latest discharge in ``admissions``.  Patients without a severity score or who
    died before they entered are left out.
    """
    patients = adults.groupBy("subject_id").agg(
        F.min(F.to_date("intime")).alias("entry"), F.max("sapsii").alias("sapsii"), F.max(F.to_date("dod")).alias("dod"),
        F.max(encode_gender("gender")).alias("gender"), F.max("age").alias("age"))
    end = admissions.agg(F.max(F.to_date("dischtime")).alias("end"))  # one row
    seen = patients.where("sapsii IS NOT NULL").join(F.broadcast(end)).withColumn("died", F.coalesce(F.col("dod") <= F.col("end"), F.lit(False)))
    day = F.datediff(F.when(F.col("died"), F.col("dod")).otherwise(F.col("end")), F.col("entry"))
    return seen.select("subject_id", day.alias("day"), "died", "gender", "age", "sapsii").where("day >= 0")


def _from_day_on() -> Window:
    """All later days and the same one.  The rows are days, so one task holds them."""
    return Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _log_rank(days: DataFrame, count: int) -> float | None:
    """Log-rank statistic of ``count`` groups from ``days(at_risk array, deaths array)``; null if they cannot differ."""
    n, d = (F.aggregate(c, F.lit(0.0), lambda total, v: total + v) for c in ("at_risk", "deaths"))
    known = days.select("at_risk", "deaths", n.alias("n"), d.alias("d")).where("d > 0")
    share = [F.get("at_risk", F.lit(i)) / F.col("n") for i in range(count)]
    spread = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(0.0)
    sums = known.agg(
        F.array(*[F.sum(F.get("at_risk", F.lit(i))) for i in range(count)]).alias("seen"),
        F.array(*[F.sum(F.get("deaths", F.lit(i)) - F.col("d") * share[i]) for i in range(count)]).alias("excess"),
        F.array(*[F.sum(spread * share[i] * (float(i == j) - share[j])) for i in range(count) for j in range(count)]).alias("variance"),
    ).first()
    used = [i for i in range(count) if sums["seen"][i]]
    if len(used) < 2:
        return None
    excess = np.array(sums["excess"], dtype=float)[used]
    variance = np.array(sums["variance"], dtype=float).reshape(count, count)[np.ix_(used, used)]
    if np.abs(variance).max() < 1e-12:
        return None
    return float(excess @ np.linalg.pinv(variance, rcond=1e-10, hermitian=True) @ excess)


def survival_curves(patients: DataFrame) -> DataFrame:
    """``(band, day, at_risk, deaths, survival, chi_square)`` for each day with deaths in a severity band.

    ``survival`` is the product-limit estimate after that day.  ``chi_square`` is the log-rank
    statistic over all bands with patients at risk, equal in every row.
    """
    floors = F.array(*map(F.lit, BANDS))
    band = F.size(F.filter(floors, lambda low: (low <= F.col("sapsii")) | (low == BANDS[0])))
    each = patients.select("day", "died", band.alias("band")).groupBy("day").agg(
        F.array(*[F.count_if(F.col("band") == i + 1) for i in range(len(BANDS))]).alias("n"),
        F.array(*[F.count_if((F.col("band") == i + 1) & F.col("died")) for i in range(len(BANDS))]).alias("deaths"))
    at_risk = F.array(*[F.sum(F.get("n", F.lit(i))).over(_from_day_on()) for i in range(len(BANDS))])
    days = each.select("day", at_risk.alias("at_risk"), "deaths").persist()
    try:
        chi_square = F.lit(_log_rank(days, len(BANDS))).cast("double")
        rows = days.select("day", F.explode(F.arrays_zip(floors.alias("band"), "at_risk", "deaths")).alias("b")).select(
            F.col("b.band").alias("band"), "day", F.col("b.at_risk").alias("at_risk"), F.col("b.deaths").alias("deaths")).where("deaths > 0").checkpoint()
    finally:
        days.unpersist()
    so_far = Window.partitionBy("band").orderBy("day")
    # Only the last day can leave nobody; its logarithm would be minus infinity.
    kept = F.sum(F.when(F.col("deaths") < F.col("at_risk"), F.log((F.col("at_risk") - F.col("deaths")) / F.col("at_risk"))).otherwise(0.0)).over(so_far)
    return rows.select("band", "day", "at_risk", "deaths", F.when(F.col("deaths") == F.col("at_risk"), 0.0).otherwise(F.exp(kept)).alias("survival"),
                       chi_square.alias("chi_square"))


def _partial_likelihood(patients: DataFrame, weights: list[float]) -> Row:
    """Log partial likelihood at ``weights``, its gradient and the information matrix.

    ``patients`` hold ``(day, died, x array)``.  On a day with d deaths, each of them meets the
    patients at risk less 0 to d - 1 parts in d of those dying that day (Efron's rule).
    """
    size = range(len(weights))
    x = [F.get("x", F.lit(i)) for i in size]
    linear = F.aggregate(F.zip_with("x", F.lit(weights), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    parts = {"w": F.col("w"), **{f"w{i}": F.col("w") * x[i] for i in size}, **{f"w{i}_{j}": F.col("w") * x[i] * x[j] for i in size for j in size if j >= i}}
    per_day = patients.withColumn("linear", linear).withColumn("w", F.exp("linear")).groupBy("day").agg(
        F.count_if("died").alias("d"), F.sum(F.when(F.col("died"), F.col("linear"))).alias("linear"),
        *[F.sum(F.when(F.col("died"), x[i])).alias(f"x{i}") for i in size],
        *[F.sum(part).alias(f"all_{name}") for name, part in parts.items()],
        *[F.sum(F.when(F.col("died"), part)).alias(f"dying_{name}") for name, part in parts.items()])
    at_risk = per_day.select("d", "linear", "day", *[f"x{i}" for i in size], *[f"dying_{name}" for name in parts],
                             *[F.sum(f"all_{name}").over(_from_day_on()).alias(f"risk_{name}") for name in parts]).where("d > 0")
    each = at_risk.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("d") - 1)))
    left = {name: F.col(f"risk_{name}") - F.col("turn") / F.col("d") * F.col(f"dying_{name}") for name in parts}
    first = F.col("turn") == 0
    mean = [left[f"w{i}"] / left["w"] for i in size]
    return each.agg(
        (F.sum(F.when(first, F.col("linear"))) - F.sum(F.log(left["w"]))).alias("likelihood"),
        F.array(*[F.sum(F.when(first, F.col(f"x{i}"))) - F.sum(mean[i]) for i in size]).alias("gradient"),
        F.array(*[F.sum(left[f"w{min(i, j)}_{max(i, j)}"] / left["w"] - mean[i] * mean[j]) for i in size for j in size]).alias("information"),
    ).first()


def fit_hazards(patients: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients that maximise the partial likelihood of ``(day, died, x array)``, and the inverse information there.

    None where no unique finite maximum exists: without deaths, with covariates that depend on each
    other, or where a combination of them orders all deaths perfectly.
    """
    size = patients.select(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    moments = patients.agg(*[f(F.get("x", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if not all(moments[size:]):
        return None
    mean, scale = np.array(moments[:size]), np.array(moments[size:])
    scaled = patients.select("day", "died", F.zip_with(F.zip_with("x", F.lit(mean.tolist()), lambda a, m: a - m), F.lit(scale.tolist()), lambda a, s: a / s).alias("x")).persist()
    try:
        weights = np.zeros(size)
        now = _partial_likelihood(scaled, weights.tolist())
        if now["likelihood"] is None:
            return None
        least = 1e-7 * np.linalg.eigvalsh(np.reshape(now["information"], (size, size)))[-1]
        for _ in range(NEWTON_STEPS):
            information = np.reshape(now["information"], (size, size))
            if np.linalg.eigvalsh(information)[0] <= least:
                return None
            step = np.linalg.solve(information, now["gradient"])
            if np.abs(step).max() < 1e-9:
                return weights / scale, np.linalg.inv(information) / np.outer(scale, scale)
            after = _partial_likelihood(scaled, (weights + step).tolist())
            while not after["likelihood"] >= now["likelihood"] - 1e-9 * abs(now["likelihood"]):
                step = step / 2
                after = _partial_likelihood(scaled, (weights + step).tolist())
            weights, now = weights + step, after
        return None
    finally:
        scaled.unpersist()


def hazard_model(patients: DataFrame) -> DataFrame:
    """``(covariate, coefficient, standard_error, hazard_ratio, n_patients, n_deaths)`` for sex, age and severity.

    Patients of unknown sex are left out.  The learned columns are null where no unique finite
    maximum exists.
    """
    known = patients.where("gender IS NOT NULL")
    covariates = known.select("day", "died", F.array(
        F.col("gender"), F.least("age", F.lit(OLDEST)), F.col("sapsii").cast("double")).alias("x")).persist()
    try:
        counts = covariates.agg(F.count(F.lit(1)).alias("n"), F.count_if("died").alias("deaths")).first()
        fitted = fit_hazards(covariates)
    finally:
        covariates.unpersist()
    rows = []
    for i, name in enumerate(COVARIATES):
        learned = (None, None, None)
        if fitted is not None:
            learned = (float(fitted[0][i]), float(np.sqrt(fitted[1][i, i])), float(np.exp(fitted[0][i])))
        rows.append((name, *learned, counts["n"], counts["deaths"]))
    return patients.sparkSession.createDataFrame(
        rows, "covariate string, coefficient double, standard_error double, hazard_ratio double, n_patients bigint, n_deaths bigint")


# ---------------------------------------------------------------- expected results as DuckDB SQL


FOLLOW_UP_SQL = f"""
SELECT subject_id, date_diff('day', entry, CASE WHEN died THEN dod ELSE last END) AS day, died, gender, age, sapsii
FROM (
  SELECT *, coalesce(dod <= last, false) AS died
  FROM (SELECT subject_id, min(CAST(intime AS DATE)) AS entry, max(sapsii) AS sapsii, max(CAST(dod AS DATE)) AS dod,
               max(CASE WHEN gender IS NULL THEN NULL WHEN gender = 'M' THEN 0.0 ELSE 1.0 END) AS gender, max(age) AS age
        FROM ({ADULTS_SQL}) GROUP BY subject_id),
       (SELECT max(CAST(dischtime AS DATE)) AS last FROM admissions)
  WHERE sapsii IS NOT NULL)
WHERE date_diff('day', entry, CASE WHEN died THEN dod ELSE last END) >= 0
"""

# Without the log-rank statistic, which needs a matrix inverse.
SURVIVAL_CURVES_SQL = f"""
WITH p AS (
  SELECT CASE WHEN sapsii < 30 THEN 0 WHEN sapsii < 40 THEN 30 WHEN sapsii < 50 THEN 40 ELSE 50 END AS band, day, died
  FROM ({FOLLOW_UP_SQL})),
d AS (SELECT band, day, count(*) AS deaths FROM p WHERE died GROUP BY band, day),
r AS (
  SELECT d.band, d.day, d.deaths, count(*) AS at_risk FROM d JOIN p ON p.band = d.band AND p.day >= d.day
  GROUP BY d.band, d.day, d.deaths)
SELECT band, day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY band ORDER BY day) AS survival
FROM r
"""
