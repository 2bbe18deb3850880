"""The most similar survivors of each patient who died, for case-control studies.

Patients are compared by sex, age and severity.  Age counts in days and severity in points, so many
patients share a position; only the first few survivors of a position can ever be chosen.  Positions
are joined over a grid: each death looks at its own cell and the eight around it, and those that find
too few survivors near enough look again in a grid four times as coarse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icurisk.operators.cohort import BASELINE_COHORT_SQL
from icurisk.session import ensure_checkpoint_dir

DAYS = 365  # days a year, and so the weight of a severity point against a day
FINEST = 16  # days; width of a cell in the first grid
PLACE = ["gender", "x", "y"]


def _patients(cohort: DataFrame) -> DataFrame:
    """``(subject_id, died, gender, x, y)`` in whole units: days of age, and severity of equal weight."""
    return cohort.where("gender_code IS NOT NULL").groupBy("subject_id").agg(
        (F.max("label") == 1.0).alias("died"), F.max("gender_code").alias("gender"),
        F.round(F.max("age") * DAYS).cast("long").alias("x"), (F.max("sapsii").cast("long") * DAYS).alias("y")).where("y IS NOT NULL")


def _first(rows: DataFrame, by: list[str], order: list[str], count: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= count)


def matched_survivors(cohort: DataFrame, count: int = 4) -> DataFrame:
    """``(subject_id, rank, survivor_id, distance)``: the nearest ``count`` survivors of the same sex for each death.

    ``cohort`` holds ``(subject_id, label, gender_code, age, sapsii)``; of a patient's rows the highest
    severity counts, and patients without one or of unknown sex are left out.  Distances are in years of
    age or points of severity; equal ones go by the smaller ``survivor_id``.
    """
    ensure_checkpoint_dir(cohort.sparkSession)
    patients = _patients(cohort).checkpoint()
    survivors = _first(patients.where("NOT died"), PLACE, ["subject_id"], count).select(*PLACE, F.col("subject_id").alias("survivor_id")).checkpoint()
    waiting = patients.where("died").select(*PLACE).distinct()
    ends = patients.agg(*[f(c) for c in ("x", "y") for f in (F.min, F.max)]).first()
    extent = max(ends[1] - ends[0], ends[3] - ends[2]) if ends[0] is not None else 0
    width, found = FINEST, []
    while True:
        cell = [F.floor(F.col(c) / width).alias(f"cell_{c}") for c in ("x", "y")]
        steps = F.array(*map(F.lit, (-1, 0, 1)))
        looks = waiting.select(*PLACE, *cell, F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy")).select(
            *PLACE, (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"))
        placed = survivors.select("gender", *cell, F.col("x").alias("sx"), F.col("y").alias("sy"), "survivor_id")
        squared = (F.col("x") - F.col("sx")) * (F.col("x") - F.col("sx")) + (F.col("y") - F.col("sy")) * (F.col("y") - F.col("sy"))
        near = looks.join(placed, ["gender", "cell_x", "cell_y"]).select(*PLACE, "survivor_id", squared.alias("squared"))
        nearest = _first(near, PLACE, ["squared", "survivor_id"], count).checkpoint()
        if width > extent:  # every survivor has been looked at
            found.append(nearest)
            break
        # Whatever lies outside the nine cells is farther away than one width.
        sure = nearest.where(F.col("squared") <= width * width).groupBy(*PLACE).count().where(F.col("count") == count).select(*PLACE)
        found.append(nearest.join(sure, PLACE, "left_semi"))
        waiting = waiting.join(sure, PLACE, "left_anti").checkpoint()
        width *= 4
    chosen = found[0]
    for more in found[1:]:
        chosen = chosen.union(more)
    return patients.where("died").join(chosen, PLACE).select("subject_id", "rank", "survivor_id", (F.sqrt("squared") / DAYS).alias("distance"))


MATCHED_SURVIVORS_SQL = f"""
WITH p AS (
  SELECT subject_id, max(label) AS label, max(gender_code) AS gender, CAST(round(max(age) * 365) AS BIGINT) AS days, max(sapsii) AS sapsii
  FROM ({BASELINE_COHORT_SQL}) WHERE gender_code IS NOT NULL GROUP BY subject_id HAVING max(sapsii) IS NOT NULL),
d AS (
  SELECT a.subject_id, b.subject_id AS survivor_id, (a.days - b.days) ** 2 + (365 * (a.sapsii - b.sapsii)) ** 2 AS squared
  FROM p a JOIN p b ON a.gender = b.gender AND a.label = 1 AND b.label = 0)
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY squared, survivor_id) AS rank, survivor_id, sqrt(squared) / 365 AS distance
FROM d QUALIFY rank <= 4
"""
