"""Class rebalancing, train/test splits and class counts with repeatable, key-hashed draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.functions.clinical import event_label
from icurisk.functions.sampling import DEFAULT_SEED, SAMPLE_SALT, SPLIT_SALT, unit_draw, unit_draw_sql


def _sampled_survivor(event: str, key: str, fraction: float, seed: int):
    return F.col(event).isNull() & (unit_draw(SAMPLE_SALT, key, seed) < F.lit(float(fraction)))


def event_labels(admissions: DataFrame, event: str = "deathtime") -> DataFrame:
    """Every admission with label 1.0 when ``event`` is recorded, else 0.0."""
    return admissions.select("hadm_id", "subject_id", event_label(event).alias("label"))


def downsample_class(
    admissions: DataFrame,
    event: str = "deathtime",
    key: str = "hadm_id",
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A repeatable ``fraction`` sample of the rows without ``event`` (label 0.0)."""
    return admissions.filter(_sampled_survivor(event, key, fraction, seed)).select(
        "hadm_id", "subject_id", F.lit(0.0).alias("label")
    )


def rebalance(
    admissions: DataFrame,
    event: str = "deathtime",
    key: str = "hadm_id",
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Every row with ``event`` plus the sampled survivors, in one filtered scan."""
    keep = F.col(event).isNotNull() | _sampled_survivor(event, key, fraction, seed)
    return admissions.filter(keep).select("hadm_id", "subject_id", event_label(event).alias("label"))


def split_side(key: str, train: float = 0.7, seed: int = DEFAULT_SEED):
    """'train' when the key's split draw is below ``train``, else 'test'."""
    return F.when(unit_draw(SPLIT_SALT, key, seed) < F.lit(float(train)), "train").otherwise("test")


def train_test_split(df: DataFrame, key: str = "hadm_id", train: float = 0.7, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test'); unstratified and independent of partitioning."""
    return df.withColumn("split", split_side(key, train, seed))


def class_counts(
    admissions: DataFrame,
    event: str = "deathtime",
    key: str = "hadm_id",
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row: ``dead`` (rows with ``event``) and ``alive`` (sampled survivors), one scan."""
    return admissions.agg(
        F.count_if(F.col(event).isNotNull()).alias("dead"),
        F.count_if(_sampled_survivor(event, key, fraction, seed)).alias("alive"),
    )


def cohort_class_counts(labelled: DataFrame, key: str = "hadm_id", train: float = 0.7, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class sizes of a labelled cohort overall and per split side (three rows)."""
    sided = labelled.withColumn("split", split_side(key, train, seed))
    dead = F.count_if(F.col("label") == 1.0).alias("dead")
    alive = F.count_if(F.col("label") == 0.0).alias("alive")
    per_side = sided.groupBy("split").agg(dead, alive)
    overall = labelled.agg(dead, alive).select(F.lit("all").alias("split"), "dead", "alive")
    sides = F.broadcast(
        labelled.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    )
    per_side = sides.join(per_side, "split", "left").select(
        "split", F.coalesce("dead", F.lit(0)).alias("dead"), F.coalesce("alive", F.lit(0)).alias("alive")
    )
    return overall.unionByName(per_side)


# ---------------------------------------------------------------- expected results as DuckDB SQL

EVENT_LABEL_SQL = """
SELECT hadm_id, subject_id, CASE WHEN deathtime IS NULL THEN 0.0 ELSE 1.0 END AS label FROM admissions
"""

DOWNSAMPLE_CLASS_SQL = f"""
SELECT hadm_id, subject_id, 0.0 AS label FROM admissions
WHERE deathtime IS NULL AND {unit_draw_sql('sample', 'hadm_id')} < 0.5
"""

REBALANCE_SQL = f"""
SELECT hadm_id, subject_id, CASE WHEN deathtime IS NULL THEN 0.0 ELSE 1.0 END AS label FROM admissions
WHERE deathtime IS NOT NULL OR {unit_draw_sql('sample', 'hadm_id')} < 0.5
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT hadm_id, subject_id, label,
       CASE WHEN {unit_draw_sql('split', 'hadm_id')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({REBALANCE_SQL})
"""

CLASS_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE deathtime IS NOT NULL) AS dead,
       count(*) FILTER (WHERE deathtime IS NULL AND {unit_draw_sql('sample', 'hadm_id')} < 0.5) AS alive
FROM admissions
"""
