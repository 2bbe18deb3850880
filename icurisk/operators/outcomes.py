"""What sets admissions that ended in death apart: a cohort's first table, and topics by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.functions.clinical import age_at, micros_between
from icurisk.operators.cohort import FIRST_STAY_SQL, NOTES_IN_WINDOW_SQL, first_stay, window_sizes
from icurisk.operators.stats import exact_medians
from icurisk.session import ensure_checkpoint_dir

OUTCOMES = ("died", "survived", "all")
MEDIANS = ("age", "sapsii", "stay_hours", "notes")


def cohort_members(notes: DataFrame, stays: DataFrame, admissions: DataFrame, severity: DataFrame, patients: DataFrame,
                   hours: int = 24) -> DataFrame:
    """One row per admission with notes in the window: ``(died, sex, age, sapsii, stay_hours, notes)``.

    Length of stay is the longest and severity the highest of the admission's first stays, age
    is taken at their earliest entry.  ``sex`` is null unless it reads M or F.
    """
    scores = severity.groupBy("icustay_id").agg(F.max("sapsii").alias("sapsii"))
    per_admission = first_stay(stays).join(scores, "icustay_id", "left").groupBy("hadm_id").agg(
        F.min("intime").alias("intime"),
        F.max(micros_between("intime", "outtime")).alias("_micros"),
        F.max("sapsii").cast("double").alias("sapsii"),
    )
    sex = F.upper(F.trim("gender"))
    return (
        admissions.select("hadm_id", "subject_id", F.col("deathtime").isNotNull().alias("died"))
        .join(window_sizes(notes, stays, hours), "hadm_id")
        .join(per_admission, "hadm_id")
        .join(patients.select("subject_id", "gender", "dob"), "subject_id", "left")
        .select("died", F.when(sex.isin("M", "F"), sex).alias("sex"), age_at("intime", "dob").alias("age"), "sapsii",
                (F.col("_micros") / F.lit(3.6e9)).alias("stay_hours"), F.col("n_notes").cast("double").alias("notes"))
    )


def cohort_summary(members: DataFrame) -> DataFrame:
    """Three rows (died, survived, all) with admission counts by sex and exact medians, null without values."""
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    sided = members.withColumn("outcome", F.explode(F.array(F.when(F.col("died"), "died").otherwise("survived"), F.lit("all")))).checkpoint()
    counts = sided.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("sex") == "F").alias("female"), F.count_if(F.col("sex").isNull()).alias("sex_unknown"))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEDIANS])
    medians = exact_medians(sided.select("outcome", F.inline(measures)), ["outcome", "measure"], "value")
    wide = medians.groupBy("outcome").agg(*[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}") for m in MEDIANS])
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    zero = F.lit(0).cast("bigint")
    return every.join(counts, "outcome", "left").join(wide, "outcome", "left").select(
        "outcome", *[F.coalesce(c, zero).alias(c) for c in ("admissions", "female", "sex_unknown")], *[f"median_{m}" for m in MEDIANS])


def topic_outcomes(features: DataFrame, admissions: DataFrame, described: DataFrame) -> DataFrame:
    """Per topic its heaviest terms and its mean share in admissions that ended in death and in survival.

    A share is a feature over the sum of the admission's features; admissions whose features are
    all zero have none and are left out.
    """
    total = F.aggregate("features", F.lit(0.0), lambda a, x: a + x)
    shares = features.withColumn("_total", total).filter(F.col("_total") > 0).join(
        admissions.select("hadm_id", F.col("deathtime").isNotNull().alias("died")), "hadm_id"
    ).select("died", "_total", F.posexplode("features").alias("topic", "feature"))
    share, died = F.col("feature") / F.col("_total"), F.col("died")
    means = shares.groupBy("topic").agg(
        F.avg(F.when(died, share)).alias("share_died"), F.avg(F.when(~died, share)).alias("share_survived"),
        F.count_if(died).alias("n_died"), F.count_if(~died).alias("n_survived"))
    terms = described.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_terms"))
    zero = F.lit(0).cast("bigint")
    return terms.join(means, "topic", "left").select(
        "topic", F.col("_terms.term").alias("terms"), "share_died", "share_survived",
        F.coalesce("n_died", zero).alias("n_died"), F.coalesce("n_survived", zero).alias("n_survived"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

COHORT_SUMMARY_SQL = f"""
WITH w AS (SELECT hadm_id, count(*) AS notes FROM ({NOTES_IN_WINDOW_SQL}) GROUP BY hadm_id),
f AS (SELECT f.hadm_id, min(f.intime) AS intime, max(epoch_us(f.outtime) - epoch_us(f.intime)) / 3.6e9 AS stay_hours,
             max(s.sapsii) AS sapsii
      FROM ({FIRST_STAY_SQL}) f LEFT JOIN severity s ON s.icustay_id = f.icustay_id GROUP BY f.hadm_id),
m AS (SELECT a.deathtime IS NOT NULL AS died, upper(trim(p.gender)) AS sex, w.notes, f.stay_hours, f.sapsii,
             date_diff('day', CAST(p.dob AS DATE), CAST(f.intime AS DATE)) / 365.0 AS age
      FROM admissions a JOIN w ON w.hadm_id = a.hadm_id JOIN f ON f.hadm_id = a.hadm_id
      LEFT JOIN patients p ON p.subject_id = a.subject_id),
o AS (SELECT * FROM (VALUES ('died', true, false), ('survived', false, true), ('all', true, true)) v(outcome, dead, alive))
SELECT outcome, count(m.notes) AS admissions, count(*) FILTER (WHERE sex = 'F') AS female,
       count(*) FILTER (WHERE m.notes IS NOT NULL AND coalesce(sex, '') NOT IN ('M', 'F')) AS sex_unknown,
       median(age)::DOUBLE AS median_age, median(sapsii)::DOUBLE AS median_sapsii,
       median(stay_hours)::DOUBLE AS median_stay_hours, median(m.notes)::DOUBLE AS median_notes
FROM o LEFT JOIN m ON (m.died AND o.dead) OR (NOT m.died AND o.alive) GROUP BY outcome
"""
