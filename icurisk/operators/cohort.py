"""Cohort selection: first ICU stays, observation windows, ages and the baseline cohort.

"First" and "youngest" keep ties: every row equal to the per-patient minimum survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.functions.clinical import age_at, encode_gender, event_label, hours_after
from icurisk.operators.text import NOTE_KEY

STAY_COLUMNS = ["row_id", "subject_id", "hadm_id", "icustay_id", "intime", "outtime"]
WINDOW_NOTE_COLUMNS = ["row_id", "subject_id", "hadm_id", "charttime", "category", "text"]
RECORD_COLUMNS = ["subject_id", "hadm_id", "icustay_id", "intime", "sapsii", "gender", "dod", "age"]


def _keep_minimum(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the minimum non-null ``value`` of their ``group``; ties kept.

    The minimum is a partial (map-side) aggregate, and rows are matched back on
    ``(group, value)``: even a group holding a large share of all rows is spread over the
    join by its values instead of being sorted inside one task.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    minima = rows.groupBy(group).agg(F.min(value).alias(value))
    return rows.join(minima, [group, value], "left_semi").select(*df.columns)


def first_stay(stays: DataFrame) -> DataFrame:
    """Each patient's stays at their earliest non-null ``intime``; ties kept."""
    return _keep_minimum(stays.select(*STAY_COLUMNS), "subject_id", "intime")


def still_in_unit(stays: DataFrame, hours: int = 24) -> DataFrame:
    """Stays still running after hour ``hours``: ``intime + H < outtime``, strictly."""
    return stays.filter(hours_after("intime", hours) < F.col("outtime"))


def charted_before(notes: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Pairs of notes and stays of the same admission with ``charttime < intime + H``.

    No lower bound: notes charted before ICU entry count.  Several stays of one admission
    pair with each of its notes.
    """
    n = notes.select("row_id", "hadm_id", "charttime").filter(
        F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull()
    )
    s = stays.select("icustay_id", "hadm_id", "intime").filter(
        F.col("hadm_id").isNotNull() & F.col("intime").isNotNull()
    )
    return (
        n.join(s, "hadm_id")
        .filter(F.col("charttime") < hours_after("intime", hours))
        .select("row_id", "icustay_id", "hadm_id", "charttime", "intime")
    )


def window_cutoffs(stays: DataFrame, hours: int = 24) -> DataFrame:
    """One row per admission: the latest ``intime + H`` among its first stays that last beyond H.

    A note qualifies for some such stay exactly when it was charted before this cutoff, so
    the note join below is a plain equi-join against a table with one row per admission.
    """
    return (
        still_in_unit(first_stay(stays), hours)
        .groupBy("hadm_id")
        .agg(F.max(hours_after("intime", hours)).alias("_cutoff"))
    )


def notes_in_window(notes: DataFrame, stays: DataFrame, hours: int = 24, cutoffs: DataFrame | None = None) -> DataFrame:
    """Notes charted before hour H of the first ICU stay, for first stays lasting beyond H.

    Each qualifying note row appears once however many tied first stays match it.  A
    ``note_key`` column on ``notes`` is carried through.  ``cutoffs`` may hold a
    precomputed :func:`window_cutoffs` table for the same stays and horizon.
    """
    cut = window_cutoffs(stays, hours) if cutoffs is None else cutoffs
    return (
        notes.filter(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
        .join(cut, "hadm_id")
        .filter(F.col("charttime") < F.col("_cutoff"))
        .select(*[c for c in [NOTE_KEY, *WINDOW_NOTE_COLUMNS] if c in notes.columns])
    )


def _charted_counts(notes: DataFrame) -> DataFrame:
    """Note rows counted per admission and charted time.

    Counting before the cutoffs are joined keeps an admission with very many notes out of
    any single task: the counts are combined map-side, and only they reach the join.
    """
    timed = notes.filter(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
    return timed.groupBy("hadm_id", "charttime").agg(F.count(F.lit(1)).alias("_n"))


def window_sizes(notes: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """How many notes :func:`notes_in_window` finds per admission: ``(hadm_id, n_notes)``."""
    return (
        _charted_counts(notes)
        .join(window_cutoffs(stays, hours), "hadm_id")
        .filter(F.col("charttime") < F.col("_cutoff"))
        .groupBy("hadm_id")
        .agg(F.sum("_n").alias("n_notes"))
    )


def horizon_cutoffs(stays: DataFrame, hours: list[int]) -> DataFrame:
    """Per admission, the :func:`window_cutoffs` value of each horizon (``_cut_<H>``, null
    when no first stay of the admission lasts beyond H)."""
    fs = first_stay(stays)
    return fs.groupBy("hadm_id").agg(
        *[
            F.max(F.when(hours_after("intime", h) < F.col("outtime"), hours_after("intime", h))).alias(f"_cut_{h}")
            for h in hours
        ]
    )


def horizon_window_counts(notes: DataFrame, stays: DataFrame, admissions: DataFrame, hours: list[int]) -> DataFrame:
    """Size of the notes window for several horizons in one pass over the notes.

    Notes are counted per admission and charted time, and the counts joined once to
    per-admission cutoffs for every horizon, so the note table is scanned once however many horizons are
    asked for.  One row per horizon: ``hours, notes, admissions, dead_admissions``.
    """
    cut = horizon_cutoffs(stays, hours)
    per_adm = _charted_counts(notes).join(cut, "hadm_id").groupBy("hadm_id").agg(
        *[F.sum(F.when(F.col("charttime") < F.col(f"_cut_{h}"), F.col("_n"))).alias(f"_n_{h}") for h in hours]
    )
    deaths = admissions.select("hadm_id", F.col("deathtime").isNotNull().alias("_dead"))
    flagged = per_adm.join(deaths, "hadm_id", "left")
    dead = F.coalesce(F.col("_dead"), F.lit(False))
    totals = flagged.agg(
        *[F.coalesce(F.sum(f"_n_{h}"), F.lit(0)).cast("bigint").alias(f"_notes_{h}") for h in hours],
        *[F.count_if(F.col(f"_n_{h}") > 0).alias(f"_adm_{h}") for h in hours],
        *[F.count_if((F.col(f"_n_{h}") > 0) & dead).alias(f"_dead_{h}") for h in hours],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(int(h)).alias("hours"),
                F.col(f"_notes_{h}").alias("notes"),
                F.col(f"_adm_{h}").alias("admissions"),
                F.col(f"_dead_{h}").alias("dead_admissions"),
            )
            for h in hours
        ]
    )
    return totals.select(F.inline(rows))


def severity_with_demographics(severity: DataFrame, patients: DataFrame) -> DataFrame:
    """Scored stays with the patient's gender, birth and death dates (inner join)."""
    p = patients.select("subject_id", "gender", "dob", "dod")
    return severity.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime", "sapsii").join(
        p, "subject_id"
    )


def with_age(scored: DataFrame, event: str = "intime", dob: str = "dob") -> DataFrame:
    return scored.withColumn("age", age_at(event, dob))


def youngest_record(scored_with_age: DataFrame) -> DataFrame:
    """Each patient's scored stays at their minimum non-null age; ties (same day) kept."""
    return _keep_minimum(scored_with_age, "subject_id", "age").select(*RECORD_COLUMNS)


def adults(records: DataFrame, min_age: float = 18.0) -> DataFrame:
    """Records with ``age > min_age``, strictly.  Apply after :func:`youngest_record`."""
    return records.filter(F.col("age") > F.lit(float(min_age)))


def baseline_cohort(severity: DataFrame, patients: DataFrame, min_age: float = 18.0) -> DataFrame:
    """Adult patients' youngest scored stays, labelled by any recorded death, features encoded."""
    recs = adults(youngest_record(with_age(severity_with_demographics(severity, patients))), min_age)
    return recs.select(
        "subject_id",
        "icustay_id",
        event_label("dod").alias("label"),
        encode_gender("gender").alias("gender_code"),
        "age",
        F.col("age").cast("int").alias("age_years"),
        "sapsii",
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each constant states what the operator of the same name returns, over views named after
# the clinical tables, with the standard horizon of 24 hours.


def _age_sql(event: str, dob: str) -> str:
    return f"date_diff('day', CAST({dob} AS DATE), CAST({event} AS DATE)) / 365.0"


AGE_AT_SQL = f"""
SELECT s.subject_id, s.icustay_id, {_age_sql('s.intime', 'p.dob')} AS age
FROM severity s JOIN patients p ON s.subject_id = p.subject_id
"""

SEVERITY_WITH_DEMOGRAPHICS_SQL = """
SELECT s.subject_id, s.hadm_id, s.icustay_id, s.intime, s.outtime, s.sapsii, p.gender, p.dob, p.dod
FROM severity s JOIN patients p ON s.subject_id = p.subject_id
"""

YOUNGEST_RECORD_SQL = f"""
SELECT * FROM (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, s.intime, s.sapsii, p.gender, p.dod,
         {_age_sql('s.intime', 'p.dob')} AS age
  FROM severity s JOIN patients p ON s.subject_id = p.subject_id)
WHERE age IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY subject_id)
"""

ADULTS_SQL = f"SELECT * FROM ({YOUNGEST_RECORD_SQL}) WHERE age > 18"

BASELINE_COHORT_SQL = f"""
SELECT subject_id, icustay_id,
       CASE WHEN dod IS NULL THEN 0.0 ELSE 1.0 END AS label,
       CASE WHEN gender IS NULL THEN NULL WHEN gender = 'M' THEN 0.0 ELSE 1.0 END AS gender_code,
       age, CAST(trunc(age) AS INTEGER) AS age_years, sapsii
FROM ({ADULTS_SQL})
"""

FIRST_STAY_SQL = """
SELECT row_id, subject_id, hadm_id, icustay_id, intime, outtime FROM icustays
WHERE intime IS NOT NULL AND subject_id IS NOT NULL
QUALIFY intime = min(intime) OVER (PARTITION BY subject_id)
"""

STILL_IN_UNIT_SQL = """
SELECT row_id, subject_id, hadm_id, icustay_id, intime, outtime FROM icustays
WHERE intime + INTERVAL 24 HOUR < outtime
"""

CHARTED_BEFORE_SQL = """
SELECT n.row_id, s.icustay_id, n.hadm_id, n.charttime, s.intime
FROM noteevents n JOIN icustays s ON n.hadm_id = s.hadm_id
WHERE n.charttime < s.intime + INTERVAL 24 HOUR
"""


def notes_in_window_sql(hours: int = 24) -> str:
    return f"""
SELECT n.row_id, n.subject_id, n.hadm_id, n.charttime, n.category, n.text
FROM noteevents n
WHERE n.hadm_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM ({FIRST_STAY_SQL}) f
  WHERE f.hadm_id = n.hadm_id
    AND n.charttime < f.intime + INTERVAL {int(hours)} HOUR
    AND f.intime + INTERVAL {int(hours)} HOUR < f.outtime)
"""


NOTES_IN_WINDOW_SQL = notes_in_window_sql(24)
