"""Note curation and table validation.

Notes arrive more than once: re-delivered exact copies, and corrections that reuse the
``row_id`` with a later ``storetime``.  The curated table keeps one row per ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.sources.dump import READ_NOTE_DUMP_SQL
from icurisk.sources.sinks import latest_per_key
from icurisk.sources.tables import NOTE_COLUMNS

NOTE_KEY_COLUMNS = ["row_id"]
NOTE_VERSION = "storetime"
MAX_SAPSII = 163


def curate_notes(notes: DataFrame) -> DataFrame:
    """One row per ``row_id``: the version with the greatest ``storetime``, values unchanged."""
    return latest_per_key(notes.select(*NOTE_COLUMNS), NOTE_KEY_COLUMNS, NOTE_VERSION)


def _bare_text(text: str):
    """Digest of a text without white space and ``+`` signs; null for null and for nothing left."""
    bare = F.regexp_replace(text, r"(?U)[\s+]", "")
    return F.when(bare != "", F.sha2(bare.cast("binary"), 256))


def reconcile_note_exports(exported: DataFrame, notes: DataFrame) -> DataFrame:
    """Trace every exported record to its stored notes: ``(dump_file, line_no, status, matches, row_id)``.

    A note matches when patient, admission and text agree; exports wrap and pad texts, so white
    space and ``+`` do not count.  ``status`` is ``current`` when a matching version is the
    latest of its ``row_id``, ``outdated`` when only corrected ones match, else ``unmatched``.
    ``matches`` counts distinct ``row_id``; the smallest of the best status is reported.  Texts
    are compared by SHA-256, so only digests are shuffled.
    """
    where = ["subject_id", "hadm_id", "_text"]
    latest = notes.groupBy("row_id").agg(F.max(NOTE_VERSION).alias("_latest"))
    versions = notes.select("row_id", NOTE_VERSION, "subject_id", "hadm_id", _bare_text("text").alias("_text")).dropna(subset=where)
    current = ~F.coalesce(F.col("_latest") > F.col(NOTE_VERSION), F.lit(False))
    stored = versions.join(latest, "row_id").groupBy(*where).agg(
        F.count_distinct("row_id").alias("_matches"),
        F.min("row_id").alias("_any"),
        F.min(F.when(current, F.col("row_id"))).alias("_current"),
    )
    records = exported.select("dump_file", "line_no", "subject_id", "hadm_id", _bare_text("text").alias("_text"))
    status = F.when(F.col("_current").isNotNull(), "current").when(F.col("_any").isNotNull(), "outdated").otherwise("unmatched")
    return records.join(stored, where, "left").select(
        "dump_file", "line_no", status.alias("status"), F.coalesce("_matches", F.lit(0).cast("bigint")).alias("matches"),
        F.coalesce("_current", "_any").alias("row_id"))


def split_by_storetime(notes: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows stored before ``cutoff`` and rows stored at or after it."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    return notes.filter(F.col(NOTE_VERSION) < t), notes.filter(F.col(NOTE_VERSION) >= t)


def _violations(df: DataFrame, table: str, key: str, rules: dict[str, object]) -> DataFrame:
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("row_key"),
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def validate_clinical_tables(
    patients: DataFrame,
    admissions: DataFrame,
    icustays: DataFrame,
    severity: DataFrame,
    noteevents: DataFrame,
) -> DataFrame:
    """Every offending row and failed rule: ``(table_name, row_key, reason)``.

    One scan per table; each row yields one output row per rule it fails.
    """
    g = F.upper(F.trim(F.col("gender")))
    checks = [
        _violations(
            patients,
            "patients",
            "subject_id",
            {
                "gender_unknown": F.col("gender").isNull() | ~g.isin("M", "F"),
                "dob_missing": F.col("dob").isNull(),
            },
        ),
        _violations(
            admissions,
            "admissions",
            "hadm_id",
            {"dischtime_before_admittime": F.col("dischtime") < F.col("admittime")},
        ),
        _violations(
            icustays,
            "icustays",
            "row_id",
            {
                "intime_missing": F.col("intime").isNull(),
                "outtime_missing": F.col("outtime").isNull(),
                "outtime_not_after_intime": F.col("outtime") <= F.col("intime"),
            },
        ),
        _violations(
            severity,
            "severity",
            "icustay_id",
            {
                "sapsii_missing": F.col("sapsii").isNull(),
                "sapsii_out_of_range": (F.col("sapsii") < 0) | (F.col("sapsii") > MAX_SAPSII),
            },
        ),
        _violations(
            noteevents,
            "noteevents",
            "row_id",
            {
                "hadm_missing": F.col("hadm_id").isNull(),
                "charttime_missing": F.col("charttime").isNull(),
                "text_missing": F.col("text").isNull() | F.col("text").rlike(r"(?U)^\s*$"),
            },
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- expected results as DuckDB SQL

CURATE_NOTES_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, charttime, storetime, category, description, text
FROM noteevents QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY storetime DESC) = 1
"""

MERGE_NOTE_BATCH_SQL = """
WITH target AS (SELECT row_id, max(storetime) AS st FROM noteevents
                WHERE storetime < TIMESTAMP '2035-01-01 00:00:00' GROUP BY row_id),
batch AS (SELECT row_id, max(storetime) AS st FROM noteevents
          WHERE storetime >= TIMESTAMP '2035-01-01 00:00:00' GROUP BY row_id),
m AS (SELECT count(*) FILTER (WHERE t.row_id IS NULL) AS inserted,
             count(*) FILTER (WHERE t.row_id IS NOT NULL AND b.st > t.st) AS updated
      FROM batch b LEFT JOIN target t ON b.row_id = t.row_id)
SELECT inserted, updated, (SELECT count(*) FROM target) - updated AS unchanged_target FROM m
"""

VALIDATE_CLINICAL_TABLES_SQL = """
SELECT 'patients' AS table_name, subject_id AS row_key, 'gender_unknown' AS reason FROM patients
  WHERE gender IS NULL OR upper(trim(gender)) NOT IN ('M', 'F')
UNION ALL SELECT 'patients', subject_id, 'dob_missing' FROM patients WHERE dob IS NULL
UNION ALL SELECT 'admissions', hadm_id, 'dischtime_before_admittime' FROM admissions WHERE dischtime < admittime
UNION ALL SELECT 'icustays', row_id, 'intime_missing' FROM icustays WHERE intime IS NULL
UNION ALL SELECT 'icustays', row_id, 'outtime_missing' FROM icustays WHERE outtime IS NULL
UNION ALL SELECT 'icustays', row_id, 'outtime_not_after_intime' FROM icustays WHERE outtime <= intime
UNION ALL SELECT 'severity', icustay_id, 'sapsii_missing' FROM severity WHERE sapsii IS NULL
UNION ALL SELECT 'severity', icustay_id, 'sapsii_out_of_range' FROM severity WHERE sapsii < 0 OR sapsii > 163
UNION ALL SELECT 'noteevents', row_id, 'hadm_missing' FROM noteevents WHERE hadm_id IS NULL
UNION ALL SELECT 'noteevents', row_id, 'charttime_missing' FROM noteevents WHERE charttime IS NULL
UNION ALL SELECT 'noteevents', row_id, 'text_missing' FROM noteevents
  WHERE text IS NULL OR regexp_full_match(text, '[\\s\\p{Z}\\x{85}]*')
"""

_BARE_SQL = r"nullif(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}+]', '', 'g'), '')"

RECONCILE_NOTE_EXPORTS_SQL = f"""
WITH n AS (SELECT row_id, subject_id, hadm_id, {_BARE_SQL} AS bare,
                  storetime = max(storetime) OVER (PARTITION BY row_id) AS is_current FROM noteevents),
r AS (SELECT dump_file, line_no, subject_id, hadm_id, {_BARE_SQL} AS bare FROM ({READ_NOTE_DUMP_SQL}))
SELECT dump_file, line_no,
       CASE WHEN count(*) FILTER (WHERE is_current) > 0 THEN 'current'
            WHEN count(row_id) > 0 THEN 'outdated' ELSE 'unmatched' END AS status,
       count(DISTINCT row_id) AS matches,
       coalesce(min(row_id) FILTER (WHERE is_current), min(row_id)) AS row_id
FROM r LEFT JOIN n ON r.subject_id = n.subject_id AND r.hadm_id = n.hadm_id AND r.bare = n.bare
GROUP BY dump_file, line_no
"""
