"""Physical plans: no Python in the hot path, no Cartesian products, pruned note scans."""

import os

import pytest

from icurisk.plans import jobs

LAZY_JOBS = [
    "notes_in_window", "group_tfidf", "top_terms", "term_frequency", "corpus_term_counts",
    "attach_labels", "join_feature_sets", "baseline_cohort", "first_stay", "charted_before",
    "reassemble_records", "read_note_dump", "validate_clinical_tables", "approx_distinct_terms",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_note_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.group_sizes(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<hadm_id:bigint>" in scan
    assert "PushedFilters: [IsNotNull(hadm_id)]" in scan


def test_horizon_counts_scan_notes_once(spark, data_dir):
    plan = _plan(jobs.horizon_window_counts(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "noteevents" in line]
    assert len(scans) == 1
