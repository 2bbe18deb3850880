"""Each job against its DuckDB SQL stating the expected result, over the clinical tables and the odd tables."""

import os

import pytest

import oracle
from icurisk.operators import classify, cohort, curation, matching, occupancy, outcomes, phrases, sampling, text
from icurisk.plans import jobs
from icurisk.sources import dump, tables

CASES = {
    "age_at": cohort.AGE_AT_SQL,
    "adults": cohort.ADULTS_SQL,
    "event_label": sampling.EVENT_LABEL_SQL,
    "charted_before": cohort.CHARTED_BEFORE_SQL,
    "still_in_unit": cohort.STILL_IN_UNIT_SQL,
    "severity_with_demographics": cohort.SEVERITY_WITH_DEMOGRAPHICS_SQL,
    "first_stay": cohort.FIRST_STAY_SQL,
    "youngest_record": cohort.YOUNGEST_RECORD_SQL,
    "baseline_cohort": cohort.BASELINE_COHORT_SQL,
    "baseline_vectors": classify.BASELINE_VECTORS_SQL,
    "roc_auc": classify.ROC_AUC_SQL,
    "notes_in_window": cohort.NOTES_IN_WINDOW_SQL,
    "attach_labels": classify.ATTACH_LABELS_SQL,
    "join_feature_sets": classify.JOIN_FEATURE_SETS_SQL,
    "cohort_class_counts": classify.COHORT_CLASS_COUNTS_SQL,
    "horizon_window_counts": classify.HORIZON_WINDOW_COUNTS_SQL,
    "class_counts": sampling.CLASS_COUNTS_SQL,
    "downsample_class": sampling.DOWNSAMPLE_CLASS_SQL,
    "rebalance": sampling.REBALANCE_SQL,
    "train_test_split": sampling.TRAIN_TEST_SPLIT_SQL,
    "scoring_tokens": text.SCORING_TOKENS_SQL,
    "counting_tokens": text.COUNTING_TOKENS_SQL,
    "term_frequency": text.TERM_FREQUENCY_SQL,
    "group_doc_frequency": text.GROUP_DOC_FREQUENCY_SQL,
    "group_sizes": text.GROUP_SIZES_SQL,
    "remove_stopwords": text.REMOVE_STOPWORDS_SQL,
    "group_tfidf": text.GROUP_TFIDF_SQL,
    "top_terms": text.TOP_TERMS_SQL,
    "build_vocabulary": text.BUILD_VOCABULARY_SQL,
    "count_vectors": text.COUNT_VECTORS_SQL,
    "count_vectors_lowercase": text.COUNT_VECTORS_LOWERCASE_SQL,
    "corpus_term_counts": text.CORPUS_TERM_COUNTS_SQL,
    "scan_clinical_table": tables.SCAN_CLINICAL_TABLE_SQL,
    "read_stopwords": tables.READ_STOPWORDS_SQL,
    "reassemble_records": dump.REASSEMBLE_RECORDS_SQL,
    "read_note_dump": dump.READ_NOTE_DUMP_SQL,
    "note_dump_import": dump.READ_NOTE_DUMP_SQL,
    "curate_notes": curation.CURATE_NOTES_SQL,
    "merge_note_batch": curation.MERGE_NOTE_BATCH_SQL,
    "validate_clinical_tables": curation.VALIDATE_CLINICAL_TABLES_SQL,
    "cohort_summary": outcomes.COHORT_SUMMARY_SQL,
    "note_phrases": phrases.NOTE_PHRASES_SQL,
    "matched_survivors": matching.MATCHED_SURVIVORS_SQL,
    "unit_occupancy": occupancy.UNIT_OCCUPANCY_SQL,
    "reconcile_note_exports": curation.RECONCILE_NOTE_EXPORTS_SQL,
    "stream_note_ingest": curation.CURATE_NOTES_SQL,
    "stream_notes_in_window": cohort.NOTES_IN_WINDOW_SQL,
}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, tables_dir):
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    want = oracle.rows_of_duck(oracle.duck(tables_dir), CASES[name])
    assert got == want, oracle.diff(got, want)
