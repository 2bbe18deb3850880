"""Approximate statistics against exact answers computed by DuckDB."""

import math
import os

import pytest

import oracle
from icurisk.plans import jobs


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_terms_within_five_percent(spark, tables_dir):
    exact = dict(
        oracle.duck(tables_dir).execute(
            "SELECT category, count(DISTINCT t) FROM (SELECT category, unnest(list_transform("
            "regexp_extract_all(coalesce(text, ''), '[a-zA-Z]{2,}'), lambda x: lower(x))) AS t FROM noteevents) "
            "GROUP BY category"
        ).fetchall()
    )
    got = {r.category: r.distinct_terms for r in jobs.approx_distinct_terms(spark, tables_dir).collect()}
    assert set(exact) <= set(got)
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n, cat
    assert all(got[c] == 0 for c in set(got) - set(exact))


def test_length_quantiles_within_rank_tolerance(spark, tables_dir):
    rows = oracle.duck(tables_dir).execute(
        "SELECT category, list(length(text) ORDER BY length(text)) FROM noteevents WHERE text IS NOT NULL GROUP BY category"
    ).fetchall()
    lengths = dict(rows)
    got = {r.category: r for r in jobs.approx_note_length_quantiles(spark, tables_dir).collect()}
    for cat, values in lengths.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[cat], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (cat, col)


def test_binned_auc_close_to_exact(spark, tables_dir):
    exact = jobs.roc_auc(spark, tables_dir).first()
    binned = jobs.roc_auc_binned(spark, tables_dir).first()
    assert binned.positives == exact.positives and binned.negatives == exact.negatives
    assert binned.auc == pytest.approx(exact.auc, rel=0.02)
