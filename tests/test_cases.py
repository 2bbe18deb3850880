"""Worked cases with hand-built rows: ties, boundaries, nulls and the formulas."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from icurisk.functions.clinical import age_at, encode_gender
from icurisk.operators import classify, cohort, text, topics
from icurisk.plans import jobs
from icurisk.sources import dump, sinks

T = dt.datetime

STAYS_SCHEMA = "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz"
NOTES_SCHEMA = "row_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, category string, text string"


@pytest.fixture()
def stays(spark):
    rows = [
        (1, 1, 10, 101, T(2020, 1, 1), T(2020, 1, 4)),
        (2, 1, 11, 111, T(2020, 6, 1), T(2020, 6, 5)),
        (3, 2, 20, 201, T(2020, 1, 1), T(2020, 1, 2)),
        (4, 3, 30, 301, T(2020, 2, 1), T(2020, 2, 5)),
        (5, 3, 31, 311, T(2020, 2, 1), T(2020, 2, 5)),
        (6, 4, 40, 401, None, None),
    ]
    return spark.createDataFrame(rows, STAYS_SCHEMA)


@pytest.fixture()
def window_notes(spark):
    rows = [
        (1, 1, 10, T(2019, 12, 31, 20), "c", "a"),
        (2, 1, 10, T(2020, 1, 1, 23, 59), "c", "b"),
        (3, 1, 10, T(2020, 1, 2), "c", "exactly H"),
        (4, 1, 10, None, "c", "no time"),
        (5, 1, 11, T(2020, 6, 1, 1), "c", "later stay"),
        (6, 2, 20, T(2020, 1, 1, 1), "c", "stay of exactly H"),
        (7, 9, None, T(2020, 1, 1, 1), "c", "no admission"),
        (8, 3, 31, T(2020, 2, 1, 5), "c", "tied first stay"),
    ]
    return spark.createDataFrame(rows, NOTES_SCHEMA)


def test_first_stay_keeps_ties_and_drops_null_entry(stays):
    got = sorted(r.hadm_id for r in cohort.first_stay(stays).collect())
    assert got == [10, 20, 30, 31]


def test_notes_in_window_boundaries(stays, window_notes):
    got = sorted(r.row_id for r in cohort.notes_in_window(window_notes, stays, 24).collect())
    assert got == [1, 2, 8]


def test_notes_in_window_counts_a_note_once_for_tied_stays(spark, window_notes):
    tied = spark.createDataFrame(
        [(1, 3, 31, 311, T(2020, 2, 1), T(2020, 2, 5)), (2, 3, 31, 312, T(2020, 2, 1), T(2020, 2, 6))], STAYS_SCHEMA
    )
    assert [r.row_id for r in cohort.notes_in_window(window_notes, tied, 24).collect()] == [8]


def test_still_in_unit_is_strict(stays):
    got = sorted(r.hadm_id for r in cohort.still_in_unit(stays, 24).collect())
    assert got == [10, 11, 30, 31]


def test_age_and_adult_boundary(spark):
    df = spark.createDataFrame(
        [(T(2000, 1, 1), T(2017, 12, 27, 13)), (T(2000, 1, 1), T(2017, 12, 28))], "dob timestamp_ntz, intime timestamp_ntz"
    )
    ages = [r.age for r in df.select(age_at("intime", "dob").alias("age")).collect()]
    assert ages[0] == 18.0
    assert ages[1] == pytest.approx(18.002740, abs=1e-6)


def test_youngest_record_then_adults(spark):
    scored = spark.createDataFrame(
        [
            (1, 10, 100, T(2017, 12, 28), 30, "M", None, T(2000, 1, 1)),
            (2, 20, 200, T(2017, 1, 1), 30, "F", None, T(2000, 1, 1)),  # 17 years old
            (2, 21, 201, T(2030, 1, 1), 30, "F", None, T(2000, 1, 1)),  # 30 years old
            (3, 30, 300, T(2030, 1, 1, 1), 30, "F", None, T(2000, 1, 1)),  # two stays on one day
            (3, 31, 301, T(2030, 1, 1, 20), 30, "F", None, T(2000, 1, 1)),
        ],
        "subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, sapsii int, gender string, "
        "dod timestamp_ntz, dob timestamp_ntz",
    )
    got = cohort.adults(cohort.youngest_record(cohort.with_age(scored)))
    assert sorted(r.icustay_id for r in got.collect()) == [100, 300, 301]
    cohort_rows = got.select(F.col("age").cast("int").alias("y")).collect()
    assert {r.y for r in cohort_rows} == {18, 30}


def test_gender_encoding(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), (None,), (" M",), ("U",)], "gender string")
    assert [r.g for r in df.select(encode_gender("gender").alias("g")).collect()] == [0.0, 1.0, 1.0, None, 1.0, 1.0]


F3_TEXTS = ["Pain pain, the fever fever", "pain stable; BP 120/80 x", "the PAIN stable"]


@pytest.fixture()
def f3_notes(spark):
    rows = [(i + 1, 1, 7, T(2020, 1, 1, i), "c", t) for i, t in enumerate(F3_TEXTS)]
    return text.with_note_key(spark.createDataFrame(rows, NOTES_SCHEMA))


@pytest.fixture()
def the(spark):
    return spark.createDataFrame([("the",)], "term string")


def test_group_tfidf_worked_example(f3_notes, the):
    got = {r.term: r.score for r in text.group_tfidf(f3_notes, the).collect()}
    assert got["pain"] == pytest.approx(2.849272, abs=1e-6)
    assert got["fever"] == pytest.approx(2.810930, abs=1e-6)
    assert got["stable"] == pytest.approx(2.0, abs=1e-9)
    assert got["bp"] == pytest.approx(1.405465, abs=1e-6)
    assert "the" not in got and "x" not in got


def test_top_terms_and_vocabulary(f3_notes, the):
    top = text.top_terms(text.group_tfidf(f3_notes, the), 3)
    assert [r.term for r in top.orderBy("rank").collect()] == ["pain", "fever", "stable"]
    vocab = {r.term: r.term_id for r in text.build_vocabulary(top).collect()}
    assert vocab == {"fever": 0, "pain": 1, "stable": 2}


@pytest.mark.parametrize("lowercase, expected", [(False, [[2, 1, 0], [0, 1, 1], [0, 0, 1]]), (True, [[2, 2, 0], [0, 1, 1], [0, 1, 1]])])
def test_count_vectors_case(spark, f3_notes, lowercase, expected):
    vocab = spark.createDataFrame([("fever", 0), ("pain", 1), ("stable", 2)], "term string, term_id int")
    counts = text.count_vectors(f3_notes, vocab, lowercase=lowercase).collect()
    dense = {i: [0, 0, 0] for i in (1, 2, 3)}
    for r in counts:
        dense[r.row_id][r.term_id] = r["count"]
    assert [dense[i] for i in (1, 2, 3)] == expected


def test_projection_and_pooling(spark, f3_notes):
    vocab = spark.createDataFrame([("fever", 0), ("pain", 1), ("stable", 2)], "term string, term_id int")
    matrix = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [0.0, 3.0])], "term_id int, weights array<double>")
    counts = text.count_vectors(f3_notes, vocab)
    projected = topics.project_topics(counts, matrix, f3_notes, 2)
    by_row = {r.row_id: r.features for r in projected.collect()}
    assert by_row == {1: [4.0, 1.0], 2: [2.0, 4.0], 3: [0.0, 3.0]}
    mean = topics.pool_vectors(projected).first().features
    assert mean == pytest.approx([2.0, 2.666667], abs=1e-6)
    with_time = projected.join(f3_notes.select(text.NOTE_KEY, "charttime", F.lit(None).cast("timestamp_ntz").alias("storetime")), text.NOTE_KEY)
    fold = topics.pool_vectors_fold(with_time, ["charttime", "row_id", "storetime"]).first().features
    assert fold == pytest.approx([0.666667, 1.555556], abs=1e-6)
    totals = text.admission_term_counts(f3_notes, vocab)
    pooled = topics.pooled_projection(totals, matrix, text.group_sizes(f3_notes), 2).first().features
    assert pooled == pytest.approx([2.0, 2.666667], abs=1e-6)


def test_pooling_counts_notes_without_terms(spark, f3_notes):
    vocab = spark.createDataFrame([("fever", 0)], "term string, term_id int")
    matrix = spark.createDataFrame([(0, [1.0])], "term_id int, weights array<double>")
    counts = text.count_vectors(f3_notes, vocab)
    projected = topics.project_topics(counts, matrix, f3_notes, 1)
    assert sorted(r.features[0] for r in projected.collect()) == [0.0, 0.0, 2.0]
    totals = text.admission_term_counts(f3_notes, vocab)
    assert topics.pooled_projection(totals, matrix, text.group_sizes(f3_notes), 1).first().features == pytest.approx([2 / 3])


def test_fold_equals_mean_for_two_notes(spark):
    vectors = spark.createDataFrame(
        [(1, 5, 1, [1.0, 3.0]), (2, 5, 2, [3.0, 5.0])], "note_key bigint, hadm_id bigint, row_id bigint, features array<double>"
    )
    fold = topics.pool_vectors_fold(vectors, ["row_id"]).first().features
    assert fold == pytest.approx(topics.pool_vectors(vectors).first().features)


def test_sgd_worked_steps(spark):
    train = spark.createDataFrame([(1.0, [2.0, 1.0]), (0.0, [1.0, 3.0])], "label double, features array<double>")
    expected = [[0.5, -1.0], [1.203571, -0.639376], [0.907947, -1.501710]]
    for steps, want in enumerate(expected, start=1):
        got = classify.train_svm_sgd(train, iterations=steps, convergence_tol=0.0)
        assert got == pytest.approx(want, abs=1e-6)
    scored = classify.score_margin(train, [0.5, -1.0]).collect()
    assert [r.score for r in scored] == [0.0, -2.5]


def test_auc_with_tie_and_missing_class(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], "score double, label double")
    assert classify.roc_auc(df).first().auc == pytest.approx(0.875)
    negated = df.withColumn("score", -F.col("score"))
    assert classify.roc_auc(negated).first().auc == pytest.approx(0.125)
    one_class = df.filter(F.col("label") == 1.0)
    row = classify.roc_auc(one_class).first()
    assert row.auc is None and row.positives == 2 and row.negatives == 0
    assert classify.roc_auc_binned(df).first().auc == pytest.approx(0.875)


def test_auc_survives_repartitioning(spark):
    df = spark.range(2000).select(
        (F.col("id") % 97).cast("double").alias("score"), ((F.col("id") * 7919) % 3 == 0).cast("double").alias("label")
    )
    a = classify.roc_auc(df).first().auc
    b = classify.roc_auc(df.repartition(13)).first().auc
    assert a == pytest.approx(b, abs=1e-12)
    assert classify.roc_auc_binned(df).first().auc == pytest.approx(a, rel=0.02)


# Made up for the test: an aligned export with a three-line note and a cell holding a pipe.
F7 = """ subject_id | hadm_id |      chartdate      |      charttime      | extra | category |       intime        |    text
------------+---------+---------------------+---------------------+-------+----------+---------------------+-------------
          1 |      10 | 2020-01-01 00:00:00 | 2020-01-01 03:00:00 | x     | Nursing  | 2020-01-01 00:00:00 | first line +
            |         |                     |                     |       |          |                     | K+ is low  +
            |         |                     |                     |       |          |                     | last line
          2 |      20 | 2020-01-01 00:00:00 |                     | x     | ECG      | 2020-01-01 00:00:00 | a | b
          3 |      30 | 2034-02-30 25:61:00 | not a date          | x     | ECG      | 2020-01-01 00:00:00 | c
(3 rows)
"""


@pytest.fixture()
def f7_lines(spark):
    lines = F7.split("\n")
    return spark.createDataFrame([("dump.txt", i + 1, line) for i, line in enumerate(lines)], "dump_file string, line_no bigint, line string")


def test_dump_reassembly(f7_lines):
    recs = {r.line_no: r.cells for r in dump.reassemble_records(f7_lines).collect()}
    assert sorted(recs) == [3, 6, 7]
    assert recs[3][7] == "first line K+ is low last line"
    assert recs[6][7] == "a | b"
    notes = {r.line_no: r for r in dump.read_note_dump(dump.reassemble_records(f7_lines)).collect()}
    assert notes[6].charttime is None and notes[6].category == "ECG" and notes[6].subject_id == 2
    assert notes[3].charttime == T(2020, 1, 1, 3)
    assert notes[7].chartdate is None and notes[7].charttime is None and notes[7].intime == T(2020, 1, 1)


def test_dump_reassembly_ignores_splits(f7_lines):
    base = sorted((r.line_no, tuple(r.cells)) for r in dump.reassemble_records(f7_lines).collect())
    small_chunks = dump.reassemble_records(f7_lines.repartition(5), chunk_lines=2)
    assert sorted((r.line_no, tuple(r.cells)) for r in small_chunks.collect()) == base


def test_split_is_disjoint_and_complete(spark):
    from icurisk.operators.sampling import rebalance, train_test_split

    adm = spark.range(1, 3001).select(
        F.col("id").alias("hadm_id"), F.col("id").alias("subject_id"),
        F.when(F.col("id") % 4 == 0, F.lit(T(2030, 1, 1))).cast("timestamp_ntz").alias("deathtime"),
    )
    reb = rebalance(adm)
    assert reb.filter("label = 1.0").count() == adm.filter("deathtime IS NOT NULL").count()
    sides = train_test_split(reb, "hadm_id")
    assert sides.count() == reb.count()
    assert set(r.split for r in sides.select("split").distinct().collect()) == {"train", "test"}
    assert math.isclose(sides.filter("split = 'train'").count() / sides.count(), 0.7, abs_tol=0.05)


def test_horizon_window_counts_in_one_pass(spark, stays, window_notes):
    adm = spark.createDataFrame(
        [(10, 1, T(2020, 1, 3)), (20, 2, None), (30, 3, None), (31, 3, T(2020, 2, 4))],
        "hadm_id bigint, subject_id bigint, deathtime timestamp_ntz",
    )
    rows = {r.hours: r for r in cohort.horizon_window_counts(window_notes, stays, adm, [6, 24, 48]).collect()}
    for h in (6, 24, 48):
        w = cohort.notes_in_window(window_notes, stays, h)
        assert rows[h].notes == w.count()
        assert rows[h].admissions == w.select("hadm_id").distinct().count()
    assert (rows[24].notes, rows[24].admissions, rows[24].dead_admissions) == (3, 2, 2)


def test_damaged_export_lines_keep_every_record(spark):
    """The export lines are made up; line 3 lacks cells, line 5 continues line 4 but lacks cells too."""
    lines = ["a | b", "---+---", "1 | 2 | 2034-01-02 00:00:00", "3 | 4 | x | | d | ECG | | first+", "short", "5 | 6 | | | | | | last"]
    frame = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "dump_file string, line_no bigint, line string")
    notes = {r.line_no: r for r in dump.read_note_dump(dump.reassemble_records(frame)).collect()}
    assert [(n, notes[n].subject_id, notes[n].text) for n in sorted(notes)] == [(3, 1, None), (4, 3, "first"), (6, 5, "last")]


def test_small_topic_weights_are_plain_decimals(spark):
    described = spark.createDataFrame([(0, 1, "pain", 0.25), (0, 2, "rest", 0.0004), (0, 3, "x", 10.0)], "topic int, rank int, term string, weight double")
    assert sinks.topic_lines(described).first()["line"] == "pain 0.25 rest 0.0004 x 10.0"


def test_saved_progress_follows_the_content_of_the_tables(spark, scratch):
    path = os.path.join(scratch, "noteevents.parquet")
    spark.range(3).write.parquet(path)
    before = jobs._state(spark, scratch, "noteevents")
    assert jobs._state(spark, scratch, "noteevents") == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert jobs._state(spark, scratch, "noteevents") != before
