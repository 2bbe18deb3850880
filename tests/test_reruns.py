"""Jobs called again after their tables have grown or changed, and what runs leave behind."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import oracle
from icurisk.operators import cohort, curation, text
from icurisk.plans import jobs
from icurisk.session import checkpoint_root
from icurisk.sources.tables import load
from icurisk.streaming import notes as streams


@pytest.fixture()
def small_models(monkeypatch):
    monkeypatch.setattr(jobs, "TOPICS", 3)
    monkeypatch.setattr(jobs, "TERMS", 10)


@pytest.fixture()
def growing(data_dir, scratch):
    """The smallest tables, with two of three parts of the notes; returns the folder and the third part."""
    folder = os.path.join(scratch, "tables")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder, ignore=lambda _, names: [n for n in names if n.startswith("noteevents")])
    os.chmod(folder, 0o755)  # the copy of a read-only folder is read-only too
    notes = pq.read_table(os.path.join(data_dir, "sf0.001", "noteevents.parquet"))
    arrived, third = os.path.join(folder, "noteevents.parquet"), notes.num_rows // 3 + 1
    os.makedirs(arrived)
    for i in range(2):
        pq.write_table(notes.slice(i * third, third), os.path.join(arrived, f"part {i}.parquet"))
    return folder, notes.slice(2 * third)


def started(spark, job, folder):
    """The numbers of starts that the job's outputs hold, and the files that the last one has read."""
    found = sorted(path for path, _, _ in os.walk(jobs._out(spark, job, folder)) if os.path.basename(path).startswith("start-"))
    return len(found), sorted(streams.files_read(spark, os.path.join(found[-1], "checkpoint")))


@pytest.mark.parametrize(("job", "batch"), [
    (jobs.stream_note_ingest, lambda notes, stays: curation.curate_notes(notes)),
    (jobs.stream_notes_in_window, cohort.notes_in_window),
    (jobs.stream_admission_term_counts, lambda notes, stays: jobs.streams.admission_term_counts(jobs.streams.running_term_totals(notes))),
], ids=["ingest", "window", "terms"])
def test_streams_carry_on_when_files_arrive_and_start_over_when_one_is_replaced(spark, growing, job, batch):
    folder, rest = growing
    arrived = os.path.join(folder, "noteevents.parquet")

    def check():
        want = batch(load(spark, folder, "noteevents"), load(spark, folder, "icustays"))
        got = job(spark, folder)
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want.select(*got.columns))

    check()
    assert started(spark, job.__name__, folder) == (1, ["part 0.parquet", "part 1.parquet"])
    pq.write_table(rest, os.path.join(arrived, "part 2.parquet"))
    check()
    assert started(spark, job.__name__, folder) == (1, ["part 0.parquet", "part 1.parquet", "part 2.parquet"])
    pq.write_table(rest.slice(0, 5), os.path.join(arrived, "part 0.parquet"))
    check()
    assert started(spark, job.__name__, folder)[0] == 2


def test_later_notes_change_no_other_score(spark, growing, small_models, monkeypatch):
    """Notes made up for one later admission must neither retrain the model nor move the scores of others."""
    monkeypatch.setattr(jobs, "LATER_ADMISSIONS", "2033-06-01 00:00:00")
    folder, rest = growing
    pq.write_table(rest, os.path.join(folder, "noteevents.parquet", "part 2.parquet"))
    before = {r.hadm_id: r.score for r in jobs.score_later_admissions(spark, folder).collect()}
    first = jobs.stream_risk_trajectory(spark, folder).where("hours = 24").collect()
    assert {r.hadm_id: r.score for r in first} == pytest.approx(before)
    one = min(before)
    stay = cohort.first_stay(load(spark, folder, "icustays")).where(f"hadm_id = {one}").first()
    new = rest.slice(0, 1)
    for name, value in (("row_id", 10**9), ("hadm_id", one), ("charttime", stay.intime), ("text", "pain fever acute " * 30)):
        at = new.schema.get_field_index(name)
        new = new.set_column(at, new.schema.field(at), pc.cast(pa.array([value]), new.schema.field(at).type))
    pq.write_table(new, os.path.join(folder, "noteevents.parquet", "part 3.parquet"))
    after = {r.hadm_id: r.score for r in jobs.score_later_admissions(spark, folder).collect()}
    assert {k: v for k, v in after.items() if k != one} == {k: v for k, v in before.items() if k != one} and len(before) > 1
    assert len(os.listdir(jobs._out(spark, "risk_model", folder))) == 1
    again = jobs.stream_risk_trajectory(spark, folder).where("hours = 24").collect()
    assert {r.hadm_id: r.score for r in again} == pytest.approx(after)
    assert started(spark, "stream_risk_trajectory", folder)[0] == 1


def test_whole_run_imports_and_reports_both_experiments(spark, data_dir, small_models):
    folder = os.path.join(data_dir, "sf0.001")
    left = lambda: {name for name in os.listdir(checkpoint_root(spark)) if name.startswith(("note-vectors", "topic-model"))} if os.path.isdir(checkpoint_root(spark)) else set()
    before = left()
    notes, base = jobs.run_all(spark, folder).collect()
    assert left() == before
    assert (notes.experiment, base.experiment) == ("notes", "baseline") and base.dead is None
    alone = jobs.baseline_model(spark, folder).first()
    assert (base.auc, base.n_train, base.n_test) == (alone.auc, alone.n_train, alone.n_test)
    counts = jobs.class_counts(spark, folder).first()
    assert (notes.dead, notes.alive) == (counts.dead, counts.alive) and notes.n_train + notes.n_test == jobs.attach_labels(spark, folder).count()
    imported = spark.read.parquet(jobs._out(spark, "run_all", folder, "imported_notes"))
    assert oracle.rows_of_spark(imported) == oracle.rows_of_spark(jobs.read_note_dump(spark, folder))


def test_stored_vectors_give_the_totals_of_admissions(spark, data_dir, scratch):
    notes = text.with_note_key(load(spark, os.path.join(data_dir, "sf0.001"), "noteevents").where("hadm_id IS NOT NULL"))
    vocabulary = spark.createDataFrame([("pain", 0), ("the", 1), ("and", 2), ("never seen", 3)], "term string, term_id int")
    path = os.path.join(scratch, "vectors")
    jobs.topics.document_vectors(notes, vocabulary, path=path)
    got = {tuple(r) for r in jobs.topics.stored_term_counts(spark, path).collect()}
    assert got == {tuple(r) for r in text.admission_term_counts(notes, vocabulary).select("hadm_id", "term_id", "count").collect()}
