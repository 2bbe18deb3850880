"""The horizon sweep resumes after a stop without redoing or duplicating finished horizons."""

import os

import pytest

from icurisk.plans import experiments, jobs


class _Stop(RuntimeError):
    pass


def _fake_runs(spark, calls, fail_at=None):
    """A cheap stand-in for the notes experiment, recording which horizons ran."""

    def run(spark_, d, hours=24):
        if hours == fail_at:
            raise _Stop(hours)
        calls.append(hours)
        result = spark.createDataFrame(
            [(hours, 0.5, 10, 20, 7, 5, 2)],
            "hours int, auc double, dead bigint, alive bigint, n_modelled bigint, n_train bigint, n_test bigint",
        )
        vectors = spark.createDataFrame([(1, 1.0, [1.0])], "hadm_id bigint, label double, features array<double>")
        vocab = spark.createDataFrame([("pain", 0)], "term string, term_id int")
        matrix = spark.createDataFrame([(0, [1.0])], "term_id int, weights array<double>")
        topic_run = experiments.TopicRun(features=vectors, sizes=vectors, vocabulary=vocab, matrix=matrix, notes=vocab)
        return experiments.NotesRun(result=result, vectors=vectors, topics=topic_run,
                                    report={"hours": hours, "auc": 0.5, "dead": 10, "alive": 20})

    return run


@pytest.fixture()
def own_output_dir(spark, scratch):
    before = spark.conf.get("spark.icurisk.output.dir", None)
    spark.conf.set("spark.icurisk.output.dir", os.path.join(scratch, "out"))
    yield
    if before is None:
        spark.conf.unset("spark.icurisk.output.dir")
    else:
        spark.conf.set("spark.icurisk.output.dir", before)


def test_sweep_resumes(spark, monkeypatch, scratch, own_output_dir):
    tables_dir = os.path.join(scratch, "tables")
    calls = []
    monkeypatch.setattr(jobs, "_notes_run", _fake_runs(spark, calls, fail_at=24))
    with pytest.raises(_Stop):
        jobs.horizon_sweep(spark, tables_dir)
    assert calls == [6, 12]
    monkeypatch.setattr(jobs, "_notes_run", _fake_runs(spark, calls))
    rows = jobs.horizon_sweep(spark, tables_dir).collect()
    assert calls == [6, 12, 24, 48]
    assert sorted(r.hours for r in rows) == [6, 12, 24, 48]
    jobs.horizon_sweep(spark, tables_dir)
    assert calls == [6, 12, 24, 48]
    root = jobs._out(spark, "horizon_sweep", tables_dir)
    assert sorted(os.listdir(os.path.join(root, "report"))) == ["hours=12", "hours=24", "hours=48", "hours=6"]
    training = spark.read.parquet(os.path.join(root, "training_set"))
    assert sorted(r.hours for r in training.select("hours").distinct().collect()) == [6, 12, 24, 48]
