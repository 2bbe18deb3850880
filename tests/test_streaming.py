"""Streams over notes arriving in several files, with a stop and restart in between."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from icurisk.operators import cohort, curation, text
from icurisk.sources import keyed_table
from icurisk.sources.tables import load, table_path
from icurisk.streaming import notes as streams


def _split_into_files(src: str, folder: str, parts: int, reverse: bool) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, (a, b) in enumerate(bounds):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        names.append(path)
        pq.write_table(table.slice(a, b - a), path + ".tmp")
        os.rename(path + ".tmp", path)
    return names


@pytest.fixture()
def arriving(data_dir, scratch):
    src = table_path(os.path.join(data_dir, "sf0.01"), "noteevents")
    staged = os.path.join(scratch, "staged")
    files = _split_into_files(src, staged, 4, reverse=True)
    return src, files, os.path.join(scratch, "incoming")


def _deliver(files, incoming, upto):
    os.makedirs(incoming, exist_ok=True)
    for f in files[:upto]:
        dest = os.path.join(incoming, os.path.basename(f))
        if not os.path.exists(dest):
            os.link(f, dest)


def test_ingest_upserts_across_restart(spark, arriving, scratch):
    src, files, incoming = arriving
    target, ckpt = os.path.join(scratch, "curated"), os.path.join(scratch, "ckpt")
    _deliver(files, incoming, 2)
    streams.stream_note_ingest(streams.read_note_stream(spark, incoming, max_files_per_trigger=1), target, ckpt)
    _deliver(files, incoming, 4)
    streams.stream_note_ingest(streams.read_note_stream(spark, incoming, max_files_per_trigger=1), target, ckpt)
    got = oracle.rows_of_spark(keyed_table.read_keyed(spark, target))
    want = oracle.rows_of_spark(curation.curate_notes(spark.read.parquet(src)))
    assert got == want
    # a replay of the finished stream changes nothing
    streams.stream_note_ingest(streams.read_note_stream(spark, incoming), target, ckpt)
    assert oracle.rows_of_spark(keyed_table.read_keyed(spark, target)) == want


def test_windowed_stream_equals_batch(spark, arriving, scratch, data_dir):
    src, files, incoming = arriving
    stays = load(spark, os.path.join(data_dir, "sf0.01"), "icustays")
    sink, ckpt = os.path.join(scratch, "windowed"), os.path.join(scratch, "ckpt_w")
    _deliver(files, incoming, 1)
    streams.stream_notes_in_window(streams.read_note_stream(spark, incoming, 1), stays, sink, ckpt)
    _deliver(files, incoming, 4)
    streams.stream_notes_in_window(streams.read_note_stream(spark, incoming, 1), stays, sink, ckpt)
    got = oracle.rows_of_spark(spark.read.parquet(sink).select(*cohort.WINDOW_NOTE_COLUMNS))
    want = oracle.rows_of_spark(cohort.notes_in_window(spark.read.parquet(src), stays, 24))
    assert got == want


def test_term_totals_stream_equals_batch(spark, arriving, scratch):
    src, files, incoming = arriving
    target, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt_t")
    _deliver(files, incoming, 3)
    streams.stream_admission_term_counts(streams.read_note_stream(spark, incoming, 2), target, ckpt)
    _deliver(files, incoming, 4)
    streams.stream_admission_term_counts(streams.read_note_stream(spark, incoming, 2), target, ckpt)
    got = oracle.rows_of_spark(streams.admission_term_counts(keyed_table.read_keyed(spark, target)))
    notes = text.with_note_key(spark.read.parquet(src).filter(F.col("hadm_id").isNotNull()))
    tf = text.term_frequency(notes)
    per = tf.groupBy("hadm_id", "term").agg(F.sum("tf").alias("tf_total"), F.count(F.lit(1)).alias("notes_with_term"))
    want = oracle.rows_of_spark(per.join(text.group_sizes(notes), "hadm_id").select(
        "hadm_id", "term", "tf_total", "notes_with_term", "n_notes"))
    assert got == want
    assert not os.path.exists(os.path.join(ckpt, "state"))  # the table itself holds the totals


def test_keyed_upsert_counts_and_idempotence(spark, scratch):
    path = os.path.join(scratch, "t")
    base = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c")], "k bigint, v bigint, s string")
    keyed_table.write_keyed(base, path, ["k"], width=4)
    batch = spark.createDataFrame([(2, 2, "b2"), (2, 2, "b2"), (4, 1, "d"), (3, 0, "old")], "k bigint, v bigint, s string")
    counts = keyed_table.upsert(spark, batch, path, ["k"], "v", width=4)
    assert counts == {"inserted": 1, "updated": 1, "unchanged_target": 2}
    rows = sorted(tuple(r) for r in keyed_table.read_keyed(spark, path).select("k", "v", "s").collect())
    assert rows == [(1, 1, "a"), (2, 2, "b2"), (3, 1, "c"), (4, 1, "d")]
    again = keyed_table.upsert(spark, batch, path, ["k"], "v", width=4)
    assert again["inserted"] == 0 and again["updated"] == 0
    assert sorted(tuple(r) for r in keyed_table.read_keyed(spark, path).select("k", "v", "s").collect()) == rows


def test_two_streams_feed_one_table_without_loss(spark, arriving, scratch):
    """Each stream counts its batches from zero; neither may skip the other's."""
    _, files, _ = arriving
    target = os.path.join(scratch, "curated")
    for i, file in enumerate(files[:2]):
        streams.stream_note_ingest(streams.read_note_stream(spark, file), target, os.path.join(scratch, f"checkpoint{i}"))
    assert keyed_table.read_keyed(spark, target).count() == spark.read.parquet(*files[:2]).select("row_id").distinct().count()


def test_running_totals_refuse_the_table_of_another_stream(spark, arriving, scratch):
    source, target = arriving[1][0], os.path.join(scratch, "totals")
    streams.stream_admission_term_counts(streams.read_note_stream(spark, source), target, os.path.join(scratch, "a"))
    with pytest.raises(Exception, match="another checkpoint"):
        streams.stream_admission_term_counts(streams.read_note_stream(spark, source), target, os.path.join(scratch, "b"))


def test_a_small_batch_rewrites_few_buckets(spark, scratch):
    """Forty notes made up for the test, ten to a bucket; one correction and one new note arrive."""
    path = os.path.join(scratch, "t")

    def files():
        return {d: sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")) for d in os.listdir(path) if "=" in d}

    keyed_table.write_keyed(spark.range(40).selectExpr("id AS k", "1 AS v"), path, ["k"], width=10)
    before = files()
    keyed_table.upsert(spark, spark.createDataFrame([(39, 2), (40, 1)], "k bigint, v int"), path, ["k"], "v")
    after = files()
    assert len(before) == 4 and sorted(set(after) - set(before)) == ["bucket=4"]
    assert [d for d in sorted(before) if before[d] != after[d]] == ["bucket=3"]
    assert keyed_table.read_keyed(spark, path).count() == 41
    with pytest.raises(ValueError, match="buckets of 10"):
        keyed_table.upsert(spark, spark.range(1).selectExpr("id AS k", "3 AS v"), path, ["k"], "v", width=20)


def test_a_stream_keeps_one_staging_folder(spark, arriving, scratch):
    _, files, incoming = arriving
    _deliver(files, incoming, 4)
    checkpoint = os.path.join(scratch, "checkpoint")
    streams.stream_note_ingest(streams.read_note_stream(spark, incoming, 1), os.path.join(scratch, "curated"), checkpoint)
    assert os.listdir(os.path.join(checkpoint, "upserts")) == ["batch=3"]
