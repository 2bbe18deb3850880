"""Silent stays: the stream against SQL over all notes, and its reports while notes still arrive."""

import datetime as dt
import os

import pytest

import oracle
from icurisk.plans import jobs
from icurisk.sources import keyed_table
from icurisk.streaming import silence

START = dt.datetime(2031, 5, 1, 7, 30)
SPANS = "hadm_id long, row_id long, icustay_id long, start timestamp_ntz, end timestamp_ntz"


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_streamed_silences_equal_those_of_all_notes(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    want = oracle.rows_of_duck(oracle.duck(folder), silence.SILENT_STAYS_SQL)
    for _ in range(2):  # the second call finds no new notes
        got = oracle.rows_of_spark(jobs.stream_silent_stays(spark, folder))
        assert got == want and got, oracle.diff(got, want)


def test_reports_follow_the_charted_time_and_late_notes(spark, scratch):
    """Stays and notes made up for the test.  Stay 1 lasts 60 hours, stay 2, of another admission, 5 hours."""
    spans = spark.createDataFrame([(10, 1, 100, at(0), at(60)), (20, 2, 200, at(0), at(5))], SPANS)
    incoming, heard, reports, checkpoint = (os.path.join(scratch, name) for name in ("incoming", "heard", "reports", "checkpoint"))

    def arrive(*notes):
        rows = spark.createDataFrame([(h, None if t is None else at(t)) for h, t in notes], "hadm_id long, charttime timestamp_ntz")
        rows.coalesce(1).write.mode("append").parquet(incoming)
        source = spark.readStream.schema(rows.schema).parquet(incoming)
        silence.stream_silent_stays(source, spans, heard, reports, checkpoint)
        found = silence.reported_silences(keyed_table.read_keyed(spark, reports)) if keyed_table.has_rows(spark, reports) else spans.limit(0)
        hours = lambda t: None if t is None else (t - START).total_seconds() / 3600
        return sorted((r.row_id, hours(r.silent_from), hours(r.silent_until)) for r in found.collect())

    assert arrive((10, None), (None, 3)) == []  # no note counts yet, and 3 hours have passed
    assert arrive((10, 2), (10, 4)) == []
    assert arrive((20, 15.9)) == []
    assert arrive((20, 16)) == [(1, 4, None)]  # told by a note of another patient
    assert arrive((10, 30)) == [(1, 4, 30)]
    assert arrive((10, 17), (10, 17)) == [(1, 4, 17), (1, 17, 30)]  # late: one silence is in fact two
    assert arrive((10, 10)) == [(1, 17, 30)]  # late: disproved
    assert arrive((10, 48), (20, 90)) == [(1, 17, 30), (1, 30, 48), (1, 48, 60)]
    final = silence.silent_stays(spans, silence.read_heard(spark, heard))
    assert sorted(final.select("silent_from", "silent_until").collect()) == [(at(a), at(b)) for a, b in ((17, 30), (30, 48), (48, 60))]


def test_arrival_order_does_not_matter(spark, scratch):
    """Notes made up for the test, every 7 or 13 hours, one file each in falling and in rising order."""
    spans = spark.createDataFrame([(10, 1, 100, at(0), at(100)), (10, 2, 101, at(0), at(100))], SPANS)
    times, results = [5, 12, 25, 38, 45, 58, 59, 72], []
    for order in (times, times[::-1]):
        incoming, heard, reports, checkpoint = (os.path.join(scratch, f"{name}{order[0]}") for name in ("incoming", "heard", "reports", "checkpoint"))
        for part in (order[:4], order[4:]):
            notes = spark.createDataFrame([(10, at(t)) for t in part], "hadm_id long, charttime timestamp_ntz").coalesce(1)
            notes.write.mode("append").parquet(incoming)
            silence.stream_silent_stays(spark.readStream.schema(notes.schema).parquet(incoming), spans, heard, reports, checkpoint)
        results.append((oracle.rows_of_spark(silence.silent_stays(spans, silence.read_heard(spark, heard))),
                        oracle.rows_of_spark(silence.reported_silences(keyed_table.read_keyed(spark, reports)))))
    assert results[0] == results[1] and len(results[0][0]) == 10
