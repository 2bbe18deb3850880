"""Intensive-care stays in which nobody charted a note for long, reported as notes arrive.

The moments of a stay are its start, its end and the charted times between them; a silence lies
between two successive ones.  Time is cut into slots as long as the shortest silence, counted
from the stay's start.  Only the first and last moment of a slot can border a silence, so
that is all that is kept: it grows with the time that patients stay, not with their notes, and is
the same however late, in whatever order and how often a note arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icurisk.functions.clinical import hours_after, micros_between
from icurisk.session import ensure_checkpoint_dir
from icurisk.sources import keyed_table
from icurisk.streaming.notes import _run, _upserter

STAY = ["row_id", "icustay_id", "start", "end"]
STAY_TYPES = "row_id long, icustay_id long, start timestamp_ntz, end timestamp_ntz"
HEARD_TYPES = STAY_TYPES + ", slot long, edge string, extent long, moment timestamp_ntz"
STAYS_PER_BUCKET = 1000
SILENT_HOURS = 12


def heard_moments(notes: DataFrame, spans: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """``(*STAY, slot, edge, extent, moment)``: the first and last charted time in each slot of each stay.

    Of several rows with the same slot and edge, from different notes, the one of greatest ``extent`` holds.
    Equal charted times of an admission are combined before they meet its stays.
    """
    timed = notes.where(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull()).select("hadm_id", "charttime").distinct()
    inside = timed.join(spans.select("hadm_id", *STAY), "hadm_id").where((F.col("start") < F.col("charttime")) & (F.col("charttime") < F.col("end")))
    after = micros_between("start", "charttime")
    slots = inside.groupBy(*STAY, F.floor(after / F.lit(hours * 3_600_000_000)).alias("slot")).agg(
        F.min(F.struct(after.alias("after"), F.col("charttime").alias("moment"))).alias("first"),
        F.max(F.struct(after.alias("after"), F.col("charttime").alias("moment"))).alias("last"))
    edges = F.array(
        F.struct(F.lit("first").alias("edge"), (-F.col("first.after")).alias("extent"), F.col("first.moment").alias("moment")),
        F.struct(F.lit("last").alias("edge"), F.col("last.after").alias("extent"), F.col("last.moment").alias("moment")))
    return slots.select(*STAY, "slot", F.inline(edges))


def read_heard(spark: SparkSession, path: str) -> DataFrame:
    """The moments kept at ``path``, also before any was heard."""
    return spark.read.schema(HEARD_TYPES).parquet(path)


def _gaps(spans: DataFrame, heard: DataFrame) -> DataFrame:
    """``(*STAY, silent_from, silent_until)``: all successive moments of each stay."""
    borders = spans.select(*STAY).distinct().select(*STAY, F.explode(F.array("start", "end")).alias("moment"))
    following = F.lead("moment").over(Window.partitionBy(*STAY).orderBy("moment"))
    moments = borders.unionByName(heard.select(*STAY, "moment"))
    return moments.select(*STAY, F.col("moment").alias("silent_from"), following.alias("silent_until"))


def silent_stays(spans: DataFrame, heard: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """``(row_id, icustay_id, silent_from, silent_until)``: every silence of ``hours`` or more, once all notes have arrived."""
    long = hours_after("silent_from", hours) <= F.col("silent_until")
    return _gaps(spans, heard).where(long).select("row_id", "icustay_id", "silent_from", "silent_until")


def _time(value: dt.datetime | None) -> Column:
    """A literal that does not depend on time zones."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def _reports(spans: DataFrame, heard: DataFrame, time: Column, hours: int) -> DataFrame:
    """``(*STAY, as_of, silences)``: what is known of each stay at the charted ``time``.

    A silence that still lasts then has no end yet.
    """
    due = hours_after("silent_from", hours)
    silence = F.struct("silent_from", F.when(F.col("silent_until") <= time, F.col("silent_until")).alias("silent_until"))
    found = F.collect_list(F.when((due <= F.col("silent_until")) & (due <= time), silence))
    return _gaps(spans, heard).groupBy(*STAY).agg(time.alias("as_of"), F.sort_array(found).alias("silences"))


def reported_silences(reports: DataFrame) -> DataFrame:
    """One row per silence in the table that :func:`stream_silent_stays` keeps; ``silent_until`` is null while one lasts."""
    return reports.select("row_id", "icustay_id", F.inline("silences"))


def stream_silent_stays(
    notes: DataFrame, spans: DataFrame, heard: str, reports: str, checkpoint: str,
    hours: int = SILENT_HOURS, width: int = STAYS_PER_BUCKET, available_now: bool = True,
):
    """Keep the table ``reports`` current after each batch of arriving notes; ``heard`` holds the moments it needs.

    ``spans`` are stays with ``start`` and ``end``.  The latest charted time of any note tells the
    time, so a silence is reported once it has lasted ``hours``, without a further note of its stay.
    A batch renews the reports of the stays that its notes belong to and of those still
    running, which also corrects or withdraws what a late note disproves.  Both tables take a batch
    exactly once, also when it is repeated after a stop.
    """
    spark = notes.sparkSession
    ensure_checkpoint_dir(spark)
    spans = spans.select("hadm_id", *STAY).checkpoint()
    keep_heard = _upserter(spark, heard, checkpoint, [*STAY, "slot", "edge"], "extent", width, "heard")
    keep_reports = _upserter(spark, reports, checkpoint, STAY, "_batch", width, "reports")

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = heard_moments(batch, spans, hours).persist()
        try:
            keep_heard(arrived, batch_id)
            before = None
            if keyed_table.has_rows(spark, reports):
                before = keyed_table.read_keyed(spark, reports).agg(F.max("as_of")).first()[0]
            latest = batch.agg(F.max("charttime")).first()[0]
            now = _time(max((t for t in (before, latest) if t is not None), default=None))
            running = (hours_after("start", hours) <= now) & F.coalesce(F.col("end") > _time(before), F.lit(True))
            renewed = spans.where(running).select("row_id").union(arrived.select("row_id")).distinct()
            known = read_heard(spark, heard).join(renewed, "row_id", "left_semi")
            current = _reports(spans.join(renewed, "row_id", "left_semi"), known, now, hours)
            keep_reports(current.withColumn("_batch", F.lit(int(batch_id))), batch_id)
        finally:
            arrived.unpersist()

    writer = notes.select("hadm_id", "charttime").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


SILENT_STAYS_SQL = """
WITH s AS (
  SELECT row_id, icustay_id, hadm_id, intime AS begins,
    coalesce(outtime, (SELECT max(dischtime) FROM admissions a WHERE a.hadm_id = i.hadm_id)) AS ends
  FROM icustays i),
m AS (
  SELECT row_id, icustay_id, unnest([begins, ends]) AS moment FROM s WHERE begins < ends
  UNION
  SELECT s.row_id, icustay_id, charttime FROM s JOIN noteevents n ON n.hadm_id = s.hadm_id AND charttime > begins AND charttime < ends),
g AS (SELECT row_id, icustay_id, moment AS silent_from, lead(moment) OVER (PARTITION BY row_id ORDER BY moment) AS silent_until FROM m)
SELECT row_id, icustay_id, silent_from, silent_until FROM g WHERE silent_until >= silent_from + INTERVAL 12 HOUR
"""
