"""How many patients each intensive-care unit holds, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stay_spans(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """All stays with ``start`` and ``end``: a stay without an exit ends with its admission.

    Stays without a start or any end, or that end before they start, are left out.
    """
    ends = admissions.groupBy("hadm_id").agg(F.max("dischtime").alias("_discharged"))
    known = stays.join(ends, "hadm_id", "left").withColumn("start", F.col("intime")).withColumn("end", F.coalesce("outtime", "_discharged"))
    return known.where(F.col("start") < F.col("end")).drop("_discharged")


def _hour_from(time: str) -> Column:
    """The first full hour that is not before ``time``."""
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    return F.when(hour < F.col(time), hour + F.make_dt_interval(hours=F.lit(1))).otherwise(hour)


def unit_occupancy(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """``(first_careunit, hour, patients)`` for each full hour at which a unit holds anyone.

    A patient counts once however many stays cover the hour.  Stays are reduced to the hours at which
    they begin and end to count, a patient's overlapping ones are joined, and the numbers follow from
    running sums over the hours at which something changes.
    """
    hours = stay_spans(stays, admissions).select("first_careunit", "subject_id", _hour_from("start").alias("begin"), _hour_from("end").alias("end"))
    spans = hours.where("begin < end").groupBy("first_careunit", "subject_id", "begin").agg(F.max("end").alias("end"))
    own = Window.partitionBy("first_careunit", "subject_id").orderBy("begin")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    # What an earlier stay of the patient covers adds nothing.
    added = spans.withColumn("begin", F.greatest("begin", reached)).where("begin < end")
    changes = added.select("first_careunit", F.explode(F.array(
        F.struct(F.col("begin").alias("hour"), F.lit(1).alias("change")), F.struct(F.col("end").alias("hour"), F.lit(-1).alias("change")))).alias("c"))
    per_hour = changes.groupBy("first_careunit", "c.hour").agg(F.sum("c.change").alias("change"))
    unit = Window.partitionBy("first_careunit").orderBy("hour")
    steps = per_hour.select("first_careunit", "hour", F.sum("change").over(unit).alias("patients"), F.lead("hour").over(unit).alias("next")).where("patients > 0")
    one = F.make_dt_interval(hours=F.lit(1))
    return steps.select("first_careunit", F.explode(F.sequence("hour", F.col("next") - one, one)).alias("hour"), "patients")


UNIT_OCCUPANCY_SQL = """
WITH s AS (
  SELECT first_careunit, subject_id, intime, coalesce(outtime, (SELECT max(dischtime) FROM admissions a WHERE a.hadm_id = i.hadm_id)) AS ends
  FROM icustays i WHERE intime IS NOT NULL),
h AS (
  SELECT first_careunit, subject_id, unnest(generate_series(date_trunc('hour', intime), ends, INTERVAL 1 HOUR)) AS hour, intime, ends FROM s WHERE intime < ends)
SELECT first_careunit, hour, count(DISTINCT subject_id) AS patients FROM h WHERE hour >= intime AND hour < ends GROUP BY first_careunit, hour
"""
