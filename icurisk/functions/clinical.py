"""Clinical column expressions: ages, labels, encodings and time offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_at(event: ColumnOrName, dob: ColumnOrName) -> Column:
    """Age in years: calendar days from the date of ``dob`` to the date of ``event``, / 365.

    Leap years are deliberately not corrected, so 6,570 days are exactly 18.0 years.
    Null when either side is null.
    """
    return F.datediff(F.to_date(_col(event)), F.to_date(_col(dob))).cast("double") / F.lit(365.0)


def event_label(col: ColumnOrName) -> Column:
    """1.0 when an event time (death) is recorded, else 0.0."""
    return _col(col).isNotNull().cast("double")


def encode_gender(col: ColumnOrName) -> Column:
    """0.0 for exactly ``'M'``, 1.0 for any other value, null for null; no normalisation."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c == F.lit("M"), 0.0).otherwise(1.0)


def hours_after(ts: ColumnOrName, hours: int) -> Column:
    """``ts`` plus a whole number of hours, as a day-time interval literal."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(int(hours)))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole microseconds from ``start`` to ``end``, free of time zones; null when either is null."""
    gap = _col(end) - _col(start)
    part = {unit: F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("bigint")
