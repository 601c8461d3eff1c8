"""Calendar expressions over wall-clock pickup and drop-off times.

All are Spark built-ins, so they stay inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def trip_hour(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock time (an hour, not a time of day)."""
    return F.hour(_col(ts))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, capitalised: 'Sunday' ... 'Saturday'."""
    return F.date_format(_col(d), "EEEE")


def weekday_ordinal(d: Column | str) -> Column:
    """Calendar position of the weekday: Sunday 0, Monday 1 ... Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def month_start(d: Column | str) -> Column:
    """Midnight of the first day of the month, as a wall-clock timestamp.

    Truncating the date and widening it keeps the result independent of the
    session time zone.
    """
    return F.trunc(F.to_date(_col(d)), "month").cast("timestamp_ntz")


def month_label(d: Column | str) -> Column:
    """Month as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a wall-clock time, in every session time zone the same."""
    hours = F.make_dt_interval(F.lit(0), F.hour(_col(ts)))
    return F.to_date(_col(ts)).cast("timestamp_ntz") + hours
