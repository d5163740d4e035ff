"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
