"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, substring, trunc

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.functions.numbers import integer_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)


def instant(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a datetime, or from a date at midnight."""
    return expr(f"timestamp_ntz'{value.isoformat()}'")


def on_dates(time: ColumnOrName, first: date, last: date) -> Column:
    """Check whether a timestamp's date, as stored, is between `first` and `last` inclusive."""
    time = as_column(time)
    return (time >= instant(first)) & (time < instant(last + DAY))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours from `start` to `end`, truncated toward zero."""
    return integer_divide(seconds_between(start, end), 3600)


def minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries crossed from `start` to `end`, e.g. 1 for 10:00:59 to 10:01:00."""
    return integer_divide(
        seconds_between(floor_time(start, MINUTE), floor_time(end, MINUTE)), 60
    )


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step` since midnight."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + lit(step) * integer_divide(
        seconds_between(midnight, time), step // SECOND
    )


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a key that puts the latest timestamp or date first when sorted ascending."""
    return instant(EPOCH) - as_column(time).cast("timestamp_ntz")


def time_slot(time: ColumnOrName, minutes: int) -> Column:
    """Return the time of day as `HH:mm`, rounded down to a multiple of `minutes`."""
    start = floor_time(time, timedelta(minutes=minutes))
    return substring(start.cast("string"), -8, 5)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, so weeks are not split at year boundaries."""
    return extract(lit("YEAROFWEEK"), day)
