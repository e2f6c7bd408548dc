"""Strict parsers for numbers, dates and timestamps. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    unix_seconds,
    when,
)

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.functions.times import EPOCH, SECOND, instant

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"

# Regex patterns for the timestamp formats supported by `parse_time`.
PLAIN_TIME = rf"{_DATE} {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}"
ISO_TIME = rf"{_DATE}[T ]{_HOUR}:{_MINUTE_OR_SECOND}:(?:{_MINUTE_OR_SECOND}|60)(?:\.[0-9]+)?(?:Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})?"
COMPACT_OFFSET_TIME = rf"{_DATE}T{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}\.[0-9]{{3}}[+-]{_HOUR}{_MINUTE_OR_SECOND}"
DATE_ONLY = _DATE

_ISO_DATE_OR_TIME = (
    rf"{_DATE}(?:[T ]{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?)?"
    rf"(?:Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)?)?"
)


def _matches_any_format(text: ColumnOrName, *formats: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{'|'.join(formats)})\z")


def parse_integer(text: ColumnOrName, data_type: str = "long") -> Column:
    """Parse ASCII digits with an optional sign as `data_type`. Returns null on overflow."""
    return when(
        _matches_any_format(text, "[+-]?[0-9]+"), as_column(text).try_cast(data_type)
    )


def parse_plain_time(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp without time zone conversion."""
    return when(
        _matches_any_format(text, PLAIN_TIME), as_column(text).try_cast("timestamp_ntz")
    )


def parse_time(text: ColumnOrName, *formats: str) -> Column:
    """Parse a valid timestamp in one of `formats`, convert it to UTC and truncate to seconds.

    Timestamps without an offset are assumed to be UTC. Leap seconds are clamped to second 59.
    """
    clamped_text = replace(text, lit(":60"), lit(":59"))
    has_offset = substr(text, lit(20)).rlike("[Z+-]")
    utc_time = instant(EPOCH) + lit(SECOND) * unix_seconds(
        clamped_text.try_cast("timestamp_ltz")
    )
    naive_time = substring(clamped_text, 1, 19).try_cast("timestamp_ntz")
    return when(
        _matches_any_format(text, *formats),
        when(has_offset, utc_time).otherwise(naive_time),
    )


def written_date(text: ColumnOrName) -> Column:
    """Extract the local date from an ISO date or timestamp, ignoring any UTC offset."""
    return when(
        _matches_any_format(text, _ISO_DATE_OR_TIME),
        substring(text, 1, 10).try_cast("date"),
    )


def parse_dotted_date(text: ColumnOrName) -> Column:
    """Parse a valid `dd.MM.yyyy` date."""
    pattern = r"([0-9]{2})\.([0-9]{2})\.((?!0000)[0-9]{4})"
    return when(
        _matches_any_format(text, pattern),
        regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )
