"""Display formatting for numbers, durations and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    date_format,
    format_number,
    format_string,
    lit,
    translate,
    when,
)

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.functions.numbers import round_half_even, integer_divide

MISSING_VALUE_PLACEHOLDER = "—"


def format_duration(seconds: ColumnOrName, hour_digits: int = 1) -> Column:
    """Format seconds as signed `H:MM:SS`, rounded half to even.

    Hours may exceed 24. Null input returns null.
    """
    rounded = bround(seconds).cast("long")
    abs_seconds = F.abs(rounded)
    text = format_string(
        f"%s%0{hour_digits}d:%02d:%02d",
        when(rounded < 0, "-").otherwise(""),
        integer_divide(abs_seconds, 3600),
        integer_divide(abs_seconds, 60) % 60,
        abs_seconds % 60,
    )
    return when(rounded.isNotNull(), text)


def format_figure(value: ColumnOrName, unit: str = "") -> Column:
    """Format a number as `3 801,00` followed by `unit`, or as a dash if null or non-finite."""
    value = as_column(value)
    text = translate(format_number(round_half_even(value), 2), ",.", " ,")
    is_finite = F.abs(value.cast("double")) < float("inf")
    return when(is_finite, concat(text, lit(unit))).otherwise(MISSING_VALUE_PLACEHOLDER)


def format_percent(share: ColumnOrName) -> Column:
    """Format a ratio as a percentage, e.g. 1.7441 as `174,41%`."""
    return format_figure(as_column(share) * 100, "%")


def format_day(day: ColumnOrName) -> Column:
    return date_format(day, "dd.MM.yyyy")
