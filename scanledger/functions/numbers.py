"""Numeric helpers that avoid binary floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, lit, pmod, try_divide, xxhash64

from scanledger.functions.columns import ColumnOrName, as_column


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide an integer by `divisor`, truncating toward zero."""
    return call_function("div", as_column(value).cast("long"), lit(divisor))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two integers as decimals and round half to even. Returns null for a zero divisor."""
    quotient = try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return bround(quotient, decimals).cast("double")


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round half to even, after removing floating-point noise beyond the sixth decimal."""
    return bround(F.round(value, 6), decimals)


def hash_bucket(key: ColumnOrName, n_buckets: int = 100) -> Column:
    """Hash `key` to a deterministic, zero-based bucket for reproducible sampling."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
