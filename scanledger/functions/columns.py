"""Basic column helpers and ordered aggregates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """A condition as a flag that is false, not null, when the answer is unknown."""
    return coalesce(condition, lit(False))


def prevent_inlining(value: Column) -> Column:
    """`value` as a new column that later filters use instead of computing it again.

    The optimiser copies a column's expression into every filter on it, which doubles the cost of
    a parse. It does not look into generators, so this one yields the value as its only row.
    """
    return explode(array(value))


def constant_array(values: Sequence[int] | Sequence[float] | Sequence[str]) -> Column:
    """A literal array that is not empty, sent to the JVM in one call and not in one per value."""
    separator = f"<{uuid.uuid4().hex}>"
    kind = {int: "long", float: "double", str: "string"}
    texts = split(lit(separator.join(map(str, values))), separator)
    return texts.cast(f"array<{kind[type(values[0])]}>")


def count_at_most(ordered: Sequence[int] | Sequence[str], value: Column) -> Column:
    """How many of the `ordered` constants are at most `value`, by binary search. 0 for a null."""
    if not ordered:
        return lit(0)

    def advance(count: Column, step: Column) -> Column:
        is_reached = get(constant_array(ordered), count + step - 1) <= value
        return when(is_reached, count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(len(ordered).bit_length()))]
    return aggregate(constant_array(steps).cast("array<int>"), lit(0), advance)


def sort_key(*values: ColumnOrName) -> Column:
    """One comparable value that orders by each of `values` ascending, with nulls last."""
    return struct(*(part for value in values for part in (isnull(value), value)))


def first_by(
    value: ColumnOrName, order: Sequence[ColumnOrName], where: Column | None = None
) -> Column:
    """Aggregate: the first non-null `value` in `order`, among the rows that satisfy `where`."""
    eligible = isnotnull(value) if where is None else where & isnotnull(value)
    return min_by(value, when(eligible, sort_key(*order)))


def concat_distinct(value: ColumnOrName, separator: str = ", ") -> Column:
    """Aggregate: the sorted distinct values of a code column as one text, null without any."""
    values = collect_set(value)
    return when(size(values) > 0, array_join(sort_array(values), separator))
