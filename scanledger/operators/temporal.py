"""Temporal joins that select one match per row: the effective period or the nearest event.

Most keys have only a few candidates, which are collected into an array and joined to each row.
That would be quadratic for a hot key, such as the id shared by all unidentified patients. Hot keys
are therefore detected first and handled by a separate path that is also exact but near-linear.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from scanledger.functions.columns import sort_key
from scanledger.functions.times import HOUR, floor_time, descending_time_key
from scanledger.operators.joins import find_hot_keys, lookup_join
from scanledger.session import checkpoint

MAX_LIST_SIZE = 64

# Blocks of up to 2**22 days cover any period between the years 1 and 9999.
_BLOCK_LEVELS = 22


def period_lookup(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
    max_list_size: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Left join each row to the period that contains its `date_col`.

    A period runs from `start_col` to `end_col` inclusive. If several match, the one with the latest
    start is used. Ties are broken by the period's other columns in order, ascending, nulls last.
    """
    value_cols = [name for name in periods_df.columns if name not in keys]
    tie_break_cols = [name for name in value_cols if name not in (start_col, end_col)]
    candidate = struct(
        sort_key(descending_time_key(start_col), *tie_break_cols).alias("_order"),
        *value_cols,
    )
    candidates_df = periods_df.filter(col(start_col) <= col(end_col)).select(
        *keys, candidate.alias("_partner")
    )

    def match_from_list(candidates: Column) -> Column:
        return array_min(
            F.filter(
                candidates,
                lambda period: col(date_col).between(
                    period[start_col], period[end_col]
                ),
            )
        )

    def match_hot_keys(days: DataFrame, hot_candidates_df: DataFrame) -> DataFrame:
        return _match_periods_by_blocks(
            days, hot_candidates_df, keys, date_col, start_col, end_col
        )

    matched_df = _join_best_match(
        df,
        candidates_df,
        keys,
        date_col,
        match_from_list,
        match_hot_keys,
        max_list_size,
    )
    return matched_df.select(*df.columns, *(f"_partner.{name}" for name in value_cols))


def nearest_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    tie_break: str,
    max_list_size: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Left join each row to the event nearest to its `time_col`, in either direction.

    Events with a null timestamp rank last, and ties are broken by the lowest `tie_break`. Rows with
    a null timestamp or no matching events are kept, with nulls in the event columns.
    """
    value_cols = [name for name in events_df.columns if name not in keys]
    other_cols = [
        name for name in value_cols if name not in (event_time_col, tie_break)
    ]
    candidates_df = events_df.select(
        *keys, struct(event_time_col, tie_break, *other_cols).alias("_partner")
    )

    def with_distance(event: Column) -> Column:
        distance = sort_key(
            F.abs(event[event_time_col] - col(time_col)), event[tie_break]
        )
        return struct(distance, event.alias("event"))

    def match_from_list(candidates: Column) -> Column:
        return when(
            isnotnull(time_col),
            array_min(transform(candidates, with_distance))["event"],
        )

    def match_hot_keys(times_df: DataFrame, hot_candidates_df: DataFrame) -> DataFrame:
        neighbours_df = _find_adjacent_events(
            times_df, hot_candidates_df, keys, time_col, event_time_col
        )
        return neighbours_df.select(
            *keys, time_col, match_from_list(col("_neighbours")).alias("_partner")
        )

    matched_df = _join_best_match(
        df,
        candidates_df,
        keys,
        time_col,
        match_from_list,
        match_hot_keys,
        max_list_size,
    )
    return matched_df.select(*df.columns, *(f"_partner.{name}" for name in value_cols))


def _join_best_match(
    df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_from_list: Callable[[Column], Column],
    match_hot_keys: Callable[[DataFrame, DataFrame], DataFrame],
    max_list_size: int,
) -> DataFrame:
    """Add each row's best match as `_partner`, handling regular and hot keys separately."""

    def join_regular_keys(regular_candidates_df: DataFrame) -> DataFrame:
        lists_df = regular_candidates_df.groupBy(*keys).agg(
            collect_list("_partner").alias("_options")
        )
        return lookup_join(df, lists_df, keys).withColumn(
            "_partner", match_from_list(col("_options"))
        )

    candidates_df = candidates_df.dropna(subset=list(keys))
    hot_keys_df = find_hot_keys(candidates_df, keys, max_list_size)
    if hot_keys_df is None:
        return join_regular_keys(candidates_df)

    hot_times_df = lookup_join(
        df.select(*keys, time_col).dropna(), hot_keys_df, keys, "left_semi"
    ).distinct()
    hot_matches_df = match_hot_keys(
        hot_times_df, lookup_join(candidates_df, hot_keys_df, keys, "left_semi")
    )
    return lookup_join(
        join_regular_keys(lookup_join(candidates_df, hot_keys_df, keys, "left_anti")),
        hot_matches_df.withColumnRenamed("_partner", "_from_crowd"),
        [*keys, time_col],
    ).withColumn("_partner", coalesce("_partner", "_from_crowd"))


def _match_periods_by_blocks(
    days: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Find the best covering period for each key and date without a range join.

    The calendar is divided into aligned blocks of 1, 2, 4, ... days (dyadic intervals). Together,
    the outermost blocks of each size that fit entirely inside a period cover it exactly. Each block
    keeps only its best period, so a date needs just one lookup per block size.
    """
    levels = explode(sequence(lit(0), lit(_BLOCK_LEVELS)))

    def get_block_index(epoch_day: Column) -> Column:
        return call_function("shiftright", epoch_day, col("_level"))

    first_block = get_block_index(unix_date(start_col) - 1) + 1
    last_block = get_block_index(unix_date(end_col) + 1) - 1
    best_per_block_df = (
        periods_df.groupBy(*keys, f"_partner.{start_col}", f"_partner.{end_col}")
        .agg(F.min("_partner").alias("_partner"))
        .withColumn("_level", levels)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(*keys, "_level", "_block")
        .agg(F.min("_partner").alias("_partner"))
    )
    return (
        days.withColumn("_level", levels)
        .withColumn("_block", get_block_index(unix_date(date_col)))
        .join(best_per_block_df, [*keys, "_level", "_block"])
        .groupBy(*keys, date_col)
        .agg(F.min("_partner").alias("_partner"))
    )


def _find_adjacent_events(
    times_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Return the previous and next event for each key and timestamp in the `_neighbours` array.

    Lookup timestamps and events are combined into one timeline per key, sorted within hourly
    partitions. A smaller timeline with one row per hour supplies neighbours from other hours.
    """
    timeline_df = checkpoint(
        events_df.withColumn(time_col, col(f"_partner.{event_time_col}"))
        .unionByName(times_df, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("_partner").alias("_partner"))
        .withColumn("_hour", floor_time(time_col, HOUR))
    )
    cross_hour_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries_df = (
        timeline_df.groupBy(*keys, "_hour")
        .agg(F.min("_partner").alias("_first"), F.max("_partner").alias("_last"))
        .select(
            *keys,
            "_hour",
            F.max("_last").over(cross_hour_window.orderBy("_hour")).alias("_before"),
            F.min("_first")
            .over(cross_hour_window.orderBy(desc("_hour")))
            .alias("_after"),
        )
    )
    hour_window = Window.partitionBy(*keys, "_hour").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_event = coalesce(
        F.max("_partner").over(hour_window.orderBy(time_col)), "_before"
    )
    next_event = coalesce(
        F.min("_partner").over(hour_window.orderBy(desc(time_col))), "_after"
    )
    return timeline_df.join(boundaries_df, [*keys, "_hour"]).select(
        *keys,
        time_col,
        array_compact(array(prev_event, next_event)).alias("_neighbours"),
    )
