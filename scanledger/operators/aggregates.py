"""Memory-efficient alternatives to built-in aggregations that buffer an entire group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    when,
)

from scanledger.functions.columns import ColumnOrName
from scanledger.functions.numbers import integer_divide
from scanledger.functions.times import HOUR, floor_time
from scanledger.operators.joins import find_hot_keys, filter_by_keys, lookup_join

# Column name -> F.min, F.max or F.sum: functions whose partial results can be re-aggregated.
Rollups = Mapping[str, Callable[[str], Column]]


def build_rollup_columns(rollups: Rollups | None) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in (rollups or {}).items()]


def duration_stats(
    df: DataFrame,
    keys: Sequence[str],
    seconds_col: str,
    unit: int = 1,
    rollups: Rollups | None = None,
) -> DataFrame:
    """Compute `n`, `mean` (in seconds) and exact `median`, `min` and `max` (whole units) per key.

    The median is derived from the cumulative counts of a value histogram, so the work per key
    scales with its range of durations rather than its row count.
    """
    histogram = (
        df.filter(isnotnull(seconds_col))
        .groupBy(*keys, integer_divide(seconds_col, unit).alias("_value"))
        .agg(
            count("*").alias("_rows"),
            F.sum(seconds_col).alias("_seconds"),
            *build_rollup_columns(rollups),
        )
    )
    key_window = Window.partitionBy(*keys)
    midpoint_offset = 2 * F.sum("_rows").over(key_window.orderBy("_value")) - F.sum(
        "_rows"
    ).over(key_window)
    lower_median = F.min(when(col("_past_middle") >= 0, col("_value")))
    upper_median = F.min(when(col("_past_middle") > 0, col("_value")))
    return (
        histogram.withColumn("_past_middle", midpoint_offset)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("n"),
            (F.sum("_seconds") / F.sum("_rows")).alias("mean"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
            *build_rollup_columns(rollups),
        )
    )


def concat_in_time_order(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    separator: str,
    rollups: Rollups | None = None,
    longest_list: int = 10_000,
) -> DataFrame:
    """Concatenate each key's labels into `chain`, ordered by time then label, keeping duplicates.

    Hot keys (more than `longest_list` rows) are never collected into a single array. Their
    duplicates are counted and their labels concatenated per hour, so the final task only merges
    the hourly strings.
    """

    def concat_segments(
        segments: DataFrame, group_cols: Sequence[ColumnOrName], *order_cols: str
    ) -> DataFrame:
        sorted_segments = sort_array(collect_list(struct(*order_cols, "chain")))
        chain = array_join(sorted_segments["chain"], separator).alias("chain")
        return segments.groupBy(*group_cols).agg(chain, *build_rollup_columns(rollups))

    df = df.withColumn("chain", col(label_col))
    hot_keys = find_hot_keys(df, keys, longest_list)
    if hot_keys is None:
        return concat_segments(df, keys, time_col)

    repeated_suffix = repeat(
        concat(lit(separator), label_col), (count("*") - 1).cast("int")
    )
    label_runs = (
        filter_by_keys(df, hot_keys, keys, "left_semi")
        .groupBy(*keys, time_col, label_col)
        .agg(
            concat(label_col, repeated_suffix).alias("chain"),
            *build_rollup_columns(rollups),
        )
    )
    hourly_chains = concat_segments(
        label_runs,
        [*keys, floor_time(time_col, HOUR).alias("_hour")],
        time_col,
        label_col,
    )
    non_hot_chains = concat_segments(
        filter_by_keys(df, hot_keys, keys, "left_anti"), keys, time_col
    )
    return non_hot_chains.unionByName(concat_segments(hourly_chains, keys, "_hour"))


def active_hours(
    df: DataFrame, keys: Sequence[str], time_col: str, rollups: Rollups | None = None
) -> DataFrame:
    """Count distinct active hours (`hour_slots`) and their `hour_span` per key and `work_day`.

    Rows at 08:05, 08:55 and 11:01 give 2 slots and a span of 4. Hours are aggregated into a
    24-bit mask, which needs one shuffle instead of the two required by a distinct count.
    """
    hour = F.hour(time_col)
    return df.groupBy(*keys, col(time_col).cast("date").alias("work_day")).agg(
        *build_rollup_columns(rollups),
        bit_count(bit_or(call_function("shiftleft", lit(1), hour))).alias("hour_slots"),
        (F.max(hour) - F.min(hour) + 1).alias("hour_span"),
    )


def covered_seconds(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the length of the union of each key's intervals, in whole `seconds`.

    Each interval contributes only the part after the maximum end of the preceding intervals.
    Intervals are sorted only within their start day, with the maximum end from earlier days
    carried forward.
    """
    day_keys = [*keys, "_day"]
    intervals = (
        intervals.filter(col(start_col) < col(end_col))
        .select(*keys, start_col, end_col)
        .distinct()
    )
    intervals = intervals.withColumn("_day", col(start_col).cast("date"))

    def max_preceding_end(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily_max_ends = intervals.groupBy(*day_keys).agg(F.max(end_col).alias(end_col))
    effective_start = greatest(
        start_col, "_reach", max_preceding_end(day_keys, start_col, end_col)
    )
    return (
        lookup_join(
            intervals,
            daily_max_ends.select(
                *day_keys, max_preceding_end(keys, "_day").alias("_reach")
            ),
            day_keys,
        )
        .withColumn("_added", col(end_col) - least(effective_start, col(end_col)))
        .groupBy(*keys)
        .agg(F.sum("_added").cast("long").alias("seconds"))
    )


def count_open_per_day(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count `open` and `new` intervals and find the `oldest` start per key and `day`.

    An interval is open from `start_col` (inclusive) to `end_col` (exclusive). Intervals are reduced
    to daily deltas, and only the running totals are exploded over the days between changes.
    """
    deltas = array(
        struct(col(start_col).alias("day"), lit(1).alias("change")),
        struct(col(end_col).alias("day"), lit(-1).alias("change")),
    )
    asc_window = Window.partitionBy(*keys).orderBy("day")
    desc_window = Window.partitionBy(*keys).orderBy(desc("day"))
    return (
        intervals.filter(col(start_col) < col(end_col))
        .select(*keys, start_col, inline(deltas))
        .groupBy(*keys, "day")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("new"),
            F.min(start_col).alias("oldest"),
        )
        .select(
            *keys,
            "new",
            col("day").alias("from_day"),
            lead("day").over(asc_window).alias("next_change"),
            F.sum("change").over(asc_window).alias("open"),
            F.min("oldest")
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("oldest"),
        )
        .filter(col("open") > 0)
        .withColumn("day", explode(sequence("from_day", date_sub("next_change", 1))))
        .withColumn("new", when(col("day") == col("from_day"), col("new")).otherwise(0))
        .select(*keys, "day", "open", "new", "oldest")
    )
