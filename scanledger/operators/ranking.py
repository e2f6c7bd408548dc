"""Top-N selection and ranking that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_set,
    count,
    desc,
    get,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName
from scanledger.functions.times import HOUR, MINUTE, floor_time, hours_between
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.session import checkpoint, write_work_table


def _sort_order(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions; leave Columns unchanged."""
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def _row_number(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*_sort_order(order_by)))


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark also applies the limit before the shuffle (a partial WindowGroupLimit), so a hot key
    shuffles only one row per map task.
    """
    return (
        df.withColumn("_place", _row_number(keys, order_by))
        .filter("_place = 1")
        .drop("_place")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str,
    salts: int = 512,
) -> DataFrame:
    """Return the top `limit` rows per key by `order_by`, numbered from 1 in the column `rank`.

    Spark applies group limits before the shuffle only up to a threshold. For larger limits, each
    key is first salted into `salts` buckets that are limited separately, so the final sort handles
    at most `salts * limit` rows per key.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        salt = pmod(xxhash64(*df.columns), lit(salts))
        df = df.withColumn(rank, _row_number([*keys, salt], order_by)).filter(
            col(rank) <= limit
        )
    return df.withColumn(rank, _row_number(keys, order_by)).filter(col(rank) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: str, limit: int, rank: str
) -> DataFrame:
    """Return the latest `limit` rows per key by `time`, optimised for keys with far more rows.

    Equivalent to `top_per_key` by descending `time`. Row counts per key and hour determine which
    hourly buckets are needed and the rank offset of each. Those buckets are then sorted
    independently. Salting is used only if a single bucket exceeds the limit.
    """
    hour_bucket = struct(*keys, floor_time(time, HOUR).alias("start"))
    df = checkpoint(df.withColumn("_hour", hour_bucket))
    window = Window.partitionBy(*(f"_hour.{key}" for key in keys)).orderBy(
        desc("_hour.start")
    )
    buckets_df = write_work_table(
        df.groupBy("_hour")
        .agg(count("*").alias("_rows"))
        .withColumn("_newer", F.sum("_rows").over(window) - col("_rows"))
        .filter(col("_newer") < limit)
    )
    recent_df = lookup_join(df, buckets_df, ["_hour"], "inner")
    order_by = [desc(time), tie_break]
    if buckets_df.filter(col("_rows") > limit).isEmpty():
        ranked_df = recent_df.withColumn(rank, _row_number(["_hour"], order_by))
    else:
        ranked_df = top_per_key(recent_df, ["_hour"], order_by, limit, rank)
    return (
        ranked_df.withColumn(rank, (col("_newer") + col(rank)).cast("int"))
        .filter(col(rank) <= limit)
        .drop("_hour", "_rows", "_newer")
    )


def latest_groups_per_key(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    time: str,
    collapse: Callable[[DataFrame], DataFrame],
    start: str,
    limit: int,
    rank: str,
    now: Column,
) -> DataFrame:
    """Compute `latest_per_key` of `collapse(df)` by `start` without aggregating the full history.

    `collapse` must reduce each group of rows sharing `keys` and `member` to at most one row, whose
    `start` is the `time` of one of those rows. Row counts by age give an estimated lookback window
    for each key. Groups with any row in the window are aggregated from all their rows, and those
    that start within it are the key's latest. Keys with too few such groups get a longer lookback
    in the next iteration.

    Age is measured from `now` in exponentially growing buckets, so old rows cost only a scan and a
    few counters.
    """
    key_struct = struct(*keys).alias("_key")

    def get_age_bucket(column: str) -> Column:
        return ceil(2 * log2(greatest(hours_between(column, now), lit(1)))).alias(
            "_age"
        )

    bucketed_df = df.select("*", key_struct, get_age_bucket(time))
    key_window = Window.partitionBy("_key")
    counts_df = checkpoint(
        bucketed_df.groupBy("_key", "_age")
        .count()
        .withColumn(
            "_newer", F.sum("count").over(key_window.orderBy("_age")) - col("count")
        )
        .withColumn("_total", F.sum("count").over(key_window))
    )
    lookback_rows = limit + limit // 2
    completed_dfs = []
    if counts_df.filter(col("_total") > lookback_rows).isEmpty():
        ranked_df = collapse(df).withColumn(
            rank, _row_number(keys, [desc(start), member])
        )
        return ranked_df.filter(col(rank) <= limit)

    while not counts_df.isEmpty():
        lookback_df = write_work_table(
            counts_df.filter(col("_newer") < lookback_rows).select("_key", "_age")
        )
        recent_df = KeyFilter(lookback_df, lookback_df.columns).sift(bucketed_df)
        groups_df = collapse(
            KeyFilter(recent_df, [*keys, member], nulls_match=True).sift(df)
        )
        recent_groups_df = lookup_join(
            groups_df.select("*", key_struct, get_age_bucket(start)),
            lookback_df,
            lookback_df.columns,
            "left_semi",
        )
        groups_df = write_work_table(recent_groups_df)

        satisfied_df = groups_df.groupBy("_key").count().filter(col("count") >= limit)
        pending_df = counts_df.filter(col("_newer") >= lookback_rows).join(
            satisfied_df, "_key", "left_anti"
        )
        counts_df = write_work_table(counts_df.join(pending_df, "_key", "left_semi"))
        lookback_rows = 4 * lookback_rows + 1
        completed_dfs.append(
            lookup_join(groups_df, counts_df.select("_key"), ["_key"], "left_anti")
        )
    candidates_df = reduce(DataFrame.union, completed_dfs).drop("_key", "_age")
    return latest_per_key(candidates_df, keys, start, member, limit, rank)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number all rows from 1 by `order_by`, using range partitioning and per-partition offsets."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*_sort_order(order_by)).withColumn(
            "_range", spark_partition_id()
        )
    )
    sizes = Counter(dict(partitioned_df.groupBy("_range").count().collect()))
    offsets = accumulate(
        (sizes[partition_id] for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offset = get(lit(list(offsets)), "_range").cast("long")
    return partitioned_df.withColumn(
        output_col, offset + _row_number(["_range"], order_by)
    ).drop("_range")


def rank_snapshots(
    df: DataFrame, load_time_col: str, rank: str = "version_rank"
) -> DataFrame:
    """Add the dense rank of each row's load minute, with the latest ranked 1.

    Only the distinct minutes are ranked, and there is at most one per retained run.
    """
    df = df.withColumn("_minute", floor_time(load_time_col, MINUTE))
    ranks_df = (
        df.agg(sort_array(collect_set("_minute"), asc=False).alias("minutes"))
        .select(posexplode("minutes").alias("place", "_minute"))
        .select("_minute", (col("place") + 1).alias(rank))
    )
    return lookup_join(df, ranks_df, ["_minute"]).drop("_minute")
