"""Pair each row with its successor in id order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    struct,
    try_subtract,
)

from scanledger.functions.columns import constant_array, count_at_most
from scanledger.llm.frames import columns_except, named


def with_successor(
    df: DataFrame,
    columns: Sequence[str],
    doc_id: str = "doc_id",
    task_rows: int = 10_000,
) -> DataFrame:
    """Add `next`, a struct of `columns` from the row with the next smaller integer id.

    The last row wraps around to the first, so a single row is its own successor. Null ids sort
    last, and ties are broken by `columns`, descending. Empty input gives empty output. An existing
    `next` column is replaced, and other columns pass through unchanged, including nulls.

    Rows are range-partitioned by id into balanced partitions of at most about `task_rows`. Each
    partition also gets a copy of the next partition's first row, so that `lead` works across
    boundaries. Only one id per range is collected to the driver.
    """
    df = df.select(
        named(doc_id).cast("long").alias("id"),
        struct(*columns_except(df, "next")).alias("row"),
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, df.count() // task_rows)
    quantiles = constant_array([i / n_partitions for i in range(1, n_partitions + 1)])
    (boundaries,) = df.agg(
        percentile_approx("id", quantiles, max(10 * n_partitions, 10_000))
    ).first()
    bucketed = df.withColumn("range", _count_less(sorted(set(boundaries or []))))
    max_ids = bucketed.groupBy("range").agg(F.max("id")).collect()
    # Renumber the ranges by their actual maximum ids so none is empty. Null ids go to the lowest.
    max_ids = sorted(max_id for _, max_id in max_ids if max_id is not None)

    source_range = col("own")
    n_ranges = max(len(max_ids), 1)
    is_range_max = col("id").eqNullSafe(
        get(constant_array(max_ids), source_range) if max_ids else None
    )
    payload = struct(*(col("row")[name].alias(name) for name in columns))
    window = Window.partitionBy("range").orderBy("is_guest", desc("id"), payload.desc())
    return (
        df.withColumn("own", _count_less(max_ids))
        .withColumn(
            "is_guest",
            explode(F.slice(lit([False, True]), 1, is_range_max.cast("int") + 1)),
        )
        .withColumn("range", (source_range + col("is_guest").cast("int")) % n_ranges)
        .repartitionById(n_ranges, "range")
        .withColumn("next", lead(payload).over(window))
        .filter(~col("is_guest"))
        .select("row.*", "next")
    )


def _count_less(sorted_ids: list[int]) -> Column:
    """Count the values in `sorted_ids` that are less than the row's id."""
    return count_at_most(sorted_ids, try_subtract("id", lit(1)))
