"""Single-pass profiling of duplicate keys, frequent values and missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
)
from pyspark.sql.types import StringType, StructField

from scanledger.functions.text import empty_to_null
from scanledger.operators.merging import normalise_null_keys

MOSTLY_EMPTY_PERCENT = 80


def count_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key as `copies`, treating null and '' keys as equal."""
    key_cols = (
        column.alias(key) for column, key in zip(normalise_null_keys(df, keys), keys)
    )
    return df.groupBy(*key_cols).agg(count("*").alias("copies"))


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of counts: total rows, distinct keys, their difference and duplicated keys."""
    total_rows = coalesce(F.sum("copies"), lit(0))
    return count_keys(df, keys).agg(
        total_rows.alias("total_rows"),
        count("*").alias("distinct_keys"),
        (total_rows - count("*")).alias("surplus_rows"),
        count_if(col("copies") > 1).alias("repeated_keys"),
    )


def profile_emptiness(
    df: DataFrame, threshold_pct: int = MOSTLY_EMPTY_PERCENT
) -> DataFrame:
    """Return one row per column with its null or '' count, flagging rates above `threshold_pct`."""

    def count_empty(field: StructField) -> Column:
        value = col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            value = empty_to_null(value)
        return struct(
            lit(field.name).alias("column_name"),
            count_if(isnull(value)).alias("empty_rows"),
        )

    empty_rows = col("empty_rows")
    total_rows = col("total_rows")
    return (
        df.agg(
            count("*").alias("total_rows"),
            array(*map(count_empty, df.schema)).alias("all"),
        )
        .select("total_rows", inline("all"))
        .select(
            "column_name",
            total_rows,
            empty_rows,
            coalesce(try_divide(empty_rows * 100, total_rows), lit(0.0)).alias(
                "empty_pct"
            ),
            (empty_rows * 100 > total_rows * threshold_pct).alias("mostly_empty"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values that occur in at least a `min_support` fraction of the rows.

    Returns each `value`, its estimated `count` and the exact `total` row count. Values above half
    of `min_support` may also appear. Each task keeps one fixed-size frequent-items sketch, with a
    frequency error below `min_support / 8`, and only the sketches are shuffled. They are merged in
    two stages so that no single task has to merge them all.
    """
    max_tracked = math.ceil(32 / min_support)
    k = math.ceil(2 / min_support)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        df.withColumn("_lane", spark_partition_id() % 256)
        .groupBy("_lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_k).alias("value", "count"), "total")
        .filter(col("count") >= col("total") * (0.75 * min_support))
    )
