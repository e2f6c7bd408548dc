"""Operators for merging a batch with stored rows. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StringType

from scanledger.functions.text import null_to_empty
from scanledger.operators.joins import filter_by_keys


def normalise_null_keys(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the key columns with null strings as '', since loaders may write either."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        null_to_empty(key) if isinstance(types[key], StringType) else col(key)
        for key in keys
    ]


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`."""
    return filter_by_keys(df, existing_df, keys, "left_anti")


def upsert_rows(
    base_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `base_df` by key, matching columns by name."""
    return find_new_rows(base_df, updates_df, keys).unionByName(
        updates_df, allowMissingColumns=True
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all distinct rows of each key's latest version, treating null and '' keys as equal."""
    window = Window.partitionBy(*normalise_null_keys(df, keys)).orderBy(
        *map(desc, version_cols)
    )
    return (
        df.distinct()
        .withColumn("_rank", rank().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
