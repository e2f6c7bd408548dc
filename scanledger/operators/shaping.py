"""Operators for conforming DataFrames to a target schema's column names, types and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnan, lit, rint, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from scanledger.functions.text import BYTE_ORDER_MARK, empty_to_null
from scanledger.run import Period, Run

LOAD_TIME = "load_datetime"


@dataclass(frozen=True)
class TargetColumn:
    """The definition of a column in a target table.

    Attributes:
        name: the column name in the target.
        data_type: the Spark SQL type.
        source: the source column name, if different from `name`.
        default: the replacement for nulls and values that cannot be cast.
        empty_is_null: whether to treat '' as null.
        bounds: the minimum and maximum that the target supports; values are clamped to this range.
    """

    name: str
    data_type: str
    source: str | None = None
    default: object = None
    empty_is_null: bool = False
    bounds: tuple[object, object] | None = None

    def convert(self, source_type: DataType) -> Column:
        value = col(self.source or self.name)
        is_string_target = self.data_type == "string"
        if isinstance(source_type, (FloatType, DoubleType)):
            value = when(~isnan(value), value)
            if is_string_target:
                integer_value = when(value == rint(value), value.try_cast("long"))
                value = coalesce(integer_value.cast("string"), value.cast("string"))
        elif isinstance(source_type, BooleanType) and is_string_target:
            value = value.cast("int")
        elif isinstance(source_type, StringType) and self.empty_is_null:
            value = empty_to_null(value)
        value = value.try_cast(self.data_type)
        if self.bounds:
            lower, upper = map(self._literal, self.bounds)
            value = (
                when(value < lower, lower).when(value > upper, upper).otherwise(value)
            )
        if self.default is not None:
            value = coalesce(value, self._literal(self.default))
        return value.alias(self.name)

    def _literal(self, value: object) -> Column:
        return lit(str(value)).cast(self.data_type)


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"required columns are absent: {', '.join(missing)}; found {df.columns}"
        )


def conform_to_schema(df: DataFrame, target: Sequence[TargetColumn]) -> DataFrame:
    """Select, order and cast columns to match the target schema. Invalid values never raise.

    NaN becomes null. When cast to string, booleans become '1' or '0' and integer-valued floats
    drop the trailing `.0`.
    """
    require_columns(df, [column.source or column.name for column in target])
    types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(column.convert(types[column.source or column.name]) for column in target)
    )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Strip byte-order marks and quotes from column names, and replace dots with underscores."""
    return df.toDF(
        *(name.strip(f'{BYTE_ORDER_MARK}" ').replace(".", "_") for name in df.columns)
    )


def with_load_metadata(
    df: DataFrame, run: Run, period: Period | None = None
) -> DataFrame:
    """Add the load timestamp and, if given, the start and end dates of the load period."""
    metadata_cols = {LOAD_TIME: run.now}
    if period:
        metadata_cols.update(period_from=lit(period[0]), period_to=lit(period[1]))
    return df.withColumns(metadata_cols)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with the name of each row's source."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def create_values_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per configured value, so that reports include values that have no data."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        explode(lit(list(values)).cast("array<string>")).alias(name)
    )
