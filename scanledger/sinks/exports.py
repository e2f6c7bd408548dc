"""CSV exports for users and for downstream systems that cannot read Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from scanledger.functions.text import empty_to_null
from scanledger.operators.ranking import number_rows
from scanledger.operators.shaping import clean_column_names, require_columns
from scanledger.session import checkpoint

# UTF-8 with a header and quotes escaped by doubling. Whitespace is significant, so it is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    by: str | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Write `df` as CSV files to a new directory at `path`, serialising arrays as JSON.

    With `order_by`, rows are globally sorted, nulls last, across the files in filename order.
    With `by`, output is partitioned by that column into `group=<value>` subdirectories. The column
    is retained in the files, and large groups are split across tasks.
    """
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    df = df.withColumns({name: to_json(name) for name in array_cols})
    order_by = [asc_nulls_last(name) for name in order_by]
    if by is None:
        writer = (df.orderBy(order_by) if order_by else df).write
    else:
        partition_value = coalesce(
            url_encode(empty_to_null(col(by).cast("string"))),
            when(isnull(by), "(null)").otherwise("(empty)"),
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned_df = df.withColumn("group", partition_value).repartitionByRange(
            num_partitions, "group", *order_by, xxhash64(*df.columns)
        )
        writer = repartitioned_df.sortWithinPartitions(
            "group", *order_by
        ).write.partitionBy("group")
    writer.options(sep=separator, **CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files with a common header as strings, or select and cast the columns in `schema`.

    Quoted fields may span lines. Byte-order marks and stray quotes are stripped from column names.
    CSV does not distinguish null from '', so both are read as null.
    """
    reader = spark.read.options(sep=separator, multiLine=True, **CSV_DIALECT)
    df = clean_column_names(reader.csv(path))
    if schema is None:
        return df
    require_columns(df, schema.names)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly, adding a 1-based `line_no` across all files."""
    # Null is written as an empty field and '' as two quotes. A random `nullValue` sentinel that
    # matches no real field lets the reader distinguish them.
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.schema(schema).options(**options).csv(path)
    sort_key = struct("_metadata.file_name", monotonically_increasing_id())
    checkpointed_df = checkpoint(df.withColumn("_place", sort_key))
    return number_rows(checkpointed_df, ["_place"], "line_no").drop("_place")
