"""DataFrame helpers for corpus operators: input columns, Arrow UDFs and materialization."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scanledger.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from scanledger.session import configure_session, scratch_tables, write_work_table

Source = TypeVar("Source")
Built = TypeVar("Built")
Materializer = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 1 << 23
MAX_GROUPS_PER_TASK = 16

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Configure the session to use small Arrow batches, unless a batch size is already set."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)
    return configure_session(spark)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitized_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(named(name)), lit(""))


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash identifying a text, since document ids can be null or ambiguous."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    return [named(name) for name in df.drop(*names).columns]


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *input_cols: Column,
    chunk_bytes: int | None = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same names.

    `compute` takes one array per input column and returns one per output column. Other columns
    never leave the JVM. Batches are split into chunks based on the byte size of the first input
    column, or passed whole if `chunk_bytes` is None.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_chunk(*columns: pa.Array) -> pa.Array:
        results = zip(compute(*columns), arrow_type, strict=True)
        arrays = [pa.array(values, field.type) for values, field in results]
        # Release unused memory, or every worker retains its peak allocation even when idle.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def compute_batch(*columns):
        chunk_slices = (
            iter_chunk_slices(columns[0], chunk_bytes) if chunk_bytes else [slice(None)]
        )
        return pa.concat_arrays(
            [
                compute_chunk(*(column[chunk] for column in columns))
                for chunk in chunk_slices
            ]
        )

    result_col = arrow_udf(compute_batch, output_schema)(*input_cols)
    return df.select(
        *columns_except(df, *output_schema.names), inline(array(result_col))
    )


def group_evenly(df: DataFrame, key: str, group_size: int) -> GroupedData:
    """Bucket a materialized DataFrame by `key` into groups of about `group_size` rows.

    Groups are assigned to partitions round-robin. The hash partitioning of a plain `groupBy` would
    cause skew, giving some tasks several groups and others none.
    """
    num_groups = max(round(df.count() / group_size), 1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(num_groups, shuffle_partitions), math.ceil(num_groups / MAX_GROUPS_PER_TASK)
    )
    bucketed_df = df.withColumn(
        "group", pmod(xxhash64(key), lit(num_groups)).cast("int")
    )
    return bucketed_df.repartitionById(num_partitions, "group").groupBy("group")


def cache_per_worker(
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter that lazily computes and caches `build(source)` once per Python worker.

    `source` is broadcast, so it must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of a write's shuffle files as soon as the write succeeds.

    The files are never needed again, even after executor loss, so peak disk usage for a pipeline is
    that of its largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, permanently truncating its lineage."""
    with freeing_shuffles(configure_arrow_batch_size(df.sparkSession)):
        return write_work_table(df)


@contextmanager
def settling_briefly(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `materialize` whose tables are deleted when the context exits."""
    with freeing_shuffles(configure_arrow_batch_size(spark)), scratch_tables(
        spark
    ) as write:
        yield write


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
