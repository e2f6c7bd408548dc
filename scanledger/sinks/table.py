"""Tables stored as plain partitioned Parquet, readable by any engine.

Rows are replaced only through Spark's partition overwrite. It stages the new files and commits them
once every task has succeeded, so a failed job leaves the table unchanged, and a job may read the
partitions that it overwrites. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    substring,
    translate,
)
from pyspark.sql.types import BooleanType, StructType

from scanledger.operators.shaping import LOAD_TIME, create_values_df, create_empty_df
from scanledger.session import cached
from scanledger.storage import list_names

log = logging.getLogger(__name__)

# Flag column that is set only on the placeholder row written to an otherwise empty partition.
PLACEHOLDER_PARTITION = "_placeholder"


class Table:
    """A single-partition table, for data that is always fully overwritten.

    Subclasses derive the partition from the rows. The partition column is not part of the schema.
    """

    partition_column = "p_all"
    first_partition = "0"
    # The columns from which a row's partition value is derived.
    layout_columns: Sequence[str] = ()
    batches_span_partitions = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def partition_value(self, df: DataFrame) -> Column:
        """Return each row's partition value as a string column."""
        return lit(self.first_partition)

    def partitions_of(self, df: DataFrame) -> set[str]:
        if not self.layout_columns:
            return {self.first_partition}
        return set(df.agg(collect_set(self.partition_value(df))).first()[0])

    def partitions(self) -> set[str]:
        """List the partitions (empty if the table is missing). Raise on an unexpected layout."""
        names = list_names(self.spark, self.path)
        prefix = f"{self.partition_column}="
        unexpected = [name for name in names if not name.startswith((prefix, "_", "."))]
        if unexpected:
            raise ValueError(
                f"{self.path} is no table with {prefix} folders: it has {unexpected[0]}"
            )
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def exists(self) -> bool:
        return bool(self.partitions())

    def count_writes(self, partition: str) -> int:
        """Count the writes with files in a partition, using the UUID Spark puts in file names."""
        names = "/".join(list_names(self.spark, self._folder(partition)))
        return len(set(re.findall(r"part-\d+-([0-9a-f-]{36})", names)))

    def oversized(self, partitions: Collection[str]) -> set[str]:
        """Return the `partitions` that need splitting. Only applies to `RangePartitionedTable`."""
        return set()

    def split(self, partitions: Collection[str]) -> None:
        """Split `partitions` into smaller ones, if the layout supports it."""

    def read(
        self,
        schema: StructType | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table using `schema`, or the merged schema of its files if none is given."""
        existing = self.partitions()
        selected = self._in_use(
            existing if partitions is None else existing.intersection(partitions)
        )
        if not selected:
            if schema is None and not existing:
                raise FileNotFoundError(f"no table is stored at {self.path}")
            return create_empty_df(
                self.spark, schema or self._scan([max(existing)]).schema
            )
        return self._scan(selected, schema)

    def rows_near(
        self, batch_df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the partitions that could match `batch_df` on the layout columns."""
        return self.read(schema, self.partitions_of(batch_df))

    def create(self, schema: StructType) -> None:
        """Write a zero-row file with `schema`, so that the table is readable while empty."""
        create_empty_df(self.spark, schema).write.mode("append").parquet(
            self._folder(self.first_partition)
        )

    def append(self, df: DataFrame) -> int:
        """Append `df`, creating the table if it does not exist, and return the row count."""
        return self._write(self._placed(df), "append")

    def overwrite(self, df: DataFrame, also: Collection[str] = ()) -> int:
        """Overwrite the partitions in `df` plus those in `also`, and return the row count.

        Dynamic overwrite only replaces partitions that receive rows. To keep to one commit, each
        partition left empty gets a placeholder row, which `read` hides and which is then removed.
        """
        replaced = self._in_use(self.partitions().intersection(also))
        if not replaced or not self.layout_columns:
            count = self._write(self._placed(df), "overwrite")
            if replaced and not count:
                self._empty(self.first_partition, df.schema)
            return count
        with cached(df):
            output_df, to_truncate = self._placed(df), sorted(
                replaced - self.partitions_of(df)
            )
            if to_truncate:
                placeholders_df = create_values_df(
                    self.spark, self.partition_column, to_truncate
                )
                placeholders_df = placeholders_df.withColumn(
                    PLACEHOLDER_PARTITION, lit(True)
                )
                output_df = output_df.unionByName(
                    placeholders_df, allowMissingColumns=True
                )
            count = self._write(output_df, "overwrite") - len(to_truncate)
        for partition in to_truncate:
            # The load is already committed, so this cleanup for other engines must not fail it.
            try:
                self._empty(partition, df.schema)
            except Exception:
                log.warning(
                    "%s keeps a placeholder row", self._folder(partition), exc_info=True
                )
        return count

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_column, self.partition_value(df))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort a multi-partition batch to produce a small number of sorted files.

        Rebalancing coalesces small partitions and splits skewed ones across several tasks.
        """
        if not self.batches_span_partitions:
            return df
        rebalanced_df = df.hint("rebalance", self.partition_column)
        return rebalanced_df.sortWithinPartitions(
            self.partition_column, *self.layout_columns
        )

    def _write(self, output_df: DataFrame, mode: str) -> int:
        existed = self.exists()
        observation = Observation()
        (
            self._arrange(output_df)
            .observe(observation, F.count("*").alias("rows"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_column)
            .parquet(self.path)
        )
        if not existed and not observation.get["rows"]:
            self.create(output_df.drop(self.partition_column).schema)
        return observation.get["rows"]

    def _empty(self, partition: str, schema: StructType) -> None:
        create_empty_df(self.spark, schema).write.mode("overwrite").parquet(
            self._folder(partition)
        )

    def _scan(
        self, partitions: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", True)
        if schema:
            reader = reader.schema(
                StructType([*schema]).add(PLACEHOLDER_PARTITION, BooleanType())
            )
        df = reader.parquet(*map(self._folder, sorted(partitions)))
        if PLACEHOLDER_PARTITION not in df.columns:
            return df
        return df.filter(isnull(PLACEHOLDER_PARTITION)).drop(PLACEHOLDER_PARTITION)

    def _in_use(self, partitions: set[str]) -> set[str]:
        """Return the `partitions` that may contain rows."""
        return partitions

    def _is_emptied(self, partition: str) -> bool:
        """Detect a truncated partition: its single direct write leaves a `_SUCCESS` marker."""
        names = list_names(self.spark, self._folder(partition))
        return "_SUCCESS" in names and self.count_writes(partition) <= 1

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_column}={partition}"


class DatePartitionedTable(Table):
    """A table partitioned by the day, month or year of a date column."""

    batches_span_partitions = True

    _NO_DATE = "0001-01-01"
    _PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}

    def __init__(
        self, spark: SparkSession, path: str, day: str, period: str = "day"
    ) -> None:
        super().__init__(spark, path)
        self.day, self.period = day, period
        self._length = self._PREFIX_LENGTHS[period]
        self.layout_columns = (day,)
        self.partition_column = f"p_{period}"
        self.first_partition = self._NO_DATE[: self._length]

    def partition_value(self, df: DataFrame) -> Column:
        date_str = coalesce(col(self.day).cast("string"), lit(self._NO_DATE))
        return substring(date_str, 1, self._length)

    def partition_of(self, day: date) -> str:
        return day.isoformat()[: self._length]

    def rows_near(
        self, batch_df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the rows whose date appears in `batch_df`."""
        days = {row[0] for row in batch_df.select(self.day).distinct().collect()}
        df = self.read(schema, {self.partition_of(day or date.min) for day in days})
        date_literals = ", ".join(f"date'{day}'" for day in days if day) or "NULL"
        date_filter = expr(f"`{self.day}` IN ({date_literals})")
        return df.filter(
            date_filter | isnull(self.day) if None in days else date_filter
        )


class RunPartitionedTable(Table):
    """A table with one partition per run, for snapshots and audit logs."""

    partition_column = "p_run"
    layout_columns = (LOAD_TIME,)

    def partition_value(self, df: DataFrame) -> Column:
        return translate(substring(col(LOAD_TIME).cast("string"), 1, 19), "- :", "")

    def partition_of(self, load_time: datetime) -> str:
        return f"{load_time:%Y%m%d%H%M%S}"

    def _in_use(self, partitions: set[str]) -> set[str]:
        """Skip the truncated partitions of expired runs, which accumulate over time."""
        return {
            partition for partition in partitions if not self._is_emptied(partition)
        }
