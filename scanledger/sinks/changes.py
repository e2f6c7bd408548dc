"""Merge-on-read keyed tables for frequent streaming updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from scanledger.operators.ranking import first_per_key
from scanledger.sinks.loads import MAX_WRITES, compact, lookup_by_keys
from scanledger.sinks.ranges import RangePartitionedTable


@dataclass(frozen=True)
class ChangeLog:
    """A log that appends change batches, avoiding an upsert's rewrite of every affected bucket.

    The row with the highest `version` is current for its key, unless its `deleted` flag marks it
    as a tombstone. A bucket is compacted to its current rows when it exceeds `max_writes` batches,
    before it is split, and on demand.
    """

    table: RangePartitionedTable
    version: Sequence[str]
    deleted: str | None = None
    max_writes: int = MAX_WRITES

    def add(self, changes_df: DataFrame) -> None:
        """Append a batch with one row per key. Replaying it leaves the current rows unchanged."""
        if self.deleted:
            existing_partitions = self.table.partitions()
            # Skip tombstones for new buckets, so a bucket with one write never needs compaction.
            partition_exists = self.table.partition_value(changes_df).isin(
                sorted(existing_partitions)
            )
            changes_df = changes_df.filter(~col(self.deleted) | partition_exists)
        self.table.append(changes_df)
        compact(self.table, self.table.partitions(), self.current, self.max_writes)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest log row per key in `df`, excluding deleted keys."""
        latest_df = first_per_key(
            df, self.table.layout_columns, [*map(desc, self.version)]
        )
        return latest_df.filter(~col(self.deleted)) if self.deleted else latest_df

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all current rows. `schema` must include the keys, version and delete flag."""
        return self.current(self.table.read(schema))

    def current_for(self, batch: DataFrame, schema: StructType) -> DataFrame:
        """Return the current rows for the keys in `batch`. May include a few extra keys."""
        return self.current(
            lookup_by_keys(self.table, batch, self.table.layout_columns, schema)
        )

    def compact(self) -> None:
        """Remove superseded rows and tombstones from the table."""
        compact(self.table, self.table.partitions(), self.current, max_writes=1)
