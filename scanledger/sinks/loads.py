"""Load strategies for writing a batch to a stored table.

Every strategy is idempotent, creates the table if it does not exist, resolves columns by name, and
touches only the affected partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, raise_error, struct, when
from pyspark.sql.types import StructType

from scanledger.functions.times import DAY, instant
from scanledger.operators.joins import KeyFilter, filter_by_keys
from scanledger.operators.merging import (
    normalise_null_keys,
    find_new_rows,
    get_latest_versions,
    upsert_rows,
)
from scanledger.operators.shaping import LOAD_TIME, create_empty_df, with_load_metadata
from scanledger.run import Run
from scanledger.session import cached
from scanledger.sinks.table import DatePartitionedTable, RunPartitionedTable, Table

log = logging.getLogger(__name__)

# Compact an appended partition once it contains files from more than this many writes.
MAX_WRITES = 32

# Combines the existing rows of the affected partitions with a batch, returning their replacement.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Reduces the accumulated rows of some partitions to those retained after compaction.
Condense = Callable[[DataFrame], DataFrame]


def replace_all(table: Table, batch: DataFrame, keep_if_empty: bool = False) -> int:
    """Overwrite the whole table with `batch`. With `keep_if_empty`, an empty batch is a no-op."""
    if keep_if_empty and table.exists() and batch.isEmpty():
        return 0
    return table.overwrite(batch, also=table.partitions())


def replace_window(
    table: DatePartitionedTable,
    batch: DataFrame,
    start_date: date,
    clear_if_empty: bool = False,
) -> None:
    """Replace all rows dated `start_date` or later with `batch`, preserving earlier rows.

    Dates in the window that are missing from the batch are deleted. An empty batch more likely
    means an upstream outage than no activity, so it is a no-op unless `clear_if_empty` is set. A
    null date or a date before `start_date` fails the load before anything is replaced.
    """
    date_col = F.col(table.day)
    window_error = raise_error(
        f"the batch has rows outside the window that starts on {start_date}"
    )
    batch = batch.withColumn(
        table.day, when(date_col >= start_date, date_col).otherwise(window_error)
    )

    start_partition = table.partition_of(start_date)
    affected = {
        partition for partition in table.partitions() if partition >= start_partition
    }
    if not affected:
        table.overwrite(batch)
        return
    with cached(batch):
        if not clear_if_empty and batch.isEmpty():
            log.warning(
                "the batch for %s is empty; the stored window stays", table.path
            )
        elif start_partition == table.partition_of(start_date - DAY):
            retained_df = table.read(partitions=[start_partition]).filter(
                date_col < start_date
            )
            table.overwrite(
                batch.unionByName(retained_df, allowMissingColumns=True), also=affected
            )
        else:
            table.overwrite(batch, also=affected)


def replace_days(table: DatePartitionedTable, batch: DataFrame) -> None:
    """Overwrite only the dates present in `batch`."""
    if table.period == "day":
        table.overwrite(batch)
    else:
        upsert(table, batch, [table.day])


def append_snapshot(
    table: RunPartitionedTable,
    batch: DataFrame,
    run: Run,
    keep: timedelta | None = None,
) -> int:
    """Write `batch` as a snapshot at the run's load time and expire snapshots older than `keep`."""
    expired = set()
    if keep is not None:
        cutoff = table.partition_of(run.as_of - keep)
        expired = {partition for partition in table.partitions() if partition < cutoff}
    return table.overwrite(
        with_load_metadata(batch, run), also={table.partition_of(run.as_of), *expired}
    )


def append_log(
    table: Table, events_df: DataFrame, time_col: str, run: Run, keep: timedelta
) -> int:
    """Upsert distinct events with this run's load metadata and expire those older than `keep`."""
    is_recent = F.col(time_col) >= instant(run.as_of - keep)
    batch = with_load_metadata(
        events_df.filter(is_recent & (F.col(time_col) <= run.now)).distinct(), run
    )
    retained_df = table.read(batch.schema).filter(is_recent)
    return replace_all(table, upsert_rows(retained_df, batch, events_df.columns))


def merge(
    table: Table, batch: DataFrame, keys: Sequence[str], combine: Combine
) -> set[str]:
    """Rewrite the batch keys' existing and target partitions as `combine(existing_df, batch)`.

    Returns the rewritten partitions. If the keys do not determine the partition, locating them
    requires a full table scan; use a `KeyIndex` to avoid it.
    """
    if not table.exists():
        table.overwrite(combine(create_empty_df(table.spark, batch.schema), batch))
        return _split_oversized(table, table.partitions())
    with cached(batch):
        affected = table.partitions_of(batch)
        if not set(table.layout_columns) <= set(keys):
            existing_df = table.read(batch.schema)
            affected |= table.partitions_of(
                filter_by_keys(
                    existing_df, batch, normalise_null_keys(batch, keys), "left_semi"
                )
            )
        if affected:
            table.overwrite(
                combine(table.read(partitions=affected), batch), also=affected
            )
    return _split_oversized(table, affected)


def _split_oversized(table: Table, partitions: set[str]) -> set[str]:
    """Split any oversized `partitions` and return the resulting set, including unsplit ones."""
    unaffected = table.partitions() - partitions
    table.split(table.oversized(partitions))
    return table.partitions() - unaffected


def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], delete_if: str | None = None
) -> None:
    """Insert or replace the rows for each key in `batch`, leaving other keys unchanged.

    `delete_if` names a flag column in the batch. Flagged keys are deleted; the flag is not stored.
    """

    def combine(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if delete_if is None:
            return upsert_rows(existing_df, changes_df, keys)
        unchanged_df = find_new_rows(existing_df, changes_df, keys).drop(delete_if)
        upserts_df = changes_df.filter(~F.col(delete_if)).drop(delete_if)
        return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)

    merge(table, batch, keys, combine)


def make_latest_version_combiner(
    keys: Sequence[str],
    version_cols: Sequence[str] = (LOAD_TIME,),
    batch_wins_ties: bool = False,
) -> Combine:
    """Return a combiner that keeps each key's latest version, regardless of load order.

    Null and '' are treated as the same key value. If an existing and an incoming row tie on
    version, both are kept unless they are identical or `batch_wins_ties` is set.
    """
    order_by = [*version_cols, "_is_new"] if batch_wins_ties else version_cols

    def combine(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
            incoming_df.withColumn("_is_new", lit(batch_wins_ties)),
            allowMissingColumns=True,
        )
        return get_latest_versions(combined_df, keys, order_by).drop("_is_new")

    return combine


def merge_latest(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (LOAD_TIME,),
    batch_wins_ties: bool = False,
) -> set[str]:
    """Merge `batch` using `make_latest_version_combiner` and return the rewritten partitions."""
    return merge(
        table,
        batch,
        keys,
        make_latest_version_combiner(keys, version_cols, batch_wins_ties),
    )


def deduplicate_table(
    table: Table,
    schema: StructType,
    keys: Sequence[str],
    version_cols: Sequence[str] = (LOAD_TIME,),
    partitions: Collection[str] | None = None,
) -> int:
    """Remove superseded rows and exact duplicates from a table or the given `partitions`.

    These come from writes that were interrupted between partitions or bypassed the merge. Distinct
    rows with the same version, such as one with a null key and one with '', are valid.
    Returns the number of keys repaired.
    """
    existing_df = table.read(schema, partitions)
    version = struct(*version_cols)
    key_cols = (
        col.alias(key) for col, key in zip(normalise_null_keys(existing_df, keys), keys)
    )
    duplicate_keys_df = (
        existing_df.groupBy(*existing_df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(
            ((F.max("_copies") > 1) | (F.min(version) < F.max(version))).alias(
                "_repeated"
            )
        )
        .filter("_repeated")
    )
    num_duplicate_keys = duplicate_keys_df.count()
    if num_duplicate_keys:
        log.warning(
            "%s has %d repeated keys; keeping their newest rows",
            table.path,
            num_duplicate_keys,
        )
        duplicates_df = filter_by_keys(
            existing_df,
            duplicate_keys_df,
            normalise_null_keys(existing_df, keys),
            "left_semi",
        )
        affected = table.partitions_of(duplicates_df)
        table.overwrite(
            get_latest_versions(table.read(partitions=affected), keys, version_cols),
            affected,
        )
    return num_duplicate_keys


def lookup_by_keys(
    table: Table, batch: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Return stored rows matching the keys in `batch` (null-safe). May include a few extra keys.

    The table layout is used to prune the scan, and a `KeyFilter` filters its output.
    """
    if not table.exists():
        return create_empty_df(table.spark, schema)
    is_partitioned_by_key = set(table.layout_columns) <= set(keys)
    existing_df = (
        table.rows_near(batch, schema) if is_partitioned_by_key else table.read(schema)
    )
    return KeyFilter(batch, keys, nulls_match=True).sift(existing_df)


def insert_missing(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    condense: Condense | None = None,
    max_writes: int = MAX_WRITES,
) -> int:
    """Append rows whose keys are not yet in the table and return the number inserted.

    `batch` must have one row per key. Affected partitions are then compacted as needed.
    """
    if not table.exists():
        num_inserted = table.append(batch)
        affected = table.partitions()
    else:
        with cached(batch):
            affected = table.partitions_of(batch)
            num_inserted = table.append(
                find_new_rows(
                    batch, lookup_by_keys(table, batch, keys, batch.schema), keys
                )
            )
    compact(table, affected, condense, max_writes)
    return num_inserted


def compact(
    table: Table,
    partitions: Collection[str],
    condense: Condense | None = None,
    max_writes: int = MAX_WRITES,
) -> None:
    """Rewrite any of `partitions` with more than `max_writes` writes, applying `condense` if given.

    Oversized partitions also have `condense` applied, and are split if still too large.
    """
    oversized = table.oversized(partitions)
    write_limits = {
        name: 1 if condense and name in oversized else max_writes for name in partitions
    }
    if fragmented := {
        name for name in partitions if table.count_writes(name) > write_limits[name]
    }:
        df = table.read(partitions=fragmented)
        table.overwrite(condense(df) if condense else df, also=fragmented)
    table.split(oversized)


def add_missing_columns(
    table: Table, schema: StructType, defaults: Mapping[str, object] | None = None
) -> list[str]:
    """Add the columns in `schema` that are missing from the table and return their names.

    Existing rows are backfilled with `defaults`, or null. They are rewritten once so that a null
    written later can be distinguished from a value that was never loaded.
    """
    if not table.exists():
        table.create(schema)
        return schema.names
    existing_df, defaults = table.read(), defaults or {}
    new_cols = {
        field.name: lit(defaults.get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in existing_df.columns
    }
    if new_cols and not table.overwrite(existing_df.withColumns(new_cols)):
        table.create(existing_df.withColumns(new_cols).schema)
    return list(new_cols)
