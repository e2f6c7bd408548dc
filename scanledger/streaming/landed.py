"""Streaming jobs over landed files: ticket pages and uploaded workbooks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    isnotnull,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scanledger.functions.text import normalise_study_number
from scanledger.functions.times import instant
from scanledger.operators.ranking import number_rows
from scanledger.operators.shaping import create_empty_df, with_load_metadata
from scanledger.registers.reshoots import (
    REGISTRY_SCHEMA,
    WATCHED_SINCE,
    add_to_registry,
    read_uploads,
    registry_table,
)
from scanledger.registers.tickets import (
    flatten_tickets,
    parse_ticket_versions,
    ticket_change_log,
    read_ticket_pages,
)
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import insert_missing
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import LANDING_ORDER, feed
from scanledger.sources.tables import stream_table
from scanledger.streaming.runner import run_stream

TICKET_INTERVAL = timedelta(hours=1)
UPLOAD_INTERVAL = timedelta(minutes=2)

_TICKET_STATUS_COLUMNS = (
    "ticket_key",
    "status_display",
    "assignee_display",
    "updated_at",
    "resolved_at",
)
_PROCESSED_UPLOAD_SCHEMA = "file_id long, readable boolean, found_ids long"


def ticket_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    follow: bool = False,
    every: timedelta = TICKET_INTERVAL,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert tickets for the run's year as their pages land, and return their statuses.

    Batches are append-only. Superseded rows are removed when their bucket is due for compaction,
    or at the end if `compact` is set. With `follow`, the stream can run past the run's year, so
    later years are included too.
    """
    warehouse = Warehouse(spark, target)
    change_log = ticket_change_log(warehouse)

    def build_changes(versions: DataFrame) -> DataFrame:
        return with_load_metadata(
            flatten_tickets(versions, run, run.today.year, or_later=follow), run
        )

    files = stream_table(spark, data_dir, "landed_files", files_per_batch)
    versions = parse_ticket_versions(read_ticket_pages(files))
    trigger_interval = every if follow else None
    checkpoint_dir = warehouse.progress_folder("support_tickets")
    run_stream(
        versions,
        lambda batch, _: change_log.add(build_changes(batch)),
        checkpoint_dir,
        trigger_interval,
    )
    if compact:
        change_log.compact()
    tickets = change_log.read(
        build_changes(create_empty_df(spark, versions.schema)).schema
    )
    return tickets.select(
        *_TICKET_STATUS_COLUMNS, col("file_id").alias("source_file_id")
    )


def watch_uploads(
    files: DataFrame,
    warehouse: Warehouse,
    since: datetime,
    files_per_cycle: int | None = None,
    every: timedelta | None = None,
    after_cycle: Callable[[], None] | None = None,
) -> DataFrame:
    """Load each workbook in the stream of landed `files` into the re-shoot registry exactly once.

    Files that landed before `since` predate the first start and are ignored. Returns one row per
    processed workbook: whether it was `readable`, and its `found_ids` and `added_ids` counts.
    """
    registry = registry_table(warehouse)
    processed_uploads = warehouse.sorted("handled_uploads", "file_id")
    study_numbers = array_compact(transform("cells.cell_text", normalise_study_number))
    found_id_count = zeroifnull(array_size(array_distinct(study_numbers))).cast("long")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for file_batch in _iter_file_batches(batch, files_per_cycle):
            workbooks = checkpoint(read_uploads(file_batch))
            add_to_registry(registry, workbooks, load_no=batch_id + 1)
            summary = workbooks.select(
                "file_id",
                isnotnull("cells").alias("readable"),
                found_id_count.alias("found_ids"),
            )
            insert_missing(processed_uploads, summary, ["file_id"])
            if after_cycle:
                after_cycle()

    uploads = feed(files, "uploads").filter(col("landed_at") >= instant(since))
    run_stream(uploads, process_batch, warehouse.progress_folder("uploads"), every)

    added_counts = (
        registry.read(StructType.fromDDL(REGISTRY_SCHEMA))
        .groupBy(col("first_file_id").alias("file_id"))
        .agg(count("*").alias("added_ids"))
    )
    summaries = processed_uploads.read(StructType.fromDDL(_PROCESSED_UPLOAD_SCHEMA))
    return summaries.join(added_counts, "file_id", "left").fillna({"added_ids": 0})


def _iter_file_batches(files: DataFrame, batch_size: int | None) -> Iterator[DataFrame]:
    """Yield `files` in landing order, in batches of at most `batch_size`."""
    if batch_size is None:
        yield files
        return
    numbered_files = checkpoint(
        number_rows(files.select(*LANDING_ORDER), LANDING_ORDER, "place")
    )
    for offset in range(0, numbered_files.count(), batch_size):
        batch_keys = numbered_files.filter(
            col("place").between(offset + 1, offset + batch_size)
        )
        yield files.join(batch_keys, "file_id", "left_semi")


def upload_watch_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    since: datetime = WATCHED_SINCE,
    files_per_cycle: int | None = None,
    follow: bool = False,
    every: timedelta = UPLOAD_INTERVAL,
) -> DataFrame:
    """Load each newly landed workbook into the re-shoot registry, `files_per_cycle` at a time."""
    files = stream_table(spark, data_dir, "landed_files")
    warehouse = Warehouse(spark, target)
    return watch_uploads(
        files, warehouse, since, files_per_cycle, every if follow else None
    )
