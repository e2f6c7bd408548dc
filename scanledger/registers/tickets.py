"""Help-desk tickets. Every change to a ticket lands as a new version in a JSON page."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    from_json,
    isnull,
    lit,
    substring,
    when,
)

from scanledger.functions.columns import prevent_inlining
from scanledger.functions.parsing import (
    DATE_ONLY,
    COMPACT_OFFSET_TIME,
    parse_integer,
    parse_time,
)
from scanledger.functions.text import is_non_empty
from scanledger.operators.merging import find_new_rows
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import LOAD_TIME, with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.changes import ChangeLog
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import (
    LANDING_ORDER,
    feed,
    parse_json_pages,
    explode_page_records,
    log_rejects,
    with_parsed_json,
)
from scanledger.sources.tables import read_table

log = logging.getLogger(__name__)

TRACKER_URL = "https://tracker.example/"

# Ticket column -> field of the tracker's JSON.
TIME_FIELDS = {
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "resolved_at": "resolvedAt",
    "status_start_time": "statusStartTime",
    "deadline": "deadline",
}
DISPLAY_FIELDS = {
    "status_display": "status",
    "previous_status_display": "previousStatus",
    "status_type_display": "statusType",
    "resolution_display": "resolution",
    "project_display": "project",
    "priority_display": "priority",
    "assignee_display": "assignee",
    "created_by_display": "createdBy",
    "resolved_by_display": "resolvedBy",
}
COUNT_FIELDS = {
    "external_comments": "commentWithExternalMessageCount",
    "internal_comments": "commentWithoutExternalMessageCount",
}

# Version ordering columns. Stored with each ticket so an older page never overwrites a newer one.
VERSION_ORDER = (*LANDING_ORDER, "position")

_TICKET_FIELDS = (
    "key: string, summary: string, tags: array<string>, Line: string",
    *(f"{field}: string" for field in (*TIME_FIELDS.values(), *COUNT_FIELDS.values())),
    *(f"{field}: struct<display: string>" for field in DISPLAY_FIELDS.values()),
)
TICKET_SCHEMA = f"struct<{', '.join(_TICKET_FIELDS)}>"


def read_ticket_pages(landed_files: DataFrame) -> DataFrame:
    """Parse pages as arrays of JSON strings, so a malformed ticket does not invalidate its page."""
    return parse_json_pages(feed(landed_files, "tickets"), "array<string>")


def parse_ticket_versions(pages: DataFrame) -> DataFrame:
    """Return one row per landed ticket version.

    `created_year` is read without time zone conversion, and is null if the timestamp is invalid.
    """
    raw_created_at = col("record.createdAt")
    is_valid_timestamp = parse_time(raw_created_at, COMPACT_OFFSET_TIME).isNotNull()
    return (
        explode_page_records(pages, "page")
        .withColumn("record", prevent_inlining(from_json("record", TICKET_SCHEMA)))
        .filter(is_non_empty("record.key"))
        .withColumn(
            "created_year",
            when(is_valid_timestamp, substring(raw_created_at, 1, 4).try_cast("int")),
        )
    )


def flatten_tickets(
    versions: DataFrame, run: Run, year: int, or_later: bool = False
) -> DataFrame:
    """Flatten the latest version of each ticket created in `year`, with timestamps in local time.

    If `or_later` is set, tickets created in later years are also included.
    """

    def parse_local_time(field: str) -> Column:
        return run.local_time(
            parse_time(f"record.{field}", COMPACT_OFFSET_TIME, DATE_ONLY)
        )

    created_year = col("created_year")
    latest_versions = first_per_key(
        versions.filter(created_year >= year if or_later else created_year == year),
        ["record.key"],
        [desc(name) for name in VERSION_ORDER],
    )
    # The support line can be plain text, a JSON array or a stringified list with single quotes.
    latest_versions = with_parsed_json(
        latest_versions, "lines", "record.Line", "array<string>", single_quotes=True
    )
    return latest_versions.select(
        col("record.key").alias("ticket_key"),
        "record.summary",
        *(parse_local_time(field).alias(name) for name, field in TIME_FIELDS.items()),
        *(
            col(f"record.{field}.display").alias(name)
            for name, field in DISPLAY_FIELDS.items()
        ),
        "record.tags",
        coalesce(array_join("lines", "; "), "record.Line").alias("support_line"),
        *(
            parse_integer(f"record.{field}", "int").alias(name)
            for name, field in COUNT_FIELDS.items()
        ),
        concat(lit(TRACKER_URL), "record.key").alias("issue_url"),
        *VERSION_ORDER,
    )


def count_by_year(versions: DataFrame) -> DataFrame:
    """Count distinct `tickets` and versions (`copies`) by creation year (null if unparseable)."""
    return versions.groupBy("created_year").agg(
        count_distinct("record.key").alias("tickets"), count("*").alias("copies")
    )


def ticket_change_log(warehouse: Warehouse) -> ChangeLog:
    """Return the change log that stores `flatten_tickets` rows with their load metadata.

    If the same version was loaded more than once, the latest load takes precedence.
    """
    return ChangeLog(
        warehouse.keyed("support_tickets", ["ticket_key"]), [*VERSION_ORDER, LOAD_TIME]
    )


def support_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    year: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Export the tickets created in `year` (default: the run's year) and upsert them by key.

    Only new or changed tickets are appended. Superseded rows are removed when their bucket is due
    for compaction, or immediately if `compact` is set.
    """
    pages = checkpoint(read_ticket_pages(read_table(spark, data_dir, "landed_files")))
    log_rejects(pages.filter(isnull("page")), "unreadable ticket pages")
    versions = parse_ticket_versions(pages)
    for created_year, ticket_count, _ in count_by_year(versions).collect():
        if created_year is None:
            log.warning(
                "skipped %d tickets with an unreadable creation time", ticket_count
            )
        else:
            log.info("%d tickets were created in %d", ticket_count, created_year)

    tickets = checkpoint(flatten_tickets(versions, run, year or run.today.year))
    export_rows = tickets.drop(*VERSION_ORDER)
    warehouse = Warehouse(spark, target)
    warehouse.export("support_tickets", export_rows, run)
    change_log = ticket_change_log(warehouse)
    batch = with_load_metadata(tickets, run)
    change_log.add(find_new_rows(batch, change_log.read(batch.schema), tickets.columns))
    if compact:
        change_log.compact()
    return change_log.read(batch.schema).select(*export_rows.columns)


def ticket_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed tickets by creation year, to show what a single-year load excludes."""
    return count_by_year(
        parse_ticket_versions(
            read_ticket_pages(read_table(spark, data_dir, "landed_files"))
        )
    )
