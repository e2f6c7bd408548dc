"""Incremental ingestion of a landing folder written by upstream systems, one subfolder per feed.

Each file version is read once. Its validation result and the parsed data needed for loading are
stored, so later runs read only new and changed files but still report on all of them.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    map_keys,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scanledger.marts.mirrors import rebuild_derived
from scanledger.operators.merging import find_new_rows
from scanledger.plans.dashboards import reshoot_derivations
from scanledger.registers.comments import (
    COLUMNS,
    SEPARATOR,
    clean_records,
    read_comment_files,
)
from scanledger.registers.daily_flow import GRID_SHAPES
from scanledger.registers.reshoots import add_to_registry, read_uploads, registry_table
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import write_work_table
from scanledger.sinks.loads import insert_missing
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.delimited import has_columns
from scanledger.sources.folders import LandingFolder
from scanledger.sources.grids import parse_grid_files
from scanledger.sources.landed import (
    LANDING_ORDER,
    feed,
    parse_json_lines,
    parse_json_pages,
    log_rejects,
    stream_folder,
)
from scanledger.sources.tables import FILE_VERSION
from scanledger.streaming.landed import UPLOAD_INTERVAL, watch_uploads

UPLOADS = "uploads"

# Paginated JSON feeds -> (page schema, path to the records array).
_PAGE_FEEDS = {
    ("tickets",): ("array<string>", "page"),
    ("appeals", "dismissals"): (
        "struct<result: struct<items: array<string>>>",
        "page.result.items",
    ),
    ("crm_statuses", "crm_users"): ("struct<result: array<string>>", "page.result"),
}
_FIELD_PAGE_SCHEMA = "struct<result: struct<fields: map<string, string>>>"
_LINE_FEEDS = ("inpatient_studies", "inpatient_orders", "load_log")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate the output of `LandingFolder.read`, returning one row per file without raw content.

    Valid files are marked `accepted` with a `records` count; rejected files have a `reason`.
    Workbooks include their `cells`, and comment files include their cleaned `comment_rows`.
    """

    def build_check(
        df: DataFrame, record_count: Column, error_message: str, *extra_cols: str
    ) -> DataFrame:
        reject_reason = lit(error_message).alias("fault")
        return df.select(
            "file_path", record_count.alias("records"), reject_reason, *extra_cols
        )

    fields_df = parse_json_pages(feed(files_df, "crm_fields"), _FIELD_PAGE_SCHEMA)
    field_names = array_distinct(map_keys("page.result.fields"))
    lines_df = parse_json_lines(feed(files_df, *_LINE_FEEDS), "struct<entity: string>")
    object_counts_df = lines_df.groupBy("file_path").agg(
        nullifzero(count("record")).alias("objects")
    )
    comment_count = when(has_columns("comments"), size("records"))
    checks = [
        build_check(
            read_uploads(files_df), array_size("cells"), "no readable workbook", "cells"
        ),
        build_check(read_comment_files(files_df), comment_count, "no comments column"),
        build_check(
            parse_grid_files(feed(files_df, "grids"), GRID_SHAPES),
            zeroifnull(array_size("rows")),
            "",
        ),
        build_check(fields_df, array_size(field_names), "no whole JSON page of fields"),
        build_check(object_counts_df, col("objects"), "no line is a JSON object"),
    ]
    for feeds, (schema, records_path) in _PAGE_FEEDS.items():
        pages_df = parse_json_pages(feed(files_df, *feeds), schema)
        checks.append(
            build_check(
                pages_df, array_size(records_path), "no whole JSON page of records"
            )
        )
    results_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checks
    )
    comment_rows_df = (
        clean_records(read_comment_files(files_df), "file_path")
        .groupBy("file_path")
        .agg(
            sort_array(collect_list(struct("record_no", *COLUMNS))).alias(
                "comment_rows"
            )
        )
    )

    empty_reason = when(col("size_bytes") == 0, "empty")
    reject_reason = coalesce(
        empty_reason, "fault", lit("not the kind of file that its feed holds")
    )
    is_accepted = isnotnull("records")
    return (
        files_df.drop("body", "raw_bytes")
        .join(results_df, "file_path", "left")
        .join(comment_rows_df, "file_path", "left")
        .withColumns(
            {"accepted": is_accepted, "reason": when(~is_accepted, reject_reason)}
        )
        .drop("fault")
    )


def load_workbooks(warehouse: Warehouse, workbooks_df: DataFrame) -> None:
    """Load validated workbooks into the re-shoot registry, skipping versions already loaded."""
    loaded_table = warehouse.whole("loaded_workbooks")
    loaded_df = loaded_table.read(workbooks_df.select(FILE_VERSION).schema)
    pending_df = write_work_table(
        find_new_rows(workbooks_df, loaded_df, [FILE_VERSION])
    )
    add_to_registry(registry_table(warehouse), pending_df, load_no=1)
    insert_missing(loaded_table, pending_df.select(FILE_VERSION), [FILE_VERSION])


def landing_folder_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    newest_only: bool = False,
    follow: bool = False,
    every: timedelta = UPLOAD_INTERVAL,
    tables: str | None = None,
    afresh: bool = False,
) -> DataFrame:
    """Validate all files in the landing folder `data_dir`, and load the workbooks and comments.

    Rejected files are exported with their reasons and do not fail the job. Study numbers from the
    workbooks are added to the re-shoot registry; `newest_only` limits this to the most recently
    modified workbook. With `follow`, the job then keeps watching for uploads. If `tables` gives the
    source table directory, the hold tables are rebuilt from the stored mirrors after each load.
    With `afresh`, previously validated files are reprocessed.
    """
    warehouse = Warehouse(spark, target)
    folder = LandingFolder(spark, data_dir)

    def read_and_validate(files_df: DataFrame) -> DataFrame:
        contents_df = folder.read(files_df, binary_feeds=[UPLOADS])
        return validate_files(
            write_work_table(contents_df.sortWithinPartitions("feed"))
        )

    validation_cache = warehouse.parsed("checked_files", ["file_path"])
    validation_cache.refresh(folder.listing(), read_and_validate, afresh)
    validated_df = validation_cache.rows.read()

    rejected_df = validated_df.filter(~col("accepted")).select(
        "feed", "file_path", "reason"
    )
    log_rejects(rejected_df, "landed files")
    warehouse.export("rejected_files", rejected_df, run)
    comments_df = validated_df.select("file_id", inline("comment_rows"))
    warehouse.export("comment_csv_clean", comments_df, run, SEPARATOR)

    def rebuild_hold_tables() -> None:
        for name, derive in (
            reshoot_derivations(tables, run) if tables else {}
        ).items():
            rebuild_derived(warehouse, name, derive)

    workbooks_df = validated_df.filter(isnotnull("cells"))
    if newest_only:
        workbooks_df = workbooks_df.orderBy(*map(desc, LANDING_ORDER)).limit(1)
    load_workbooks(warehouse, workbooks_df)
    rebuild_hold_tables()
    if follow:
        uploads_df = stream_folder(
            spark, f"{data_dir}/{UPLOADS}", UPLOADS, as_text=False
        )
        new_uploads_df = uploads_df.join(
            feed(validated_df, UPLOADS).select("file_path"), "file_path", "left_anti"
        )
        watch_uploads(
            new_uploads_df,
            warehouse,
            datetime.min,
            every=every,
            after_cycle=rebuild_hold_tables,
        )
    return validated_df.select("file_id", "feed", "size_bytes", "accepted", "records")
