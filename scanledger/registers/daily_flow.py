"""Daily study and report counts, scraped from dashboards and stored in a shared sheet."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    get,
    inline,
    max_by,
    row_number,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scanledger.operators.joins import lookup_join
from scanledger.operators.merging import find_new_rows
from scanledger.operators.ranking import first_per_key
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import upsert
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.grids import GridShape, parse_integer_cells, parse_grid_files
from scanledger.sources.landed import LANDING_ORDER, feed
from scanledger.sources.tables import read_table

log = logging.getLogger(__name__)

# Index of each dashboard table, and its number of header rows and data columns.
SIGNED, CONDUCTED, PARTNER_STUDIES, PARTNER_READS, CORRECTED, VALIDATED = range(6)
GRID_SHAPES = (
    GridShape(2, 10),
    GridShape(3, 6),
    GridShape(1, 3),
    GridShape(1, 3),
    GridShape(2, 10),
    GridShape(1, 1),
)

# Sheet column -> (source table, column position). The omitted positions are subtotals.
SHEET_COLUMNS = {
    "signed_ct": (SIGNED, 0),
    "signed_mmg": (SIGNED, 2),
    "signed_mri": (SIGNED, 4),
    "signed_xr_adult": (SIGNED, 6),
    "signed_xr_child": (SIGNED, 7),
    "validated": (VALIDATED, 0),
    "conducted_ct": (CONDUCTED, 0),
    "conducted_mmg": (CONDUCTED, 1),
    "conducted_mri": (CONDUCTED, 2),
    "conducted_xr_adult": (CONDUCTED, 3),
    "conducted_xr_child": (CONDUCTED, 4),
    "partner_studies_mmg": (PARTNER_STUDIES, 0),
    "partner_studies_xr": (PARTNER_STUDIES, 1),
    "partner_reads_mmg": (PARTNER_READS, 0),
    "partner_reads_xr": (PARTNER_READS, 1),
}

# Column positions of the five conducted-study counts in the correction table.
CORRECTED_POSITIONS = (0, 2, 4, 6, 7)

REFRESHED_DAYS = 7
SHEET_KEY = ["board", "report_date"]

_PLACEMENT_SCHEMA = "board string, report_date date, sheet_row int, placed_by long"


def _read_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_grid_files(
        feed(read_table(spark, data_dir, "landed_files"), "grids"), GRID_SHAPES
    )


def parse_dated_rows(scrapes: DataFrame) -> DataFrame:
    """Return one row per dated grid row, with its `measures` parsed as integers."""
    return scrapes.select("file_id", "board", inline("rows")).select(
        "file_id",
        "table_index",
        "row_index",
        "board",
        "report_date",
        parse_integer_cells("cells").alias("measures"),
    )


def align_series(scrapes: DataFrame, run: Run, days: int = REFRESHED_DAYS) -> DataFrame:
    """Pivot each board's latest scrape to one wide row per date for the last `days` days.

    Yesterday's conducted-study counts are still incomplete in their source table, so the last
    complete row of the correction table overrides them. `is_corrected` flags the affected rows.
    """

    def last_row_measures(table_index: int) -> Column:
        return max_by(
            "measures", when(col("table_index") == table_index, col("row_index"))
        )

    latest_scrapes = first_per_key(
        scrapes.filter(size("rows") > 0),
        ["board"],
        [desc(name) for name in LANDING_ORDER],
    )
    series = {
        table_index: col(f"table_{table_index}")
        for table_index in range(len(GRID_SHAPES))
    }
    correction = series.pop(CORRECTED)
    is_complete_row = size("measures") == GRID_SHAPES[CORRECTED].data_columns
    is_corrected = (col("report_date") == run.yesterday) & correction.isNotNull()
    corrected_counts = array(
        *(get(correction, position) for position in CORRECTED_POSITIONS)
    )
    series[CONDUCTED] = when(is_corrected, corrected_counts).otherwise(
        series[CONDUCTED]
    )
    return (
        parse_dated_rows(latest_scrapes)
        .filter(col("report_date") >= run.days_ago(days - 1))
        .filter((col("table_index") != CORRECTED) | is_complete_row)
        .groupBy(*SHEET_KEY)
        .agg(
            *(
                last_row_measures(table_index).alias(f"table_{table_index}")
                for table_index in range(len(GRID_SHAPES))
            )
        )
        .filter(coalesce(*series.values()).isNotNull())
        .select(
            *SHEET_KEY,
            *(
                get(series[table_index], position).alias(name)
                for name, (table_index, position) in SHEET_COLUMNS.items()
            ),
            is_corrected.alias("is_corrected"),
        )
    )


def dates_to_write(
    scrapes: DataFrame, run: Run, days: int = REFRESHED_DAYS
) -> DataFrame:
    """Return one row per scrape and date to write, looking back `days` from its landing date."""
    start_date = date_sub(run.local_day("landed_at"), days - 1)
    rows_to_write = F.filter(
        "rows",
        lambda row: (row["table_index"] != CORRECTED)
        & (row["report_date"] >= start_date),
    )
    dates = explode(array_distinct(rows_to_write["report_date"])).alias("report_date")
    return scrapes.select(*LANDING_ORDER, "board", dates)


def assign_sheet_rows(writes: DataFrame, existing_placements: DataFrame) -> DataFrame:
    """Assign the next free sheet row to each new date, ordered by scrape and date.

    Only the first write of each date is numbered, so each window partition has one row per day.
    """
    first_writes = find_new_rows(
        first_per_key(writes, SHEET_KEY, LANDING_ORDER), existing_placements, SHEET_KEY
    )
    row_offsets = existing_placements.groupBy("board").agg(
        (F.max("sheet_row") + 1).alias("used_rows")
    )
    landing_window = Window.partitionBy("board").orderBy(*LANDING_ORDER, "report_date")
    return first_writes.join(row_offsets, "board", "left").select(
        *SHEET_KEY,
        (zeroifnull("used_rows") + row_number().over(landing_window) - 1).alias(
            "sheet_row"
        ),
        col("file_id").alias("placed_by"),
    )


def report_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text cells of all scraped dashboards into dated rows of integers."""
    return parse_dated_rows(_read_scrapes(spark, data_dir))


def daily_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = REFRESHED_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Align the last `days` of each dashboard and, unless `dry_run`, upsert them into the sheet."""
    aligned = checkpoint(align_series(_read_scrapes(spark, data_dir), run, days))
    boards = aligned.groupBy("board").agg(bool_or("is_corrected").alias("is_corrected"))
    if uncorrected_count := boards.filter(~col("is_corrected")).count():
        log.warning(
            "%d boards lack the correction for %s", uncorrected_count, run.yesterday
        )

    daily_counts = aligned.drop("is_corrected")
    if not dry_run:
        sheet = Warehouse(spark, target).dated("daily_flow", "report_date", "month")
        upsert(sheet, daily_counts, SHEET_KEY)
    return daily_counts


def flow_upsert_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Plan which sheet rows each scrape overwrites and which it appends.

    Formulas and charts reference sheet rows, so each date's row is persisted and never changes.
    """
    writes = checkpoint(dates_to_write(_read_scrapes(spark, data_dir), run))
    placements = Warehouse(spark, target).whole("daily_flow_rows")
    schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    placements.append(assign_sheet_rows(writes, placements.read(schema)))

    change_kind = when(col("placed_by") == col("file_id"), "append").otherwise(
        "replace"
    )
    return lookup_join(writes, placements.read(schema), SHEET_KEY).select(
        "file_id", "report_date", "board", change_kind.alias("change_kind"), "sheet_row"
    )
