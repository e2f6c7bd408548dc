"""The registry of studies that required a re-shoot, built from workbooks uploaded by clinics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from scanledger.functions.text import normalise_study_number
from scanledger.functions.times import instant
from scanledger.operators.ranking import first_per_key
from scanledger.session import checkpoint
from scanledger.sinks.loads import insert_missing
from scanledger.sinks.table import Table
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import LANDING_ORDER, feed, log_rejects
from scanledger.sources.tables import read_table
from scanledger.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = "accession_number string, load_no int, first_file_id long"

# Workbooks landed before this time form the initial load; later ones are loaded incrementally.
WATCHED_SINCE = datetime(2026, 6, 1)


class LoadCounts(NamedTuple):
    """Per-load counts of new accession numbers, already registered ones and invalid cells."""

    added: int
    known: int
    invalid: int


def registry_table(warehouse: Warehouse) -> Table:
    """Return the registry, sorted by accession number so recent-study lookups scan few files."""
    return warehouse.sorted("reshoot_registry", "accession_number")


def read_uploads(landed_files: DataFrame, newest_only: bool = False) -> DataFrame:
    return read_workbooks(feed(landed_files, "uploads"), newest_only)


def extract_accession_numbers(workbooks: DataFrame) -> DataFrame:
    """Return one row per `read_workbooks` cell, with its `accession_number` or null if invalid."""
    cells = workbooks.select(*LANDING_ORDER, inline("cells"))
    return cells.withColumn("accession_number", normalise_study_number("cell_text"))


def add_to_registry(registry: Table, workbooks: DataFrame, load_no: int) -> LoadCounts:
    """Insert new accession numbers, each with the id of the first workbook that contained it."""
    cells = extract_accession_numbers(workbooks)
    accession_numbers = first_per_key(
        cells.filter(isnotnull("accession_number")), ["accession_number"], LANDING_ORDER
    ).select(
        "accession_number",
        lit(load_no).alias("load_no"),
        col("file_id").alias("first_file_id"),
    )
    added_count = insert_missing(registry, accession_numbers, ["accession_number"])
    distinct_count, invalid_count = cells.agg(
        count_distinct("accession_number"), count_if(isnull("accession_number"))
    ).first()
    counts = LoadCounts(added_count, distinct_count - added_count, invalid_count)
    log.info(
        "re-shoot load %d: %d added, %d already known, %d invalid cells",
        load_no,
        *counts,
    )
    return counts


def _read_uploads_and_report_rejects(
    spark: SparkSession, data_dir: str, newest_only: bool = False
) -> DataFrame:
    workbooks = checkpoint(
        read_uploads(read_table(spark, data_dir, "landed_files"), newest_only)
    )
    log_rejects(workbooks.filter(isnull("cells")), "unreadable workbooks")
    return workbooks


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read column A of every uploaded workbook and normalise the study numbers in it."""
    return extract_accession_numbers(
        _read_uploads_and_report_rejects(spark, data_dir)
    ).drop("landed_at")


def reshoot_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (WATCHED_SINCE,),
    newest_only: bool = False,
) -> DataFrame:
    """Load all uploaded workbooks into the registry, or only the latest if `newest_only` is set.

    Workbooks are split into batches by landing time at `cutoffs`. Loads are numbered from 1.
    """
    workbooks = _read_uploads_and_report_rejects(spark, data_dir, newest_only)
    registry = registry_table(Warehouse(spark, target))
    landed_at = col("landed_at")
    load_intervals = pairwise(map(instant, [datetime.min, *cutoffs, datetime.max]))
    for load_no, (start, end) in enumerate(load_intervals, start=1):
        add_to_registry(
            registry,
            workbooks.filter((landed_at >= start) & (landed_at < end)),
            load_no,
        )
    return registry.read(StructType.fromDDL(REGISTRY_SCHEMA))
