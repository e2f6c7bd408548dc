"""Export of the four equipment hours reports as sorted CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanledger.operators.shaping import union_with_label
from scanledger.reports.equipment import (
    INPATIENT_DEVICE_KEYS,
    MEASURES,
    MODALITY_OVERRIDES,
    OUTPATIENT_DEVICE_KEYS,
    SCANNER_MODALITIES,
    Overrides,
    device_sort_order,
    daily_device_hours,
    device_totals,
    resolve_report_period,
    daily_inpatient_hours,
    outpatient_exams,
    daily_scanner_hours,
    weekly_hours,
)
from scanledger.run import DEFAULT_RUN, Period, Run
from scanledger.session import checkpoint
from scanledger.sinks.exports import read_export
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import read_tables

_COMMON_DEVICE_KEYS = ("modality", "ae_title", "organisation", "unit_name")


class _Report(NamedTuple):
    rows: DataFrame
    period: str
    device: Sequence[str]
    order: Sequence[str]
    days: DataFrame
    summed_by: Sequence[str]

    def export(self, warehouse: Warehouse, name: str, run: Run) -> DataFrame:
        """Write the report and its summary, then read the report back with common column names."""
        summary = device_totals(self.days, self.summed_by)
        warehouse.export(f"{name}_summary", summary, run, order=self.summed_by)
        export_dir = warehouse.export(name, self.rows, run, order=self.order)
        return read_export(warehouse.spark, export_dir, self.rows.schema).select(
            "line_no",
            col(self.period).alias("period_start"),
            *(
                col(key).alias(alias)
                for key, alias in zip(self.device, _COMMON_DEVICE_KEYS)
            ),
            *(col(f"hour_{measure}").cast("long") for measure in MEASURES),
        )


def _build_daily_report(
    days: DataFrame, device_keys: Sequence[str], summed_by: Sequence[str]
) -> _Report:
    return _Report(
        days,
        "work_day",
        device_keys,
        device_sort_order(device_keys, "work_day"),
        days,
        summed_by,
    )


def _build_weekly_report(days: DataFrame, device_keys: Sequence[str]) -> _Report:
    weeks = weekly_hours(days, device_keys)
    return _Report(
        weeks,
        "week_start",
        device_keys,
        ["week_start", *device_keys],
        days,
        device_sort_order(device_keys),
    )


def equipment_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Export the daily and weekly hours of outpatient and inpatient devices, each with a summary.

    Daily reports are sorted by device and weekly reports by week. Returns all report rows read
    back from the exported files, so the output can be validated.
    """
    exams, *inpatient_tables = read_tables(
        spark, data_dir, "exams", "landed_files", "facilities"
    )
    period = resolve_report_period(run, period)
    warehouse = Warehouse(spark, target)
    exams = outpatient_exams(exams, run, period, overrides)
    device_hours = checkpoint(daily_device_hours(exams))
    scanner_hours = checkpoint(daily_scanner_hours(exams))
    inpatient_hours = checkpoint(daily_inpatient_hours(*inpatient_tables, period))
    inpatient_scanner_hours = inpatient_hours.filter(
        col("device_type").isin(*SCANNER_MODALITIES)
    )
    reports = {
        "equipment_hours_daily": _build_daily_report(
            device_hours, OUTPATIENT_DEVICE_KEYS, summed_by=["ae_title"]
        ),
        "inpatient_hours_daily": _build_daily_report(
            inpatient_hours,
            INPATIENT_DEVICE_KEYS,
            device_sort_order(INPATIENT_DEVICE_KEYS),
        ),
        "equipment_hours_weekly": _build_weekly_report(
            scanner_hours, OUTPATIENT_DEVICE_KEYS
        ),
        "inpatient_hours_weekly": _build_weekly_report(
            inpatient_scanner_hours, INPATIENT_DEVICE_KEYS
        ),
    }
    exported_dfs = {
        name: report.export(warehouse, name, run) for name, report in reports.items()
    }
    return union_with_label(exported_dfs, "report")
