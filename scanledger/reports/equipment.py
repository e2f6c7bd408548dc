"""Working hours of imaging devices, inferred from exam timestamps.

Devices do not log uptime, so there are two estimates per day: the number of clock hours with an
exam (slots), and the hours from the first exam to the last (span). Reports default to the last
full half-year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    isnotnull,
    weekofyear,
    when,
)

from scanledger.functions.numbers import rounded_ratio
from scanledger.functions.times import iso_year, month_start, on_dates, week_start
from scanledger.marts.inpatient import inpatient_studies
from scanledger.operators.aggregates import active_hours
from scanledger.run import DEFAULT_RUN, Period, Run
from scanledger.session import checkpoint
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import read_table, read_tables

# Maps AE title to the correct modality for devices registered under the wrong one.
Overrides = Mapping[str, str]

MODALITY_OVERRIDES = {
    "SCAN_C1": "CT",
    "SCAN_C2": "CT",
    "SCAN_M1": "MRI",
    "SCAN_M2": "MRI",
}
SCANNER_MODALITIES = ("CT", "MRI")
MEASURES = ("slots", "span")

OUTPATIENT_DEVICE_KEYS = ("modality", "ae_title", "conduct_mo_name", "conduct_mu_name")
INPATIENT_DEVICE_KEYS = ("device_type", "ae_title", "organisation", "unit_name")


def resolve_modality(overrides: Overrides) -> Column:
    cases = (
        when(col("ae_title") == title, modality)
        for title, modality in overrides.items()
    )
    return coalesce(*cases, "device_type")


def device_sort_order(device_keys: Sequence[str], *secondary_keys: str) -> list[str]:
    """Return the sort columns for a per-device report, starting with the AE title."""
    modality, title, *site_keys = device_keys
    return [title, *secondary_keys, modality, *site_keys]


def outpatient_exams(
    exams: DataFrame, run: Run, period: Period, overrides: Overrides
) -> DataFrame:
    """Filter to exams in `period` on known devices; add corrected `modality` and `local_time`."""
    is_known_device = isnotnull("ae_title") & isnotnull("conduct_mo_name")
    return exams.filter(
        is_known_device & run.on_days("conduct_date", *period)
    ).withColumns(
        {
            "modality": resolve_modality(overrides),
            "local_time": run.local_time("conduct_date"),
        }
    )


def daily_device_hours(exams: DataFrame) -> DataFrame:
    """Aggregate `outpatient_exams` into hours per AE title and day, across all sites."""
    label_aggs = dict.fromkeys(
        ("modality", "conduct_mo_name", "conduct_mu_name"), F.min
    )
    return active_hours(exams, ["ae_title"], "local_time", label_aggs)


def daily_scanner_hours(exams: DataFrame) -> DataFrame:
    """Aggregate `outpatient_exams` into hours per CT or MRI scanner, site and day."""
    scans = exams.filter(col("modality").isin(*SCANNER_MODALITIES))
    return active_hours(scans, OUTPATIENT_DEVICE_KEYS, "local_time")


def daily_inpatient_hours(
    landed_files: DataFrame, facilities: DataFrame, period: Period
) -> DataFrame:
    """Compute hours per inpatient device, site and day, using hospital timestamps as recorded."""
    studies = inpatient_studies(landed_files, facilities).filter(
        isnotnull("ae_title") & on_dates("date_time", *period)
    )
    return active_hours(studies, INPATIENT_DEVICE_KEYS, "date_time")


def weekly_hours(days: DataFrame, device_keys: Sequence[str]) -> DataFrame:
    """Sum hours per device and ISO week, and add each device's averages over its active weeks."""
    device_window = Window.partitionBy(*device_keys)

    def weekly_mean(column: str) -> Column:
        return rounded_ratio(
            F.sum(column).over(device_window), count("*").over(device_window), 1
        )

    return _sum_by_week(days, device_keys).select(
        *device_keys,
        "week_start",
        iso_year("week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "days_worked",
        *(f"hour_{name}" for name in MEASURES),
        *(weekly_mean(f"hour_{name}").alias(f"avg_{name}") for name in MEASURES),
    )


def device_totals(days: DataFrame, device_keys: Sequence[str]) -> DataFrame:
    """Return one row per device with total hours and averages per active week and day."""
    totals = (
        _sum_by_week(days, device_keys)
        .groupBy(*device_keys)
        .agg(
            count("*").alias("active_weeks"),
            F.sum("days_worked").alias("days_worked"),
            *(F.sum(f"hour_{name}").alias(f"total_{name}") for name in MEASURES),
        )
    )
    return totals.withColumns(
        {
            f"{name}_per_{unit}": rounded_ratio(f"total_{name}", count_col, 1)
            for unit, count_col in (("week", "active_weeks"), ("day", "days_worked"))
            for name in MEASURES
        }
    )


def pivot_by_day(days: DataFrame, device_keys: Sequence[str]) -> DataFrame:
    """Pivot hours into columns `d01` to `d31` per device, month and measure; idle days are null."""
    day_aggs = (
        expr(f"max(hours) FILTER (WHERE day = {n}) AS d{n:02d}") for n in range(1, 32)
    )
    return (
        days.select(
            *device_keys,
            month_start("work_day").alias("month_start"),
            dayofmonth("work_day").alias("day"),
            *(col(f"hour_{name}").alias(name) for name in MEASURES),
        )
        .unpivot([*device_keys, "month_start", "day"], MEASURES, "measure", "hours")
        .groupBy(*device_keys, "month_start", "measure")
        .agg(*day_aggs)
    )


def _sum_by_week(days: DataFrame, device_keys: Sequence[str]) -> DataFrame:
    """Sum daily hours per device and week.

    Each device has only one row per day, so repartitioning by device is safe and lets the weekly
    and per-device aggregations share a single shuffle.
    """
    return (
        days.repartition(*device_keys)
        .groupBy(*device_keys, week_start("work_day").alias("week_start"))
        .agg(
            count("*").alias("days_worked"),
            *(F.sum(f"hour_{name}").alias(f"hour_{name}") for name in MEASURES),
        )
    )


def resolve_report_period(run: Run, period: Period | None) -> Period:
    return period or run.last_full_period(months=6)


def _read_exams(
    spark: SparkSession,
    data_dir: str,
    run: Run,
    period: Period | None,
    overrides: Overrides,
) -> DataFrame:
    exams = read_table(spark, data_dir, "exams")
    return outpatient_exams(exams, run, resolve_report_period(run, period), overrides)


def _read_daily_inpatient_hours(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return daily_inpatient_hours(
        *read_tables(spark, data_dir, "landed_files", "facilities"), period
    )


def equipment_hours_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Export daily working hours per outpatient device, sorted by device and day."""
    days = checkpoint(
        daily_device_hours(_read_exams(spark, data_dir, run, period, overrides))
    )
    sort_keys = ["ae_title", "work_day"]
    Warehouse(spark, target).export("equipment_hours_daily", days, run, order=sort_keys)
    return days


def equipment_hours_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Export outpatient working hours as a device-by-day matrix for each measure."""
    days = daily_device_hours(_read_exams(spark, data_dir, run, period, overrides))
    matrix = checkpoint(pivot_by_day(days, ["ae_title"]))
    Warehouse(spark, target).export(
        "equipment_hours_matrix",
        matrix,
        run,
        by="measure",
        order=["ae_title", "month_start"],
    )
    return matrix


def equipment_hours_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Export the weekly working hours of outpatient CT and MRI scanners."""
    days = daily_scanner_hours(_read_exams(spark, data_dir, run, period, overrides))
    weeks = checkpoint(weekly_hours(days, OUTPATIENT_DEVICE_KEYS))
    sort_keys = ["week_start", *OUTPATIENT_DEVICE_KEYS]
    Warehouse(spark, target).export(
        "equipment_hours_weekly", weeks, run, order=sort_keys
    )
    return weeks


def equipment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Summarise utilisation per outpatient CT or MRI scanner."""
    days = daily_scanner_hours(_read_exams(spark, data_dir, run, period, overrides))
    return device_totals(days, OUTPATIENT_DEVICE_KEYS)


def equipment_device_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Summarise outpatient device utilisation per AE title, for all modalities."""
    days = daily_device_hours(_read_exams(spark, data_dir, run, period, overrides))
    return device_totals(days, ["ae_title"])


def inpatient_hours_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Return daily hours per inpatient device, and export matrices and device totals."""
    days = checkpoint(
        _read_daily_inpatient_hours(spark, data_dir, resolve_report_period(run, period))
    )
    warehouse = Warehouse(spark, target)
    matrix = pivot_by_day(days, INPATIENT_DEVICE_KEYS)
    sort_keys = device_sort_order(INPATIENT_DEVICE_KEYS, "month_start")
    warehouse.export(
        "inpatient_hours_matrix", matrix, run, by="measure", order=sort_keys
    )
    totals = device_totals(days, INPATIENT_DEVICE_KEYS)
    warehouse.export(
        "inpatient_device_totals",
        totals,
        run,
        order=device_sort_order(INPATIENT_DEVICE_KEYS),
    )
    return days


def inpatient_hours_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Export the weekly working hours of inpatient CT and MRI scanners, and their totals."""
    days = _read_daily_inpatient_hours(
        spark, data_dir, resolve_report_period(run, period)
    )
    days = checkpoint(days.filter(col("device_type").isin(*SCANNER_MODALITIES)))
    weeks = weekly_hours(days, INPATIENT_DEVICE_KEYS)
    warehouse = Warehouse(spark, target)
    warehouse.export(
        "inpatient_hours_weekly",
        weeks,
        run,
        order=["week_start", *INPATIENT_DEVICE_KEYS],
    )
    totals = device_totals(days, INPATIENT_DEVICE_KEYS)
    warehouse.export(
        "inpatient_scanner_totals",
        totals,
        run,
        order=device_sort_order(INPATIENT_DEVICE_KEYS),
    )
    return weeks


def inpatient_device_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Summarise utilisation per inpatient device."""
    days = _read_daily_inpatient_hours(
        spark, data_dir, resolve_report_period(run, period)
    )
    return device_totals(days, INPATIENT_DEVICE_KEYS)
