"""Reading time reports: the time from opening a study to signing its conclusion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when

from scanledger.functions.formatting import format_duration
from scanledger.functions.times import instant, seconds_between
from scanledger.marts.studies import (
    DONE,
    MAX_READING_SECONDS,
    filter_read_at_centre,
    filter_study_rows,
)
from scanledger.operators.aggregates import duration_stats
from scanledger.operators.ranking import latest_groups_per_key, number_rows
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import AUTHOR_NAME, READ_START, SIGNED_AT, read_table

PROCEDURE_CODE = "diagnostic_code"

# Accounts that sign conclusions without reading the study.
SERVICE_ACCOUNTS = ("Test Account", "Duty Supervisor")
SAMPLE_SIZE = 15_000

# The screening procedures whose protocol changed, and the effective date of the change.
CHANGED_CODES = ("33", "427")
PROTOCOL_CHANGE = date(2026, 2, 17)

DETAIL_COLUMNS = (
    "diagnostic_name",
    "conduct_mo_name",
    "conduct_mu_name",
    "device_type",
    "ae_title",
    "body_part",
    "doctor_fio",
)


def timed_conclusions(conclusions: DataFrame) -> DataFrame:
    """Filter to completed conclusions with non-null start and signing timestamps."""
    has_timestamps = isnotnull(READ_START) & isnotnull(SIGNED_AT)
    return filter_study_rows(conclusions).filter(
        (col("assignment_status") == DONE) & has_timestamps
    )


def aggregate_readings(conclusions: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one reading per study and procedure, from first opening to first signature.

    Each of `columns` is aggregated with `min`. Readings that end before they start are dropped
    as clock errors.
    """
    return (
        timed_conclusions(conclusions)
        .withColumnRenamed(AUTHOR_NAME, "doctor_fio")
        .groupBy(PROCEDURE_CODE, "accession_number")
        .agg(
            *(F.min(column).alias(column) for column in columns),
            F.min(READ_START).alias("describe_start"),
            F.min(SIGNED_AT).alias("describe_end"),
        )
        .filter(col("describe_start") <= col("describe_end"))
        .withColumn(
            "duration_seconds", seconds_between("describe_start", "describe_end")
        )
    )


def typical_conclusions(
    conclusions: DataFrame, run: Run, skip_authors: Sequence[str]
) -> DataFrame:
    """Return the centre's `timed_conclusions`, excluding those signed by `skip_authors`."""
    doctor_conclusions = filter_read_at_centre(conclusions, run).filter(
        ~col(AUTHOR_NAME).isin(*skip_authors)
    )
    return timed_conclusions(doctor_conclusions)


def typical_readings(
    conclusions: DataFrame, run: Run, skip_authors: Sequence[str], *columns: str
) -> DataFrame:
    """Return the centre's readings, excluding `skip_authors` and outliers left open for hours."""
    readings = aggregate_readings(
        typical_conclusions(conclusions, run, skip_authors), *columns
    )
    return readings.filter(col("duration_seconds") <= MAX_READING_SECONDS)


def sample_readings(
    conclusions: DataFrame, run: Run, size: int, skip_authors: Sequence[str]
) -> DataFrame:
    """Return the latest `size` typical readings per procedure, numbered by `recency_rank`."""
    return latest_groups_per_key(
        typical_conclusions(conclusions, run, skip_authors),
        keys=[PROCEDURE_CODE],
        member="accession_number",
        time=READ_START,
        collapse=lambda df: typical_readings(df, run, skip_authors, *DETAIL_COLUMNS),
        start="describe_start",
        limit=size,
        rank="recency_rank",
        now=run.now,
    )


def summarise_sample(sample: DataFrame) -> DataFrame:
    """Summarise reading times per procedure as `H:MM:SS`, ranking numeric codes first."""
    keys = [PROCEDURE_CODE, "diagnostic_name"]
    summary = duration_stats(sample, keys, "duration_seconds", unit=60)
    numeric_code = when(
        col(PROCEDURE_CODE).rlike(r"\A[0-9]{1,18}\z"),
        col(PROCEDURE_CODE).try_cast("long"),
    )
    return number_rows(
        summary, [numeric_code.asc_nulls_last(), *keys], "sort_position"
    ).select(
        *keys,
        col("sort_position").cast("int"),
        col("n").alias("n_studies"),
        format_duration("mean").alias("avg_time"),
        *(
            format_duration(col(stat) * 60).alias(f"{stat}_time")
            for stat in ("median", "min", "max")
        ),
    )


def duration_stats_in_minutes(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-key duration stats: mean in seconds, and median, min and max in whole minutes."""
    stats = duration_stats(
        readings, keys, "duration_seconds", 60, {"diagnostic_name": F.min}
    )
    return stats.select(
        *keys,
        "diagnostic_name",
        col("n").alias("n_studies"),
        col("mean").alias("avg_seconds"),
        *(col(stat).alias(f"{stat}_minutes") for stat in ("median", "min", "max")),
    )


def daily_means(
    conclusions: DataFrame,
    run: Run,
    days: int,
    skip_authors: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Average typical reading times by signing date and `keys` over the last `days` x 24 hours."""
    recent_conclusions = conclusions.filter(
        col(SIGNED_AT) >= instant(run.as_of - timedelta(days=days))
    )
    return (
        typical_readings(
            recent_conclusions, run, skip_authors, "diagnostic_name", "device_type"
        )
        .withColumnRenamed("device_type", "modality")
        .groupBy(run.local_day("describe_end").alias("report_date"), *keys)
        .agg(
            count("*").alias("n_studies"), avg("duration_seconds").alias("avg_seconds")
        )
        .withColumn("avg_time", format_duration("avg_seconds"))
    )


def _export_with_details(
    warehouse: Warehouse, name: str, summary: DataFrame, readings: DataFrame, run: Run
) -> None:
    """Export a summary and its underlying readings, so the results can be verified manually."""
    warehouse.export(name, summary, run)
    warehouse.export(f"{name}_details", readings, run, by=PROCEDURE_CODE)


def reading_time_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    size: int = SAMPLE_SIZE,
    skip_authors: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Rebuild the table of the latest reading times per procedure."""
    sample = sample_readings(
        read_table(spark, data_dir, "conclusions"), run, size, skip_authors
    )
    table = Warehouse(spark, target).whole("reading_time_sample")
    replace_all(table, with_load_metadata(sample, run))
    return table.read(sample.schema)


def reading_time_sample_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    size: int = SAMPLE_SIZE,
    skip_authors: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Summarise the latest reading times per procedure, and export them with their detail rows."""
    conclusions = read_table(spark, data_dir, "conclusions")
    sample = checkpoint(sample_readings(conclusions, run, size, skip_authors))
    summary = summarise_sample(sample).orderBy("sort_position")
    _export_with_details(
        Warehouse(spark, target), "reading_time_sample_report", summary, sample, run
    )
    return summary


def reading_time_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 30,
    skip_authors: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Rebuild the mart of mean reading time per day, procedure and modality."""
    conclusions = read_table(spark, data_dir, "conclusions")
    daily_stats = daily_means(
        conclusions,
        run,
        days,
        skip_authors,
        [PROCEDURE_CODE, "diagnostic_name", "modality"],
    )
    mart = Warehouse(spark, target).whole("reading_time_daily")
    replace_all(mart, with_load_metadata(daily_stats, run))
    return mart.read(daily_stats.schema)


def reading_time_daily_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    days: int = 30,
    skip_authors: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Report mean reading time per day and procedure name, combining codes that share a name."""
    conclusions = read_table(spark, data_dir, "conclusions")
    return daily_means(
        conclusions, run, days, skip_authors, ["diagnostic_name", "modality"]
    )


def reading_time_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 90,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Export statistics for all the centre's recent readings, optionally filtered to `codes`."""
    recent_conclusions = filter_read_at_centre(
        read_table(spark, data_dir, "conclusions"), run
    ).filter(run.since(READ_START, run.days_ago(days)))
    if codes is not None:
        recent_conclusions = recent_conclusions.filter(
            col(PROCEDURE_CODE).isin(list(codes))
        )
    readings = checkpoint(aggregate_readings(recent_conclusions, *DETAIL_COLUMNS))
    summary = checkpoint(duration_stats_in_minutes(readings, [PROCEDURE_CODE]))
    _export_with_details(
        Warehouse(spark, target), "reading_time_stats", summary, readings, run
    )
    return summary


def reading_time_before_after(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    codes: Sequence[str] = CHANGED_CODES,
    change: date = PROTOCOL_CHANGE,
    days: int = 30,
) -> DataFrame:
    """Export a comparison of reading times in the `days` before and after a protocol change."""
    period = (change - timedelta(days=days), change + timedelta(days=days - 1))
    period_conclusions = filter_read_at_centre(
        read_table(spark, data_dir, "conclusions"), run
    ).filter(col(PROCEDURE_CODE).isin(list(codes)) & run.on_days(READ_START, *period))
    phase = when(run.since("describe_start", change), "after").otherwise("before")
    readings = checkpoint(
        aggregate_readings(period_conclusions, *DETAIL_COLUMNS).withColumn(
            "phase", phase
        )
    )
    summary = checkpoint(duration_stats_in_minutes(readings, [PROCEDURE_CODE, "phase"]))
    _export_with_details(
        Warehouse(spark, target), "reading_time_before_after", summary, readings, run
    )
    return summary
