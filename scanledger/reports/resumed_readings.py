"""Reading times corrected for pauses.

Raw reading time includes idle time, e.g. when a doctor defers a study overnight. The corrected
time is measured from when the reading was last resumed, according to the status log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from scanledger.functions.columns import is_true, sort_key
from scanledger.functions.formatting import format_duration
from scanledger.functions.times import seconds_between
from scanledger.marts.clinical_events import with_nearest_event
from scanledger.marts.studies import filter_read_at_centre
from scanledger.operators.aggregates import duration_stats
from scanledger.reports.reading_time import PROCEDURE_CODE, aggregate_readings
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import AUTHOR_JOB, READ_START, read_tables

ANALYSED_SINCE = date(2025, 6, 1)


def analysed_readings(conclusions: DataFrame, run: Run, since: date) -> DataFrame:
    """Return the centre's readings with their `raw_seconds`, patient ID and author job ID."""
    recent_conclusions = filter_read_at_centre(conclusions, run).filter(
        run.since(READ_START, since)
    )
    readings = aggregate_readings(recent_conclusions, "patient_id", AUTHOR_JOB)
    return readings.withColumnRenamed("duration_seconds", "raw_seconds")


def correct_reading_times(
    readings: DataFrame,
    status_changes: DataFrame,
    run: Run,
    since: date,
    with_chain: bool = True,
) -> DataFrame:
    """Recompute each reading's duration from the time its matched event was last resumed.

    Falls back to the original start if the resume time is null or later than the signing time.
    """
    recent_changes = status_changes.filter(run.since("change_time", since))
    is_resumed = is_true(col("last_running") <= col("describe_end"))
    corrected_start = when(is_resumed, col("last_running")).otherwise(
        col("describe_start")
    )
    return with_nearest_event(
        readings, recent_changes, "describe_end", with_chain
    ).select(
        "accession_number",
        PROCEDURE_CODE,
        "describe_start",
        "describe_end",
        "event_id",
        "cnt_deferred",
        "status_chain",
        is_resumed.alias("used_last_running"),
        "raw_seconds",
        seconds_between(corrected_start, "describe_end").alias("corrected_seconds"),
    )


def summarise_corrections(corrected_readings: DataFrame) -> DataFrame:
    """Compute the correction rate and mean, median and max raw and corrected time per procedure."""
    measures = ("raw", "corrected")
    durations = corrected_readings.select(
        PROCEDURE_CODE,
        col("used_last_running").cast("long").alias("resumed"),
        *(col(f"{measure}_seconds").alias(measure) for measure in measures),
    ).unpivot([PROCEDURE_CODE, "resumed"], measures, "measure", "seconds")
    stats = duration_stats(
        durations, [PROCEDURE_CODE, "measure"], "seconds", rollups={"resumed": F.sum}
    )
    return stats.groupBy(PROCEDURE_CODE).agg(
        F.max("n").alias("n_studies"),
        (F.max("resumed") / F.max("n")).alias("corrected_share"),
        *(
            F.max(when(col("measure") == measure, col(stat))).alias(f"{measure}_{stat}")
            for measure in measures
            for stat in ("mean", "median", "max")
        ),
    )


def get_longest_readings(
    conclusions: DataFrame, status_changes: DataFrame, run: Run, since: date, count: int
) -> DataFrame:
    """Return the top `count` readings by raw duration. Only these are joined to the status log."""
    sort_order = sort_key(-col("raw_seconds"), "accession_number", PROCEDURE_CODE)
    top_readings = (
        analysed_readings(conclusions, run, since).orderBy(sort_order).limit(count)
    )
    entry = struct(
        sort_order.alias("order"),
        "accession_number",
        PROCEDURE_CODE,
        format_duration("raw_seconds").alias("raw_time"),
        format_duration("corrected_seconds").alias("corrected_time"),
        "cnt_deferred",
        "status_chain",
    )
    return (
        correct_reading_times(top_readings, status_changes, run, since)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select((col("index") + 1).alias("place"), "entry.*")
        .drop("order")
    )


def _load_corrected_readings(
    spark: SparkSession, data_dir: str, run: Run, since: date, with_chain: bool
) -> DataFrame:
    conclusions, status_changes = read_tables(
        spark, data_dir, "conclusions", "status_changes"
    )
    readings = analysed_readings(conclusions, run, since)
    return correct_reading_times(readings, status_changes, run, since, with_chain)


def reading_time_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    start: date = ANALYSED_SINCE,
) -> DataFrame:
    """Export all readings since `start` with their raw and corrected durations."""
    readings = checkpoint(
        _load_corrected_readings(spark, data_dir, run, start, with_chain=True)
    )
    Warehouse(spark, target).export("reading_time_corrected", readings, run)
    return readings


def reading_time_correction_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    start: date = ANALYSED_SINCE,
) -> DataFrame:
    """Summarise the effect of the pause correction on reading times per procedure."""
    return summarise_corrections(
        _load_corrected_readings(spark, data_dir, run, start, with_chain=False)
    )


def longest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    start: date = ANALYSED_SINCE,
    count: int = 20,
) -> DataFrame:
    """List the longest readings with their status history for manual review."""
    tables = read_tables(spark, data_dir, "conclusions", "status_changes")
    return get_longest_readings(*tables, run, start, count)
