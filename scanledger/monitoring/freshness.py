"""Source freshness checks based on the data itself, regardless of the reported load status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from scanledger.functions.times import instant, seconds_between
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.monitoring.load_log import parse_load_events
from scanledger.operators.joins import KeyFilter, with_global_aggregate, lookup_join
from scanledger.operators.ranking import top_per_key
from scanledger.operators.shaping import create_values_df, union_with_label
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import append_snapshot
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import SIGNED_AT, read_tables

# If any of these is stale, the backlog dashboard is incorrect rather than just incomplete.
CRITICAL_SOURCES = ("exams", "conclusions")

# Trauma cases are rare, so this source needs a longer lookback window.
TRAUMA_LOOKBACK_DAYS = 3
MISSING_TIME_SENTINEL = datetime(1971, 1, 1)


def _get_recent_activity(
    exams: DataFrame, conclusions: DataFrame, study_tasks: DataFrame, run: Run
) -> dict[str, DataFrame]:
    """Return each source's recent activity as timestamps (`time`) with row counts (`rows`)."""

    def select_activity(df: DataFrame, time_col: str) -> DataFrame:
        return df.select(col(time_col).alias("time"), lit(1).alias("rows"))

    def get_task_activity(feed_name: str, days: int) -> DataFrame:
        recent_tasks = feed(study_tasks, feed_name).filter(
            run.since("created_at", run.days_ago(days))
        )
        return select_activity(recent_tasks, "created_at")

    recent_exams = exams.filter(run.since("conduct_date", run.yesterday))
    # A conclusion counts once per exam of its study. Aggregate before the join to avoid fan-out.
    candidate_conclusions = KeyFilter(recent_exams, STUDY_KEY).sift(
        filter_study_rows(conclusions)
    )
    conclusion_counts = candidate_conclusions.groupBy(*STUDY_KEY).agg(
        count("*").alias("rows")
    )
    concluded_exams = lookup_join(recent_exams, conclusion_counts, STUDY_KEY, "inner")
    current_holds = feed(study_tasks, "hold").filter(
        run.through("created_at", run.today)
        & (isnull("ended_at") | run.since("ended_at", run.yesterday))
    )
    return {
        "exams": select_activity(recent_exams, "conduct_date"),
        "conclusions": concluded_exams.select(
            col("conduct_date").alias("time"), "rows"
        ),
        "trauma": get_task_activity("trauma", TRAUMA_LOOKBACK_DAYS),
        "queue": get_task_activity("queue", 1),
        "hold": select_activity(current_holds, "created_at"),
    }


def check_sources(
    exams: DataFrame,
    conclusions: DataFrame,
    study_tasks: DataFrame,
    run: Run,
    critical: Sequence[str] = CRITICAL_SOURCES,
) -> DataFrame:
    """Return one row per backlog source with its recent row count and freshness status."""
    sources = _get_recent_activity(exams, conclusions, study_tasks, run)
    if unknown := set(critical) - sources.keys():
        raise ValueError(f"{min(unknown)} is none of the sources {', '.join(sources)}")
    counts_by_time = checkpoint(
        union_with_label(sources, "table_name")
        .groupBy("table_name", "time")
        .agg(F.sum("rows").alias("rows"))
    )
    totals = counts_by_time.groupBy("table_name").agg(F.sum("rows").alias("row_count"))
    has_second_row = (col("place") == 2) | (col("rows") > 1)
    latest_times = (
        top_per_key(counts_by_time, ["table_name"], [desc("time")], 2, "place")
        .groupBy("table_name")
        .agg(
            F.max("time").alias("newest"),
            F.max(when(has_second_row, col("time"))).alias("second_newest"),
        )
    )
    last_data = coalesce("newest", instant(MISSING_TIME_SENTINEL))
    status = (
        when(isnull("newest"), "no_data")
        .when(run.since("newest", run.today), "today")
        .when(run.since("newest", run.yesterday), "yesterday")
        .otherwise("older")
    )
    checks = checkpoint(
        create_values_df(exams.sparkSession, "table_name", list(sources))
        .join(totals.join(latest_times, "table_name"), "table_name", "left")
        .select(
            "table_name",
            col("table_name").isin(list(critical)).alias("critical"),
            zeroifnull("row_count").alias("row_count"),
            last_data.alias("last_data"),
            coalesce("second_newest", instant(MISSING_TIME_SENTINEL)).alias(
                "previous_data"
            ),
            status.alias("table_status"),
            seconds_between(last_data, run.now).alias("latency_seconds"),
        )
    )
    is_healthy = bool_and(~col("critical") | (col("table_status") == "today"))
    return with_global_aggregate(
        checks, "overall_status", when(is_healthy, "fit").otherwise("unfit")
    )


def measure_freshness(
    landed_files: DataFrame,
    exams: DataFrame,
    conclusions: DataFrame,
    study_tasks: DataFrame,
    run: Run,
) -> DataFrame:
    """Return each source's last completed load, latest timestamp and prior two days' row counts.

    A recent load with stale data indicates a loader that succeeds without delivering new rows.
    """

    def select_time(df: DataFrame, time_col: str) -> DataFrame:
        return df.select(col(time_col).alias("time"))

    trauma = feed(study_tasks, "trauma").filter(isnotnull("accession_number"))
    sources = {
        "exams": select_time(exams.filter(isnotnull("ae_title")), "conduct_date"),
        "conclusions": select_time(filter_study_rows(conclusions), SIGNED_AT),
        "trauma": select_time(trauma, "created_at"),
    }
    day = run.local_day("time")
    source_stats = (
        union_with_label(sources, "entity")
        .groupBy("entity")
        .agg(
            F.max("time").alias("max_source_date"),
            count_if(day == run.yesterday).alias("cnt_yesterday"),
            count_if(day == run.days_ago(2)).alias("cnt_day_before"),
        )
    )
    latest_loads = (
        parse_load_events(landed_files)
        .filter((col("event_type") == "completed") & col("entity").isin(*sources))
        .groupBy("entity")
        .agg(F.max("loaded").alias("etl_last_loaded"))
    )
    return (
        create_values_df(exams.sparkSession, "entity", list(sources))
        .withColumn("run_ts", run.now)
        .join(latest_loads, "entity", "left")
        .join(source_stats, "entity", "left")
        .fillna(0, ["cnt_yesterday", "cnt_day_before"])
    )


def source_health(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    critical: Sequence[str] = CRITICAL_SOURCES,
) -> DataFrame:
    """Check the backlog dashboard's sources and append the results to the health history.

    The overall status is `unfit` if any `critical` source has no data from today.
    """
    tables = read_tables(spark, data_dir, "exams", "conclusions", "study_tasks")
    checks = check_sources(*tables, run, critical)
    append_snapshot(Warehouse(spark, target).by_run("source_health"), checks, run)
    return checks


def freshness_log(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Append each source's last load time and latest data timestamp to the audit log."""
    tables = read_tables(
        spark, data_dir, "landed_files", "exams", "conclusions", "study_tasks"
    )
    metrics = checkpoint(measure_freshness(*tables, run))
    append_snapshot(Warehouse(spark, target).by_run("freshness_log"), metrics, run)
    return metrics
