"""Month-to-date doctor scorecards: work units, monthly quota (norm) and month-end projection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from scanledger.functions.formatting import format_day, format_figure, format_percent
from scanledger.functions.numbers import round_half_even
from scanledger.functions.times import month_start
from scanledger.marts.ai_reports import read_sources
from scanledger.marts.workload import price_first_conclusions
from scanledger.operators.joins import lookup_join
from scanledger.run import Run
from scanledger.session import checkpoint
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import AUTHOR_ID, SIGNED_AT

SOURCES = ("staff", "conclusions", "ai_reports", "tariffs")

# Monthly work units, hours and working days for one full-time equivalent (FTE).
FULL_NORM = 3801
FULL_HOURS = 162.8
FULL_DAYS = 21

# The roster is a single-day snapshot of the plan, so scorecards must be run as of that date.
ROSTER_RUN = Run(as_of=datetime(2026, 6, 22, 9, 0))


def _monthly_norm(run: Run) -> Column:
    """Compute the quota from planned hours if tracked, else from FTE (prorated for new hires)."""
    hours = col("monthly_hours")
    by_hours = (
        FULL_NORM * when(hours > FULL_HOURS, FULL_HOURS).otherwise(hours) / FULL_HOURS
    )
    by_fte = FULL_NORM * col("rate")
    is_new_hire = month_start("start_work") == run.today.replace(day=1)
    return (
        when(isnotnull("done_hours"), by_hours)
        .when(is_new_hire, by_fte * col("all_days") / FULL_DAYS)
        .otherwise(by_fte)
    )


def _projected_work_units() -> Column:
    units = col("units").cast("double")
    by_hours = try_divide(units * col("monthly_hours"), "done_hours")
    by_days = try_divide(units * col("all_days"), "days_done")
    return round_half_even(
        when(isnotnull("monthly_hours"), by_hours).otherwise(by_days)
    )


def compute_doctor_scorecards(
    staff: DataFrame,
    conclusions: DataFrame,
    reports: DataFrame,
    tariffs: DataFrame,
    run: Run,
) -> DataFrame:
    """Compute month-to-date metrics through yesterday for each roster entry.

    Doctors on sick leave or without a recipient ID are excluded. Entries with identical results
    are deduplicated into one row, whose `plan` holds the rate and hours of one of them.
    """
    signed_conclusions = conclusions.filter(run.through(SIGNED_AT, run.yesterday))
    units_by_doctor = (
        price_first_conclusions(signed_conclusions, reports, tariffs, run)
        .filter(col("doc_date") >= run.yesterday.replace(day=1))
        .groupBy(col(AUTHOR_ID).alias("medical_employee_id"))
        .agg(F.sum("coefficient").alias("units"))
    )
    roster = staff.filter(
        (col("record_type") == "roster")
        & (col("sick") == 0)
        & (col("recipient_id") != 0)
    )
    return (
        lookup_join(roster, units_by_doctor, ["medical_employee_id"])
        .withColumn("units", zeroifnull("units").cast("decimal(18,2)"))
        .groupBy(
            "medical_employee_id",
            "recipient_id",
            "fio",
            "department",
            "units",
            _monthly_norm(run).alias("norm"),
            _projected_work_units().alias("projected"),
        )
        .agg(F.max(struct("rate", "done_hours", "monthly_hours")).alias("plan"))
        .withColumn("projected_share", try_divide("projected", "norm"))
        .withColumn("achieved_share", try_divide("units", "norm"))
    )


def format_scorecard_columns(run: Run) -> dict[str, Column]:
    """Return column expressions that format the scorecard metrics for display."""
    return {
        "report_date": format_day(lit(run.today)),
        "units_text": format_figure("units"),
        "norm_text": format_figure("norm"),
        "projected_text": format_figure("projected"),
        "projected_pct": format_percent("projected_share"),
        "achieved_pct": format_percent("achieved_share"),
    }


def doctor_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = ROSTER_RUN,
) -> DataFrame:
    """Compute the month-to-date work units, quota and projection for all doctors."""
    return compute_doctor_scorecards(
        *read_sources(spark, data_dir, SOURCES, target), run
    ).drop("plan")


def doctor_scorecard_text(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = ROSTER_RUN,
) -> DataFrame:
    """Format the scorecards and export them to the outbox. The messaging service sends them."""
    scorecards = doctor_scorecard(spark, data_dir, target=target, run=run)
    text_cols = (
        column.alias(name) for name, column in format_scorecard_columns(run).items()
    )
    messages = checkpoint(scorecards.select("recipient_id", "fio", *text_cols))
    Warehouse(spark, target).export("scorecard_outbox", messages, run)
    return messages
