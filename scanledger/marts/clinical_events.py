"""Clinical events (a doctor's sessions with a patient's record), derived from the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from scanledger.functions.formatting import format_duration
from scanledger.functions.times import seconds_between
from scanledger.operators.aggregates import concat_in_time_order, build_rollup_columns
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.temporal import nearest_join
from scanledger.session import checkpoint
from scanledger.sources.tables import AUTHOR_JOB, read_table

RUNNING = "RUNNING"
DEFERRED = "DEFERRED"

_JOB_ID = "medical_employee_job_info_id"
_EVENT_KEYS = ["event_id", "patient_id", _JOB_ID]


def filter_valid_changes(status_changes: DataFrame) -> DataFrame:
    return status_changes.filter(isnotnull("change_time") & isnotnull("status"))


def build_event_history(
    status_changes: DataFrame, with_chain: bool = True
) -> DataFrame:
    """Return one row per event with its status chain and the time from first to last RUNNING status.

    The chain is expensive to compute and is left null if `with_chain` is False.
    """
    running_at = when(col("status") == RUNNING, col("change_time"))
    changes = filter_valid_changes(status_changes).withColumns(
        {
            "cnt_deferred": (col("status") == DEFERRED).cast("long"),
            "first_running": running_at,
            "last_running": running_at,
        }
    )
    rollups = {"cnt_deferred": F.sum, "first_running": F.min, "last_running": F.max}
    if with_chain:
        events = concat_in_time_order(
            changes, _EVENT_KEYS, "change_time", "status", " -> ", rollups
        )
    else:
        null_chain = lit(None).cast("string").alias("chain")
        events = changes.groupBy(*_EVENT_KEYS).agg(
            null_chain, *build_rollup_columns(rollups)
        )
    deferred_time = format_duration(
        seconds_between("first_running", "last_running"), hour_digits=2
    )
    return events.withColumnRenamed("chain", "status_chain").withColumn(
        "deferred_time", deferred_time
    )


def with_nearest_event(
    readings: DataFrame,
    status_changes: DataFrame,
    signed_at_col: str,
    with_chain: bool = True,
) -> DataFrame:
    """Add the history of the event in which each reading most likely took place.

    There is no direct join key. Among events with the same `patient_id` and author job id, the one
    with `first_running` nearest to `signed_at_col` is selected. Matching needs only event
    timestamps, so status chains are built afterwards, and only for matched events.
    """
    join_keys = ["patient_id", _JOB_ID]
    readings = checkpoint(readings.withColumnRenamed(AUTHOR_JOB, _JOB_ID))
    candidate_changes = KeyFilter(readings, join_keys).sift(status_changes)
    if with_chain:
        candidate_changes = checkpoint(candidate_changes)
    events = checkpoint(build_event_history(candidate_changes, with_chain=False))
    matched = nearest_join(
        readings,
        events,
        join_keys,
        signed_at_col,
        "first_running",
        tie_break="event_id",
    )
    if with_chain:
        matched = checkpoint(matched.drop("status_chain"))
        matched_changes = checkpoint(
            KeyFilter(matched, _EVENT_KEYS).sift(candidate_changes)
        )
        matched = lookup_join(
            matched,
            build_event_history(matched_changes).select(*_EVENT_KEYS, "status_chain"),
            _EVENT_KEYS,
        )
    return matched.withColumn("cnt_deferred", zeroifnull("cnt_deferred")).drop(_JOB_ID)


def clinical_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status log to one row per clinical event."""
    return build_event_history(read_table(spark, data_dir, "status_changes"))
