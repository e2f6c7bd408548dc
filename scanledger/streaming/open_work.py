"""Streaming tables of open work: deferred readings and studies without a conclusion.

Each is a streaming aggregation whose result does not depend on arrival order. Spark keeps a few
values per key in its state store and emits the keys that a batch changed, which are then upserted
into or deleted from the table. Rows can arrive arbitrarily late, so state is never evicted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when

from scanledger.functions.times import hours_between
from scanledger.marts.backlog import TRACKED_SINCE
from scanledger.marts.clinical_events import DEFERRED, RUNNING, filter_valid_changes
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.changes import ChangeLog
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import SIGNED_AT, stream_table
from scanledger.streaming.runner import run_stream

UPDATE_INTERVAL = timedelta(minutes=5)


def maintain_open_items(
    states: DataFrame,
    key: str,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the streaming aggregation `states` into a table, deleting rows marked `is_closed`."""
    change_log = ChangeLog(
        warehouse.keyed(name, [key]), version=["batch_id"], deleted="is_closed"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        change_log.add(batch.withColumn("batch_id", lit(batch_id).cast("long")))

    run_stream(states, process_batch, warehouse.progress_folder(name), every)
    change_log.compact()
    return change_log.table.read(states.drop("is_closed").schema)


def aggregate_deferral_states(status_changes: DataFrame) -> DataFrame:
    """Aggregate the latest change, deferral count and first running time per clinical event.

    Duplicates affect only the count, so only deferrals are deduplicated, which keeps the state small.
    """
    changes = filter_valid_changes(status_changes).select(
        "event_id", "change_time", "status"
    )
    is_deferral = col("status") == DEFERRED
    change_time = col("change_time")

    def latest_change_matches(condition: Column) -> Column:
        return F.max(when(condition, change_time)).eqNullSafe(F.max(change_time))

    # Break ties on change time by treating the greatest status as the latest.
    is_deferred = latest_change_matches(is_deferral) & ~latest_change_matches(
        col("status") > DEFERRED
    )
    return (
        changes.filter(is_deferral)
        .distinct()
        .unionByName(changes.filter(~is_deferral))
        .groupBy("event_id")
        .agg(
            F.max(change_time).alias("deferred_since"),
            count_if(is_deferral).alias("cnt_deferred"),
            F.min(when(col("status") == RUNNING, change_time)).alias("first_running"),
            (~is_deferred).alias("is_closed"),
        )
    )


def aggregate_description_states(
    exams: DataFrame, conclusions: DataFrame, run: Run
) -> DataFrame:
    """Aggregate each study's first exam and whether a signed conclusion has closed it."""
    opened = (
        filter_study_rows(exams)
        .filter(isnotnull("ae_title") & run.since("conduct_date", TRACKED_SINCE))
        .select(
            *STUDY_KEY, "conduct_date", "device_type", lit(False).alias("is_closed")
        )
    )
    closed = (
        filter_study_rows(conclusions)
        .filter(isnotnull(SIGNED_AT))
        .select(*STUDY_KEY, lit(True).alias("is_closed"))
    )
    return (
        opened.unionByName(closed, allowMissingColumns=True)
        .groupBy(*STUDY_KEY)
        .agg(
            F.min("conduct_date").alias("conduct_date"),
            F.min("device_type").alias("device_type"),
            bool_or("is_closed").alias("is_closed"),
        )
    )


def deferred_readings_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    follow: bool = False,
    every: timedelta = UPDATE_INTERVAL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of currently deferred clinical events and when each was deferred."""
    states = aggregate_deferral_states(
        stream_table(spark, data_dir, "status_changes", files_per_batch)
    )
    warehouse = Warehouse(spark, target)
    trigger_interval = every if follow else None
    return maintain_open_items(
        states, "event_id", warehouse, "deferred_readings", trigger_interval
    )


def undescribed_studies_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    follow: bool = False,
    every: timedelta = UPDATE_INTERVAL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of studies without a conclusion, and return it with waiting times."""
    exams = stream_table(spark, data_dir, "exams", files_per_batch)
    conclusions = stream_table(spark, data_dir, "conclusions", files_per_batch)
    states = aggregate_description_states(exams, conclusions, run)
    warehouse = Warehouse(spark, target)
    trigger_interval = every if follow else None
    open_studies = maintain_open_items(
        states, "accession_number", warehouse, "undescribed_studies", trigger_interval
    )
    return open_studies.withColumn(
        "waiting_hours", hours_between("conduct_date", run.now)
    )
