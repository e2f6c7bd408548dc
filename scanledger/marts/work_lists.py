"""Doctor work-list mart: counts of recently assigned studies by current state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from scanledger.marts.personnel import get_latest_assignees
from scanledger.marts.studies import (
    STUDY_KEY,
    WITHDRAWN,
    aggregate_exam_attributes,
    filter_study_rows,
    get_current_task_state,
)
from scanledger.operators.joins import KeyFilter
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import SIGNED_AT, read_tables

URGENT = "1"
STATES = ("signed", "withdrawn", "held", "waiting")

_ORDER_KEY = ["assignment_id"]


def count_work_lists(
    study_tasks: DataFrame,
    exams: DataFrame,
    staff: DataFrame,
    conclusions: DataFrame,
    run: Run,
    start: date,
) -> DataFrame:
    """Count studies last assigned on or after `start` by state, per job id and modality.

    History tables are pre-filtered to studies with a work-list entry in the window. All orders of
    those studies are included, since a later entry under another order reassigns the study.
    """
    entries = feed(study_tasks, "task")
    order_filter = KeyFilter(
        entries.filter(run.on_days("created_at", start, run.today)), _ORDER_KEY
    )
    study_filter = KeyFilter(order_filter.sift(filter_study_rows(exams)), STUDY_KEY)
    exams, conclusions, study_tasks = map(
        study_filter.sift, (exams, conclusions, study_tasks)
    )

    state = (
        when(isnotnull(SIGNED_AT), "signed")
        .when(col("queue_action") == WITHDRAWN, "withdrawn")
        .when(col("on_hold"), "held")
        .otherwise("waiting")
    )
    is_waiting = col("state") == "waiting"
    return (
        get_latest_assignees(KeyFilter(exams, _ORDER_KEY).sift(entries), exams, staff)
        .filter(run.on_days("assigned_at", start, run.today))
        .join(aggregate_exam_attributes(exams, "device_type"), STUDY_KEY)
        .join(
            conclusions.groupBy(*STUDY_KEY).agg(F.min(SIGNED_AT).alias(SIGNED_AT)),
            STUDY_KEY,
            "left",
        )
        .join(get_current_task_state(study_tasks), STUDY_KEY, "left")
        .withColumn("state", state)
        .groupBy("job_execution_id", "device_type", "task_list_fio")
        .agg(
            count("*").alias("studies"),
            *(count_if(col("state") == name).alias(name) for name in STATES),
            count_if(is_waiting & (col("queue_cito") == URGENT)).alias(
                "urgent_waiting"
            ),
            F.min(when(is_waiting, col("assigned_at"))).alias("oldest_waiting_at"),
        )
    )


def doctor_work_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 5,
) -> DataFrame:
    """Rebuild the work-list mart from studies assigned today or in the previous `days` days."""
    tables = read_tables(
        spark, data_dir, "study_tasks", "exams", "staff", "conclusions"
    )
    counts = count_work_lists(*tables, run, run.days_ago(days))
    mart = Warehouse(spark, target).whole("doctor_work_lists")
    replace_all(mart, with_load_metadata(counts, run))
    return mart.read(counts.schema)
