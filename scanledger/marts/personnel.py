"""Resolve job ids to employee names, and studies to their latest assignee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull, when

from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.operators.joins import lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.session import write_work_table
from scanledger.sources.landed import feed
from scanledger.sources.tables import read_table, read_tables

NAME_OPEN_END_DATE = date(2023, 1, 1)

# The two personnel sources use different sentinel end dates for open-ended versions.
JOB_OPEN_END_DATE = date(2099, 12, 31)
OPEN_END_OF_JOB = date(2299, 12, 31)


def build_name_spans(staff: DataFrame) -> DataFrame:
    """Return one row per job id and name, with the validity period of the matching job versions.

    An employee's versions with the same name are merged into one span, ignoring gaps. A job
    version matches every name whose span contains the version's end date.
    """
    versions = staff.filter(col("edate") >= NAME_OPEN_END_DATE)
    name_spans = (
        versions.filter(col("record_type") == "employee")
        .groupBy("medical_employee_id", "fio", "cur")
        .agg(F.min("sdate").alias("name_from"), F.max("edate").alias("name_to"))
    )
    end_date = when(col("edate") == OPEN_END_OF_JOB, JOB_OPEN_END_DATE).otherwise(
        col("edate")
    )
    job_spans = (
        versions.filter((col("record_type") == "job") & isnotnull("doctor_id"))
        .groupBy("medical_employee_id", "doctor_id", end_date.alias("job_to"))
        .agg(F.min("sdate").alias("job_from"))
    )
    return (
        job_spans.join(name_spans, "medical_employee_id")
        .filter(col("job_to").between(col("name_from"), col("name_to")))
        .groupBy("doctor_id", "fio")
        .agg(F.min("job_from").alias("job_from"), F.max("job_to").alias("job_to"))
    )


def get_latest_assignees(
    study_tasks: DataFrame, exams: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return each study's latest work-list entry, with the most recent name for its job id.

    Work-list entries are keyed by order, not by study. They are deduplicated to the latest entry
    per order before the join to studies, so an order with many entries causes no fan-out.
    """
    latest_first = [desc_nulls_last("assigned_at"), "job_execution_id"]
    entries = (
        feed(study_tasks, "task")
        .filter(isnotnull("assignment_id"))
        .select(
            "assignment_id", col("created_at").alias("assigned_at"), "job_execution_id"
        )
    )
    study_entries = lookup_join(
        filter_study_rows(exams).select(*STUDY_KEY, "assignment_id"),
        first_per_key(entries, ["assignment_id"], latest_first),
        ["assignment_id"],
        "inner",
    )
    latest_names = first_per_key(
        build_name_spans(staff), ["doctor_id"], [desc("job_to"), "fio"]
    ).select(
        col("doctor_id").alias("job_execution_id"), col("fio").alias("task_list_fio")
    )
    latest_entries = first_per_key(
        study_entries.drop("assignment_id"), STUDY_KEY, latest_first
    )
    return lookup_join(
        latest_entries, write_work_table(latest_names), ["job_execution_id"]
    )


def doctor_name_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve job ids to employee names by matching job and employee validity periods."""
    return build_name_spans(read_table(spark, data_dir, "staff"))


def study_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doctor most recently assigned to each study."""
    return get_latest_assignees(
        *read_tables(spark, data_dir, "study_tasks", "exams", "staff")
    )
