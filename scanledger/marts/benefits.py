"""Patient benefits as of the exam date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from scanledger.functions.columns import is_true
from scanledger.marts.ai_reports import read_sources, get_study_verdicts
from scanledger.marts.centre import get_centre_conclusions
from scanledger.marts.studies import (
    STUDY_KEY,
    age_group,
    aggregate_exam_attributes,
    select_facility_names,
    filter_study_rows,
    get_current_task_state,
)
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.operators.temporal import period_lookup
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import RESULT_TYPE, SIGNED_AT, read_tables

# Status codes for an active patient and an active benefit.
ACTIVE_PATIENT = "11"
ACTIVE_BENEFIT = "4"
OPEN_END = date(2099, 12, 31)

_COHORT_CONCLUSION_COLUMNS = (
    "conduct_date",
    "signed_at",
    "study_uid",
    "patient_id",
    "payment_source",
    "device_type",
    "diagnostic_name",
    RESULT_TYPE,
    "conduct_mo_name",
    "conduct_mu_name",
    "diag_code",
)


def with_benefit(
    df: DataFrame, benefits: DataFrame, run: Run, patient_col: str = "patient_id"
) -> DataFrame:
    """Add the patient's tracked `benefit` as of `conduct_day`, and its `benefit_start`."""
    periods = benefits.filter(
        col("benefit_code").isin(list(run.site_codes.benefits))
        & (col("patient_status_id") == ACTIVE_PATIENT)
        & (col("status_llo_id") == ACTIVE_BENEFIT)
    ).select(
        col("patient_id").alias(patient_col),
        col("benefit_short_name").alias("benefit"),
        col("start_date").alias("benefit_start"),
        coalesce("end_date", lit(OPEN_END)).alias("benefit_end"),
    )
    matched = period_lookup(
        df, periods, [patient_col], "conduct_day", "benefit_start", "benefit_end"
    )
    return matched.drop("benefit_end")


def select_cohort(
    conclusions: DataFrame,
    exams: DataFrame,
    benefits: DataFrame,
    facilities: DataFrame,
    reports: DataFrame,
    study_tasks: DataFrame,
    run: Run,
    start: date,
) -> DataFrame:
    """Return one row per centre study conducted since `start` whose patient had a benefit that day.

    Benefits are joined on the exam's patient, who may differ from the conclusion's patient.
    """
    recent_conclusions = checkpoint(
        get_centre_conclusions(conclusions, run)
        .filter(run.on_days("conduct_date", start, run.today))
        .withColumnRenamed(SIGNED_AT, "signed_at")
        .select(*STUDY_KEY, "conduct_day", *_COHORT_CONCLUSION_COLUMNS)
    )
    exams, study_tasks = map(
        KeyFilter(recent_conclusions, STUDY_KEY).sift, (exams, study_tasks)
    )
    exam_attrs = checkpoint(
        aggregate_exam_attributes(
            exams, "patient_id", "patient_age", "assignment_mu_id"
        )
    )
    benefits = checkpoint(KeyFilter(exam_attrs, ["patient_id"]).sift(benefits))
    joined = lookup_join(
        recent_conclusions,
        exam_attrs.withColumnRenamed("patient_id", "exam_patient"),
        STUDY_KEY,
        "inner",
    )
    eligible = with_benefit(joined, benefits, run, "exam_patient").filter(
        isnotnull("benefit")
    )

    studies = first_per_key(eligible, STUDY_KEY, _COHORT_CONCLUSION_COLUMNS)
    studies = studies.join(get_current_task_state(study_tasks), STUDY_KEY, "left")
    studies = lookup_join(
        studies, get_study_verdicts(reports, recent_conclusions), ["study_uid"]
    )
    referrers = select_facility_names(facilities, "assignment_mu_id", "referrer_name")
    return lookup_join(studies, referrers, ["assignment_mu_id"]).select(
        *STUDY_KEY,
        *_COHORT_CONCLUSION_COLUMNS,
        "assignment_mu_id",
        "referrer_name",
        age_group(),
        "norma_value",
        is_true("on_hold").alias("on_hold"),
        "hold_end",
        "hold_status",
        "referrer_job",
        "benefit",
    )


def exam_benefits(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Look up the patient's benefit as of each exam date."""
    exams, benefits = read_tables(spark, data_dir, "exams", "benefits")
    visits = filter_study_rows(exams).select(
        *STUDY_KEY, "patient_id", run.local_day("conduct_date").alias("conduct_day")
    )
    return with_benefit(visits.distinct(), benefits, run)


def benefit_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
    stored_reports: bool = False,
) -> DataFrame:
    """Refresh the mart of benefit recipients' studies for the last `days` conduct days."""
    table_names = (
        "conclusions",
        "exams",
        "benefits",
        "facilities",
        "ai_reports",
        "study_tasks",
    )
    start = run.days_ago(days - 1)
    tables = read_sources(spark, data_dir, table_names, target, stored_reports)
    cohort = select_cohort(*tables, run, start)
    mart = Warehouse(spark, target).dated("benefit_cohort", "conduct_day")
    cohort_with_day = cohort.withColumn("conduct_day", run.local_day("conduct_date"))
    replace_window(mart, with_load_metadata(cohort_with_day, run), start)
    return mart.read(cohort.schema)
