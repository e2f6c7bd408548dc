"""Quarterly counts of the centre's studies and conclusions by referring facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, substring

from scanledger.marts.ai_reports import read_sources
from scanledger.marts.centre import (
    SITE_DIMENSIONS,
    get_centre_conclusions,
    with_exam_and_ai_result,
)
from scanledger.marts.studies import (
    STUDY_KEY,
    age_group,
    aggregate_exam_attributes,
    select_facility_names,
    filter_read_at_centre,
)
from scanledger.operators.joins import lookup_join
from scanledger.run import DEFAULT_RUN, Period, Run
from scanledger.sources.tables import READING_FACILITY, RESULT_TYPE, read_tables

REFERRER = "assignment_mu_id"


def count_diagnoses(
    conclusions: DataFrame,
    exams: DataFrame,
    reports: DataFrame,
    facilities: DataFrame,
    run: Run,
    period: Period,
) -> DataFrame:
    """Count distinct studies conducted in `period` by site, referrer, diagnosis and AI result.

    Diagnoses are grouped by the first letter of their code.
    """
    period_conclusions = get_centre_conclusions(conclusions, run).filter(
        run.on_days("conduct_date", *period)
    )
    code_letter = substring("diag_code", 1, 1).alias("diag_code_letter")
    counts = (
        with_exam_and_ai_result(period_conclusions, exams, reports)
        .groupBy(
            *SITE_DIMENSIONS,
            READING_FACILITY,
            REFERRER,
            code_letter,
            "norma_value",
            age_group(),
        )
        .agg(count_distinct("accession_number").alias("cnt"))
    )
    for join_key, name_col in (
        (READING_FACILITY, "centre_name"),
        (REFERRER, "referrer_name"),
    ):
        counts = lookup_join(
            counts, select_facility_names(facilities, join_key, name_col), [join_key]
        )
    return counts.select(
        *SITE_DIMENSIONS,
        "centre_name",
        REFERRER,
        "referrer_name",
        "diag_code_letter",
        "norma_value",
        "age_group",
        "cnt",
    )


def count_referrals(
    conclusions: DataFrame,
    exams: DataFrame,
    facilities: DataFrame,
    run: Run,
    period: Period,
) -> DataFrame:
    """Count conclusions in `period` per referrer, repeating the count for each child facility.

    Counts are aggregated before the join to child facilities, so they are not additive across
    children. Children with the same name share one row, with the count multiplied by their number.
    """
    group_keys = [
        "conduct_day",
        "device_type",
        "conduct_mo_name",
        "conduct_mu_name",
        "diag_code",
        "payment_source",
        RESULT_TYPE,
        REFERRER,
    ]
    period_conclusions = filter_read_at_centre(conclusions, run).filter(
        run.on_days("conduct_date", *period)
    )
    counts = (
        lookup_join(
            period_conclusions, aggregate_exam_attributes(exams, REFERRER), STUDY_KEY
        )
        .withColumn("conduct_day", run.local_day("conduct_date"))
        .groupBy(*group_keys)
        .agg(count("accession_number").alias("cnt"))
    )
    child_facilities = facilities.groupBy(
        col("main_lpu_id").alias(REFERRER), col("lpu_short_name").alias("child_name")
    ).agg(count("*").alias("namesakes"))
    counts_with_names = lookup_join(
        counts, select_facility_names(facilities, REFERRER, "referrer_name"), [REFERRER]
    )
    return lookup_join(counts_with_names, child_facilities, [REFERRER]).select(
        *group_keys,
        "referrer_name",
        "child_name",
        (col("cnt") * coalesce("namesakes", lit(1))).alias("cnt"),
    )


def diagnosis_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Count studies by referrer and diagnosis letter, by default for the last full quarter."""
    table_names = ("conclusions", "exams", "ai_reports", "facilities")
    tables = read_sources(spark, data_dir, table_names, target)
    return count_diagnoses(*tables, run, period or run.last_full_period(months=3))


def referral_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Count conclusions by referrer and child facility, by default for the last full quarter."""
    tables = read_tables(spark, data_dir, "conclusions", "exams", "facilities")
    return count_referrals(*tables, run, period or run.last_full_period(months=3))
