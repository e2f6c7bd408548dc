"""Reading centre marts: conclusions, daily study counts and workload share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct

from scanledger.functions.times import SECOND, floor_time
from scanledger.marts.ai_reports import read_sources, get_study_verdicts
from scanledger.marts.studies import (
    PRIMARY_READ,
    STUDY_KEY,
    age_group,
    countable_conclusions,
    aggregate_exam_attributes,
    select_facility_names,
    filter_read_at_centre,
    filter_study_rows,
)
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_days, replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import (
    AUTHOR_ID,
    AUTHOR_NAME,
    READING_FACILITY,
    RESULT_TYPE,
    SIGNED_AT,
    read_table,
    read_tables,
)

SITE_DIMENSIONS = (
    "conduct_day",
    "payment_source",
    "device_type",
    RESULT_TYPE,
    "conduct_mo_name",
    "conduct_mu_name",
)


def get_centre_conclusions(conclusions: DataFrame, run: Run) -> DataFrame:
    """Return the centre's conclusions for known studies, with their local `conduct_day`."""
    df = filter_study_rows(filter_read_at_centre(conclusions, run))
    return df.withColumn("conduct_day", run.local_day("conduct_date"))


def with_exam_and_ai_result(
    df: DataFrame, exams: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add the study's `patient_age`, referrer (`assignment_mu_id`) and AI `norma_value`."""
    exam_attrs = aggregate_exam_attributes(
        KeyFilter(df, STUDY_KEY).sift(exams), "patient_age", "assignment_mu_id"
    )
    verdicts = get_study_verdicts(reports, df).drop("report_count")
    return lookup_join(lookup_join(df, exam_attrs, STUDY_KEY), verdicts, ["study_uid"])


def count_touched_days(
    conclusions: DataFrame, exams: DataFrame, reports: DataFrame, run: Run, start: date
) -> DataFrame:
    """Count distinct studies for each conduct day with a conclusion signed since `start`.

    Late-arriving conclusions change the counts of earlier days. Distinct counts cannot be updated
    incrementally, so each affected day is recomputed from all its conclusions.
    """
    df = get_centre_conclusions(conclusions, run)
    recent_conclusions = df.filter(run.on_days(SIGNED_AT, start, run.today))
    (affected_days,) = recent_conclusions.agg(collect_set("conduct_day")).first()
    df = df.filter(run.on_any_day("conduct_date", affected_days))
    df = checkpoint(df.select(*STUDY_KEY, "study_uid", *SITE_DIMENSIONS))
    return (
        with_exam_and_ai_result(df, exams, reports)
        .groupBy(*SITE_DIMENSIONS, "norma_value", age_group())
        .agg(count_distinct("accession_number").alias("cnt"))
    )


def list_primary_conclusions(
    conclusions: DataFrame, run: Run, start: date
) -> DataFrame:
    """Return distinct primary conclusions signed since `start`, with timestamps in local time."""
    return (
        get_centre_conclusions(conclusions, run)
        .filter(
            (col(RESULT_TYPE) == PRIMARY_READ)
            & run.on_days(SIGNED_AT, start, run.today)
        )
        .select(
            "accession_number",
            "study_uid",
            run.local_day(SIGNED_AT).alias("doc_date"),
            floor_time(run.local_time(SIGNED_AT), SECOND).alias("signed_local"),
            "conduct_day",
            floor_time(run.local_time("conduct_date"), SECOND).alias("conduct_local"),
            AUTHOR_ID,
            AUTHOR_NAME,
            "payment_source",
            "device_type",
            "diagnostic_name",
            "conduct_mo_name",
            "conduct_mu_name",
            "conduct_district_name",
            "patient_gender",
        )
        .distinct()
    )


def count_by_reading_facility(
    conclusions: DataFrame, facilities: DataFrame, run: Run, start: date
) -> DataFrame:
    """Count distinct studies signed since `start` by signing day, modality and reading facility.

    `share` is the facility's fraction of the summed counts for that day and modality.
    """
    day_and_modality = ["doc_date", "device_type"]
    counts = (
        countable_conclusions(conclusions)
        .filter(run.on_days(SIGNED_AT, start, run.today))
        .withColumn("doc_date", run.local_day(SIGNED_AT))
        .groupBy(*day_and_modality, READING_FACILITY)
        .agg(count_distinct("accession_number").alias("studies"))
    )
    total_studies = F.sum("studies").over(Window.partitionBy(*day_and_modality))
    facility_names = select_facility_names(facilities, READING_FACILITY, "reader_name")
    return (
        lookup_join(counts, facility_names, [READING_FACILITY])
        .withColumn("at_centre", col(READING_FACILITY).eqNullSafe(run.centre_id))
        .withColumn("share", col("studies") / total_studies)
    )


def centre_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
    stored_reports: bool = False,
) -> DataFrame:
    """Recompute conduct days with a conclusion signed today or in the previous `days` days."""
    table_names = ("conclusions", "exams", "ai_reports")
    tables = read_sources(spark, data_dir, table_names, target, stored_reports)
    counts = count_touched_days(*tables, run, run.days_ago(days))
    mart = Warehouse(spark, target).dated("centre_daily_counts", "conduct_day")
    replace_days(mart, with_load_metadata(counts, run))
    return mart.read(counts.schema)


def primary_conclusions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 15,
    keep_if_empty: bool = False,
) -> DataFrame:
    """Refresh the row-level primary conclusions mart for today and the previous `days` days.

    With `keep_if_empty`, an empty window is treated as an outage and the mart is left unchanged.
    """
    start = run.days_ago(days)
    conclusions = list_primary_conclusions(
        read_table(spark, data_dir, "conclusions"), run, start
    )
    mart = Warehouse(spark, target).dated("primary_conclusions", "doc_date")
    replace_window(
        mart,
        with_load_metadata(conclusions, run),
        start,
        clear_if_empty=not keep_if_empty,
    )
    return mart.read(conclusions.schema)


def reading_facility_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
) -> DataFrame:
    """Refresh each facility's share of studies read, for today and the previous `days` days."""
    start = run.days_ago(days)
    shares = count_by_reading_facility(
        *read_tables(spark, data_dir, "conclusions", "facilities"), run, start
    )
    mart = Warehouse(spark, target).dated("reading_facility_shares", "doc_date")
    replace_window(mart, with_load_metadata(shares, run), start)
    return mart.read(shares.schema)
