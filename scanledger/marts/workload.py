"""Price studies in work units and aggregate them into the main workload mart."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    isnotnull,
    lit,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.marts.ai_reports import (
    NORMAL_VERDICT,
    assess_studies,
    has_defect,
    read_sources,
    get_study_verdicts,
)
from scanledger.marts.studies import (
    STUDY_KEY,
    age_group,
    countable_conclusions,
    aggregate_exam_attributes,
    turnaround_band,
)
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.operators.temporal import period_lookup
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import (
    AUTHOR_ID,
    AUTHOR_NAME,
    READING_FACILITY,
    RESULT_TYPE,
    SIGNED_AT,
)

# Work units for a screening the AI classified as normal, and the default when no tariff matches.
NORMAL_SCREENING_UNITS = Decimal("0.30")
UNPRICED_UNITS = Decimal("1.00")

# Conclusion columns used as grouping keys in the workload mart.
CONCLUSION_DIMENSIONS = (
    AUTHOR_ID,
    AUTHOR_NAME,
    "payment_source",
    "device_type",
    "diagnostic_name",
    RESULT_TYPE,
    "conduct_mo_name",
    "conduct_mu_name",
    "conduct_district_name",
    "patient_gender",
    READING_FACILITY,
)


def with_tariff(studies: DataFrame, tariffs: DataFrame, run: Run) -> DataFrame:
    """Add the service and `coefficient` of the tariff effective on each study's `doc_date`."""
    last_day = coalesce(date_sub("valid_to", 1), lit(date.max))
    versions = tariffs.withColumn("last_day", last_day).drop("valid_to")
    is_screening = col("diagnostic_code").isin(list(run.site_codes.screenings))
    coefficient = coalesce(
        when(
            is_screening & (col("norma_value") == NORMAL_VERDICT),
            NORMAL_SCREENING_UNITS,
        ),
        "coefficient",
        lit(UNPRICED_UNITS),
    )
    return (
        period_lookup(
            studies, versions, ["diagnostic_code"], "doc_date", "valid_from", "last_day"
        )
        .withColumn("coefficient", coefficient)
        .drop("valid_from", "last_day")
    )


def price_first_conclusions(
    conclusions: DataFrame, reports: DataFrame, tariffs: DataFrame, run: Run
) -> DataFrame:
    """Return one row per study, with the price and author of its first conclusion."""
    studies = first_per_key(
        countable_conclusions(conclusions),
        STUDY_KEY,
        [SIGNED_AT, "diagnostic_code", AUTHOR_ID, "study_uid"],
    ).withColumn("doc_date", run.local_day(SIGNED_AT))
    return with_tariff(
        lookup_join(studies, get_study_verdicts(reports), ["study_uid"]), tariffs, run
    ).select(
        *STUDY_KEY,
        "doc_date",
        "diagnostic_code",
        AUTHOR_ID,
        "norma_value",
        "service_type",
        "anatomical_areas",
        "coefficient",
    )


def summarise_workload(
    conclusions: DataFrame,
    exams: DataFrame,
    reports: DataFrame,
    study_tasks: DataFrame,
    tariffs: DataFrame,
    run: Run,
    start: date,
    first_ever: bool = False,
) -> DataFrame:
    """Aggregate study counts and work units per signing day, from `start` through the run date.

    Each study is counted once, by its first conclusion in the window. A study re-signed weeks later
    is counted again in a later window, unless `first_ever` deduplicates over its full history.
    """
    in_window = run.on_days(SIGNED_AT, start, run.today)
    candidates = countable_conclusions(conclusions)
    recent_conclusions = candidates.filter(in_window)
    keys = checkpoint(recent_conclusions.select(*STUDY_KEY, "study_uid"))
    study_filter = KeyFilter(keys, STUDY_KEY)
    studies = first_per_key(
        study_filter.sift(candidates) if first_ever else recent_conclusions,
        STUDY_KEY,
        [
            SIGNED_AT,
            "diagnostic_code",
            *CONCLUSION_DIMENSIONS,
            "study_uid",
            "conduct_date",
        ],
    ).filter(in_window)
    task_state = (
        study_filter.sift(feed(study_tasks, "hold", "trauma"))
        .groupBy(*STUDY_KEY)
        .agg(
            F.max(when(col("feed") == "hold", col("ended_at"))).alias("hold_end"),
            bool_or(col("feed") == "trauma").alias("is_trauma"),
        )
    )
    # All three inputs have one row per study and are co-partitioned, so the joins need no shuffle.
    studies = (
        studies.join(
            aggregate_exam_attributes(study_filter.sift(exams), "patient_age"),
            STUDY_KEY,
            "left",
        )
        .join(task_state, STUDY_KEY, "left")
        .withColumn("doc_date", run.local_day(SIGNED_AT))
    )
    return (
        with_tariff(
            lookup_join(studies, assess_studies(reports, run, keys), ["study_uid"]),
            tariffs,
            run,
        )
        .groupBy(
            "doc_date",
            *CONCLUSION_DIMENSIONS,
            "service_type",
            "anatomical_areas",
            "norma_value",
            has_defect().alias("has_defect_ab"),
            age_group(),
            isnotnull("hold_end").alias("has_task_pin_record"),
            is_true("is_trauma").alias("has_trauma"),
            turnaround_band(),
        )
        .agg(
            count("*").alias("cnt"),
            F.sum("coefficient").cast("decimal(18,2)").alias("total_coefficient"),
        )
    )


def priced_studies(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compute work units for all studies, using the tariff effective on each signing date."""
    tables = read_sources(
        spark, data_dir, ("conclusions", "ai_reports", "tariffs"), target
    )
    return price_first_conclusions(*tables, run)


def workload_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 30,
    first_ever: bool = False,
    keep_if_empty: bool = False,
    stored_reports: bool = False,
) -> DataFrame:
    """Refresh the workload mart for today and the previous `days` days.

    With `keep_if_empty`, an empty window is treated as an outage and leaves the mart unchanged.
    With `stored_reports`, the parsed AI reports are not refreshed first.
    """
    table_names = ("conclusions", "exams", "ai_reports", "study_tasks", "tariffs")
    tables = read_sources(spark, data_dir, table_names, target, stored_reports)
    start = run.days_ago(days)
    summary = summarise_workload(*tables, run, start, first_ever)
    mart = Warehouse(spark, target).dated("workload_summary", "doc_date")
    replace_window(
        mart, with_load_metadata(summary, run), start, clear_if_empty=not keep_if_empty
    )
    return mart.read(summary.schema)
