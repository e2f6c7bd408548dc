"""Turnaround time from exam to signed conclusion, measured against the 24-hour SLA."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    when,
)

from scanledger.functions.times import month_start
from scanledger.marts.clinical_events import with_nearest_event
from scanledger.marts.studies import (
    STUDY_KEY,
    countable_conclusions,
    get_latest_hold_ends,
    filter_read_at_centre,
    filter_study_rows,
    turnaround_band,
    turnaround_hours,
    turnaround_start,
)
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import (
    AUTHOR_ID,
    AUTHOR_JOB,
    AUTHOR_NAME,
    RESULT_TYPE,
    SIGNED_AT,
    read_tables,
)

SERVICE_LEVEL_HOURS = 24

# A reading signed within the window may have started up to this long before the window.
EVENT_LOOKBACK = timedelta(days=14)

_CONCLUSION_COLUMNS = (
    "conduct_date",
    "patient_id",
    AUTHOR_NAME,
    "device_type",
    "diagnostic_code",
    "conduct_mo_name",
)

_EVENT_COLUMNS = (
    "event_id",
    "first_running",
    "last_running",
    "deferred_time",
    "status_chain",
    "cnt_deferred",
)

# Stored for dashboard filters, but excluded from the DataFrame the job returns.
_CONCLUSION_DETAILS = (
    AUTHOR_ID,
    RESULT_TYPE,
    "payment_source",
    "diagnostic_name",
    "conduct_mu_name",
)


def find_overdue(
    conclusions: DataFrame,
    study_tasks: DataFrame,
    status_changes: DataFrame,
    run: Run,
    start: date,
) -> DataFrame:
    """Return the centre's overdue studies signed since `start`, each with its nearest event.

    If a study has several overdue conclusions, the one closest in time to an event is kept.
    """
    signed = checkpoint(
        filter_study_rows(filter_read_at_centre(conclusions, run))
        .filter(run.on_days(SIGNED_AT, start, run.today))
        .select(
            *STUDY_KEY,
            SIGNED_AT,
            *_CONCLUSION_COLUMNS,
            AUTHOR_JOB,
            *_CONCLUSION_DETAILS,
        )
    )
    overdue = (
        lookup_join(
            signed,
            get_latest_hold_ends(KeyFilter(signed, STUDY_KEY).sift(study_tasks)),
            STUDY_KEY,
        )
        .select(
            *STUDY_KEY,
            col(SIGNED_AT).alias("signed_at"),
            *_CONCLUSION_COLUMNS,
            turnaround_start().alias("effective_start"),
            isnotnull("hold_end").alias("has_pin"),
            turnaround_hours().alias("hours_overdue"),
            turnaround_band(),
            AUTHOR_JOB,
            *_CONCLUSION_DETAILS,
        )
        .filter(col("hours_overdue") >= SERVICE_LEVEL_HOURS)
        .distinct()
    )
    recent_changes = status_changes.filter(
        run.on_days("change_time", start - EVENT_LOOKBACK, run.today)
    )
    base_columns = overdue.drop(AUTHOR_JOB, *_CONCLUSION_DETAILS).columns
    columns = [*base_columns, *_EVENT_COLUMNS, *_CONCLUSION_DETAILS]
    enriched = with_nearest_event(overdue, recent_changes, "signed_at").select(*columns)
    time_gap = F.abs(col("first_running") - col("signed_at"))
    return first_per_key(
        enriched, STUDY_KEY, [time_gap.asc_nulls_last(), isnull("event_id"), *columns]
    )


def measure_compliance(
    conclusions: DataFrame, study_tasks: DataFrame, run: Run
) -> DataFrame:
    """Count studies per turnaround band and month, by organisation, by district and in total."""
    month = "month_start"
    district = "conduct_district_name"
    organisation = "conduct_mo_name"
    studies = first_per_key(
        countable_conclusions(conclusions),
        STUDY_KEY,
        [SIGNED_AT, "diagnostic_code", district, organisation, "conduct_date"],
    ).join(get_latest_hold_ends(study_tasks), STUDY_KEY, "left")
    bands = {"under_24h": "under_24h", "under_48h": "under_48h", "from_48h": "48h_plus"}
    organisation_counts = studies.groupBy(
        month_start(run.local_day(SIGNED_AT)).alias(month), district, organisation
    ).agg(
        count("*").alias("studies"),
        *(
            count_if(turnaround_band() == band).alias(name)
            for name, band in bands.items()
        ),
    )

    dimensions = [month, district, organisation]
    measures = ["studies", *bands]
    grain = (
        when(grouping(district) == 1, "month")
        .when(grouping(organisation) == 1, "district")
        .otherwise("organisation")
    )
    return (
        organisation_counts.groupingSets(
            [dimensions, dimensions[:2], dimensions[:1]], *dimensions
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *dimensions, *measures)
        .withColumn("share_under_24h", col("under_24h") / col("studies"))
    )


def overdue_studies(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
) -> DataFrame:
    """Refresh the last `days` signing days of the mart of studies that took 24 hours or more."""
    tables = read_tables(
        spark, data_dir, "conclusions", "study_tasks", "status_changes"
    )
    start = run.days_ago(days - 1)
    overdue = find_overdue(*tables, run, start)
    mart = Warehouse(spark, target).dated("overdue_studies", "doc_date")
    replace_window(
        mart,
        with_load_metadata(
            overdue.withColumn("doc_date", run.local_day("signed_at")), run
        ),
        start,
    )
    return mart.read(overdue.drop(*_CONCLUSION_DETAILS).schema)


def turnaround_compliance(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report each month's share of studies read within 24 hours, with subtotals."""
    return measure_compliance(
        *read_tables(spark, data_dir, "conclusions", "study_tasks"), run
    )
