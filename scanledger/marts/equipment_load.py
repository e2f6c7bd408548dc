"""Daily, weekly and monthly study and patient counts for each outpatient device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    posexplode,
    sort_array,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.functions.times import month_start, week_start
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.operators.shaping import union_with_label, with_load_metadata
from scanledger.reports.equipment import MODALITY_OVERRIDES, Overrides, resolve_modality
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import read_table

# Grain -> function that truncates a date column to the start of its period.
GRAINS = {"day": col, "week": week_start, "month": month_start}

_DEVICE_KEYS = ("ae_title", "modality", "conduct_mo_name", "conduct_mu_name")

# Measure -> the column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"studies": "accession_number", "patients": "patient_id"}


def device_visits(exams_df: DataFrame, run: Run, overrides: Overrides) -> DataFrame:
    """Select the device, local `day`, study and patient of each exam, without deduplicating."""
    return (
        filter_study_rows(exams_df)
        .dropna(subset=["ae_title", "conduct_date"])
        .withColumn("modality", resolve_modality(overrides))
        .select(
            *_DEVICE_KEYS,
            run.local_day("conduct_date").alias("day"),
            *STUDY_KEY,
            "patient_id",
        )
    )


def count_first_visits(visits_df: DataFrame) -> DataFrame:
    """Count first occurrences of studies and patients per device and `day`, for each grain.

    Each study or patient is counted only on its first day in a period, so `<grain>_studies` and
    `<grain>_patients` sum to the period's distinct counts. The aggregation state for a study or
    patient holds only one date per day, regardless of the number of exams.
    """
    visit_days_df = visits_df.groupingSets(
        [[*_DEVICE_KEYS, key] for key in _DISTINCT_COUNT_COLUMNS.values()],
        *_DEVICE_KEYS,
        *_DISTINCT_COUNT_COLUMNS.values(),
    ).agg(sort_array(collect_set("day")).alias("days"))
    previous_visit_day = get("days", col("place") - 1)
    count_exprs = (
        count(
            when(~is_true(previous_visit_day >= period_start("day")), col(key))
        ).alias(f"{grain}_{measure}")
        for grain, period_start in GRAINS.items()
        for measure, key in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        visit_days_df.select("*", posexplode("days").alias("place", "day"))
        .groupBy(*_DEVICE_KEYS, "day")
        .agg(*count_exprs)
    )


def aggregate_device_load(days: DataFrame, grain: str) -> DataFrame:
    """Compute distinct studies and patients, and mean and peak daily studies, by period and device.

    `days` is the output of `count_first_visits`.
    """
    study_count = F.sum(f"{grain}_studies")
    return days.groupBy(GRAINS[grain]("day").alias("period_start"), *_DEVICE_KEYS).agg(
        study_count.alias("studies"),
        F.sum(f"{grain}_patients").alias("patients"),
        count("*").alias("active_days"),
        (study_count / count("*")).alias("studies_per_day"),
        F.max("day_studies").alias("peak_day_studies"),
    )


def equipment_load_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    overrides: Overrides = MODALITY_OVERRIDES,
) -> DataFrame:
    """Rebuild the daily, weekly and monthly device load marts and return their union."""
    visits_df = device_visits(read_table(spark, data_dir, "exams"), run, overrides)
    daily_counts_df = checkpoint(count_first_visits(visits_df))
    warehouse = Warehouse(spark, target)
    dfs_by_grain = {}
    for grain in GRAINS:
        device_load_df = aggregate_device_load(daily_counts_df, grain)
        mart = warehouse.whole(f"equipment_load_by_{grain}")
        replace_all(mart, with_load_metadata(device_load_df, run))
        dfs_by_grain[grain] = mart.read(device_load_df.schema)
    return union_with_label(dfs_by_grain, "grain")
