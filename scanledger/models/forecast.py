"""Forecast daily study volume from a smoothed level, weekly seasonality and a damped trend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from scanledger.functions.times import DAY
from scanledger.marts.studies import filter_study_rows
from scanledger.operators.shaping import create_values_df
from scanledger.run import DEFAULT_RUN, Period, Run
from scanledger.sources.tables import read_table

PLANNED_MODALITIES = ("CT", "MRI", "XR", "MMG")

# Exponential decay over the full history: each week's weight relative to the following week.
SEASONALITY_DECAY = 0.85
TREND_DECAY = 0.6
LEVEL_DECAY = 0.35

# Growth is measured over TREND_WEEKS and damped when extrapolated. A pseudo-count is added to both
# sides of the growth ratio, so that noise in a low-volume modality does not look like a trend.
TREND_WEEKS = 4
TREND_DAMPING = 0.9
TREND_PRIOR_STUDIES = 20


def daily_volumes(
    exams: DataFrame,
    run: Run,
    horizon: Period,
    modalities: Sequence[str] = PLANNED_MODALITIES,
) -> DataFrame:
    """Count `studies` per modality and local `day` through `horizon`, zero-filling the horizon."""
    counts = (
        filter_study_rows(exams)
        .filter(
            col("device_type").isin(*modalities)
            & run.through("conduct_date", horizon[1])
        )
        .groupBy("device_type", run.local_day("conduct_date").alias("day"))
        .agg(count_distinct("accession_number").alias("studies"))
    )
    days = explode(sequence(*map(lit, horizon)))
    calendar = create_values_df(
        exams.sparkSession, "device_type", modalities
    ).withColumn("day", days)
    return calendar.join(counts, ["device_type", "day"], "full").fillna({"studies": 0})


def forecast_volumes(
    volumes: DataFrame, cutoff: date, max_growth: float | None
) -> DataFrame:
    """Return the `daily_volumes` rows after `cutoff`, with a `forecast` fitted on days up to it."""
    age_days = datediff(lit(cutoff), "day")
    modality_window = Window.partitionBy("device_type")
    weekday_window = Window.partitionBy("device_type", weekday("day"))

    def weighted_sum(decay: float, lag_weeks: int = 0) -> Column:
        weeks = floor(age_days / 7) - lag_weeks
        return F.sum(
            when(weeks >= 0, col("studies") * F.pow(lit(decay), weeks)).otherwise(0)
        )

    weighted_volume = weighted_sum(SEASONALITY_DECAY)
    seasonality = (
        7
        * (weighted_volume.over(weekday_window) + 1)
        / (weighted_volume.over(modality_window) + 7)
    )
    level = weighted_sum(LEVEL_DECAY).over(modality_window) * (1 - LEVEL_DECAY) / 7
    growth = (weighted_sum(TREND_DECAY).over(modality_window) + TREND_PRIOR_STUDIES) / (
        weighted_sum(TREND_DECAY, TREND_WEEKS).over(modality_window)
        + TREND_PRIOR_STUDIES
    )
    # Extrapolate from the weighted mean date of the observations used to estimate the level.
    days_ahead = 3 + 7 * LEVEL_DECAY / (1 - LEVEL_DECAY) - age_days
    if max_growth is not None:
        growth = least(growth, lit(max_growth))
    trend = growth ** (TREND_DAMPING * days_ahead / (7 * TREND_WEEKS))
    return volumes.withColumn(
        "forecast", F.round(level * seasonality * trend, 2)
    ).filter(age_days < 0)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    days: int = 14,
    cutoff: date | None = None,
    max_growth: float | None = None,
) -> DataFrame:
    """Forecast study volume per modality for `days` days after `cutoff`, for shift planning.

    By default the horizon ends yesterday, so the forecast can be compared with actual volumes.
    After onboarding a site, set `max_growth` to cap the four-week growth factor that is
    extrapolated.
    """
    cutoff = cutoff or run.days_ago(days + 1)
    horizon = (cutoff + DAY, cutoff + timedelta(days=days))
    volumes = daily_volumes(read_table(spark, data_dir, "exams"), run, horizon)
    return forecast_volumes(volumes, cutoff, max_growth).select(
        "device_type",
        col("day").alias("forecast_day"),
        col("studies").alias("actual_studies"),
        col("forecast").alias("forecast_studies"),
    )
