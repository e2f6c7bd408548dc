"""Predict at exam time whether a study is a trauma case and whether it will be overdue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnotnull, lit, weekday

from scanledger.functions.columns import is_true
from scanledger.functions.times import DAY
from scanledger.marts.backlog import TRACKED_SINCE, TRAUMA_FEATURES
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.marts.turnaround import SERVICE_LEVEL_HOURS
from scanledger.models.odds import fit_odds
from scanledger.operators.ranking import first_per_key
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import SIGNED_AT, read_tables

TRAUMA_LOOKUP = "trauma_probability"

_FEATURES = (*TRAUMA_FEATURES, "is_contrast")
_OVERDUE_FACTORS = ("conduct_mu_name", "weekday", "hour", "is_contrast")


def get_first_exams(exams: DataFrame) -> DataFrame:
    """Return each study's earliest exam, with the features available at exam time."""
    dated_exams = filter_study_rows(exams).filter(isnotnull("conduct_date"))
    columns = ["conduct_date", *_FEATURES]
    return first_per_key(dated_exams.select(*STUDY_KEY, *columns), STUDY_KEY, columns)


def score_trauma(
    exams: DataFrame, study_tasks: DataFrame, run: Run, split_date: date
) -> DataFrame:
    """Add `is_trauma` and `trauma_probability` to all studies; fit on those before `split_date`."""
    trauma_flags = (
        feed(study_tasks, "trauma")
        .select(*STUDY_KEY)
        .distinct()
        .withColumn("routed", lit(True))
    )
    studies = checkpoint(
        get_first_exams(exams)
        .join(trauma_flags, STUDY_KEY, "left")
        .withColumn("is_trauma", is_true("routed"))
    )
    training_set = studies.filter(run.through("conduct_date", split_date - DAY))
    model = fit_odds(
        training_set, "is_trauma", "device_type", ["conduct_mu_name", "research_name"]
    )
    return model.predict(studies, "trauma_probability")


def score_overdue(
    exams: DataFrame, conclusions: DataFrame, run: Run, split_date: date
) -> DataFrame:
    """Fit on studies before `split_date` and return the rest with `is_overdue` and `overdue_risk`.

    The last two days are excluded, since their 24-hour deadline may not have passed yet.
    """
    first_signed = (
        filter_study_rows(conclusions)
        .groupBy(*STUDY_KEY)
        .agg(F.min(SIGNED_AT).alias(SIGNED_AT))
    )
    deadline = col("conduct_date") + lit(timedelta(hours=SERVICE_LEVEL_HOURS))
    studies = checkpoint(
        get_first_exams(exams)
        .filter(run.on_days("conduct_date", TRACKED_SINCE, run.days_ago(2)))
        .join(first_signed, STUDY_KEY, "left")
        .withColumns(
            {
                "is_overdue": ~is_true(col(SIGNED_AT) < deadline),
                "weekday": weekday(run.local_day("conduct_date")),
                "hour": hour(run.local_time("conduct_date")),
            }
        )
    )
    is_holdout = run.since("conduct_date", split_date)
    model = fit_odds(
        studies.filter(~is_holdout), "is_overdue", "device_type", _OVERDUE_FACTORS
    )
    return model.predict(studies.filter(is_holdout), "overdue_risk")


def trauma_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 30,
) -> DataFrame:
    """Return the trauma probability and actual outcome for studies from the last `days` days.

    Also stores the percentage per unit, modality and procedure, for the backlog dashboard.
    """
    split_date = run.days_ago(days)
    scored = score_trauma(
        *read_tables(spark, data_dir, "exams", "study_tasks"), run, split_date
    )
    percentage = (col("trauma_probability") * 100).alias("trauma_pct")
    replace_all(
        Warehouse(spark, target).whole(TRAUMA_LOOKUP),
        scored.select(*TRAUMA_FEATURES, percentage).distinct(),
    )
    holdout_set = scored.filter(run.since("conduct_date", split_date))
    return holdout_set.select(*STUDY_KEY, "is_trauma", "trauma_probability")


def overdue_risk_model(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, days: int = 30
) -> DataFrame:
    """Return the 24-hour SLA breach risk and outcome for studies from the last `days` days."""
    tables = read_tables(spark, data_dir, "exams", "conclusions")
    scored = score_overdue(*tables, run, run.days_ago(days))
    return scored.select(*STUDY_KEY, "is_overdue", "overdue_risk")
