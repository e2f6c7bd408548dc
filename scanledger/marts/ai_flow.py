"""Study funnel metrics, from image acquisition to an on-time AI result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from scanledger.functions.text import is_non_empty
from scanledger.marts.ai_reports import (
    ABNORMAL,
    NORMAL_VERDICT,
    read_sources,
    get_typed_reports,
)
from scanledger.operators.joins import KeyFilter
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import replace_all, replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import READ_START

_STUDY_KEYS = ["study_uid"]
_SITE_KEYS = ["device_type", "conduct_mo_name"]


def build_ai_funnel(
    exams: DataFrame,
    reports: DataFrame,
    conclusions: DataFrame,
    run: Run,
    start: date | None = None,
) -> DataFrame:
    """Build the funnel by exam day, modality and organisation, for all history or from `start`.

    Studies are deduplicated by UID and attributed to their earliest exam. A study is answered if it
    has an error-free verdict, and on time if that was sent by the time a doctor first opened it.
    """
    exams = exams.filter(is_non_empty("study_uid") & isnotnull("conduct_date"))
    in_window = run.since("conduct_date", start) if start else lit(True)
    study_filter = KeyFilter(exams.filter(in_window), _STUDY_KEYS) if start else None
    if study_filter:
        exams, conclusions = map(study_filter.sift, (exams, conclusions))

    has_valid_verdict = col("norma").isin(NORMAL_VERDICT, ABNORMAL) & isnull(
        "error_text"
    )
    ai_results = (
        get_typed_reports(reports, study_filter)
        .groupBy(*_STUDY_KEYS)
        .agg(
            count_if(has_valid_verdict).alias("answers"),
            F.min(when(has_valid_verdict, col("sent_at"))).alias("answered_at"),
        )
    )
    first_reads = conclusions.groupBy(*_STUDY_KEYS).agg(
        F.min(READ_START).alias("read_start")
    )
    is_answered = col("answers") > 0
    return (
        first_per_key(exams, _STUDY_KEYS, ["conduct_date", *_SITE_KEYS])
        .filter(in_window)
        .join(ai_results, _STUDY_KEYS, "left")
        .join(first_reads, _STUDY_KEYS, "left")
        .groupBy(run.local_day("conduct_date").alias("conduct_day"), *_SITE_KEYS)
        .agg(
            count("*").alias("studies"),
            count("answers").alias("reached_ai"),
            count_if(is_answered).alias("answered"),
            count_if(is_answered & isnotnull("read_start")).alias("answered_and_read"),
            count_if(col("answered_at") <= col("read_start")).alias("answered_in_time"),
        )
    )


def ai_study_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 4,
) -> DataFrame:
    """Refresh the AI funnel mart for today and the prior `days`. The first run is a full load."""
    tables = read_sources(
        spark, data_dir, ("exams", "ai_reports", "conclusions"), target
    )
    mart = Warehouse(spark, target).dated("ai_study_flow", "conduct_day", "month")
    start = run.days_ago(days) if mart.exists() else None
    funnel = build_ai_funnel(*tables, run, start)
    if start:
        replace_window(
            mart, with_load_metadata(funnel, run), start, clear_if_empty=True
        )
    else:
        replace_all(mart, with_load_metadata(funnel, run))
    return mart.read(funnel.schema)
