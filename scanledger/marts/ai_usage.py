"""Metrics on doctors' usage of AI output, by study and by model."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    regexp_extract,
    substring_index,
    when,
)

from scanledger.functions.columns import concat_distinct, is_true
from scanledger.functions.text import empty_to_null, is_non_empty
from scanledger.functions.times import (
    minute_boundaries,
    month_start,
    on_dates,
    seconds_between,
)
from scanledger.marts.ai_reports import filter_production_reports, read_sources
from scanledger.marts.studies import (
    MAX_READING_SECONDS,
    STUDY_KEY,
    filter_read_at_centre,
)
from scanledger.marts.viewer import (
    ENLARGE_ACTION,
    READING_COLUMNS,
    VIEW_ACTIONS,
    ai_assisted_conclusions,
    interaction_type,
    is_action,
    is_active,
    is_passive,
    join_events_to_studies,
    build_reading_windows,
    tag_events,
    get_valid_ai_events,
)
from scanledger.operators.aggregates import duration_stats
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Period, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import (
    make_latest_version_combiner,
    merge_latest,
    deduplicate_table,
)
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import SIGNED_AT, read_tables

log = logging.getLogger(__name__)

# Date margins around the load period for matching studies and viewer events.
EVENT_LOOKBACK = timedelta(days=7)
EVENT_LOOKAHEAD = timedelta(days=30)
STUDY_DATE_MARGIN = timedelta(days=10)

# Counter name -> viewer action. The mart counts each inside and outside the reading window.
COUNTED_ACTIONS = {
    "auto_load": "AI_AUTO_LOAD",
    "auto_grid": "AI_AUTO_GRID",
    "manual_load": "AI_MANUAL_LOAD",
    "view_start": "AI_VIEW_START",
    "view_end": "AI_VIEW_END",
    "enlarge": "AI_VIEW_ENLARGE",
}

MODEL_USAGE_KEYS = (
    "modality",
    "event_date",
    "model_id",
    "procedure_name",
    "access_method",
)

# Usage mart columns returned by the `ai_usage` job.
USAGE_SUMMARY_COLUMNS = (
    "study_uid",
    "modality",
    "accession_number",
    "doctor_fio",
    "describe_start",
    "conclusion_time",
    "has_ai",
    "norma_value",
    "ai_interaction",
    "first_ai_open",
    "mins_to_first_ai",
    "ai_before_conclusion",
    "active_in_window",
    "view_in_window",
    "enlarge_in_window",
    "passive_in_window",
    "outside_ai_interaction",
    "outside_active_cnt",
    "outside_view_cnt",
    "outside_passive_cnt",
    "methods_used",
)


def _event_count_conditions() -> dict[str, Column]:
    in_window = col("in_window")
    outside_window = ~in_window
    return {
        "active_in_window": in_window & is_active(),
        "view_in_window": in_window & is_action(*VIEW_ACTIONS),
        "enlarge_in_window": in_window & is_action(ENLARGE_ACTION),
        "passive_in_window": in_window & is_passive(),
        "outside_active_cnt": outside_window & is_active(),
        "outside_view_cnt": outside_window & is_action(*VIEW_ACTIONS, ENLARGE_ACTION),
        "outside_passive_cnt": outside_window & is_passive(),
        **{
            f"cnt_{name}": in_window & is_action(code)
            for name, code in COUNTED_ACTIONS.items()
        },
        **{
            f"outside_{name}": outside_window & is_action(code)
            for name, code in COUNTED_ACTIONS.items()
        },
    }


def measure_usage(
    conclusions: DataFrame,
    reports: DataFrame,
    viewer_log: DataFrame,
    run: Run,
    period: Period,
) -> DataFrame:
    """Return one row of AI usage metrics per study signed in `period`.

    Viewer events are counted by type, both inside and outside the reading window.
    """
    start, end = period
    studies = checkpoint(
        build_reading_windows(conclusions.filter(run.on_days(SIGNED_AT, *period)), run)
    )
    events = viewer_log.filter(
        on_dates("opened_at", start - EVENT_LOOKBACK, end + EVENT_LOOKAHEAD)
    )
    in_window = col("in_window")
    count_conditions = _event_count_conditions()
    event_metrics = (
        tag_events(events, studies)
        .groupBy("study_uid")
        .agg(
            interaction_type(in_window).alias("ai_interaction"),
            interaction_type(~in_window).alias("outside_ai_interaction"),
            bool_or(~in_window).alias("has_action_outside"),
            F.min(when(in_window, col("opened_at"))).alias("first_ai_open"),
            concat_distinct("access_method").alias("methods_used"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    verdicts = (
        filter_production_reports(reports, studies)
        .groupBy("study_uid")
        .agg(F.min("norma").alias("norma_value"))
    )
    no_event_defaults = {
        "ai_interaction": "no_ai",
        "outside_ai_interaction": "none",
        "has_action_outside": False,
        **dict.fromkeys(count_conditions, 0),
    }
    return (
        studies.join(event_metrics, "study_uid", "left")
        .join(verdicts, "study_uid", "left")
        .fillna(no_event_defaults)
        .withColumns(
            {
                "has_ai": isnotnull("norma_value"),
                "mins_to_first_ai": minute_boundaries(
                    "describe_start", "first_ai_open"
                ),
                "ai_before_conclusion": is_true(
                    col("first_ai_open") < col("conclusion_time")
                ),
            }
        )
    )


def count_model_events(
    conclusions: DataFrame,
    viewer_log: DataFrame,
    run: Run,
    period: Period,
    local_days: bool = False,
) -> DataFrame:
    """Count events in `period` (UTC unless `local_days`) by modality, day, model and action.

    The model id is the second-to-last segment of the series UID. Some vendors put a timestamp
    there, so only values from 1 to 9999 are accepted. Events are pre-aggregated per study before
    the join to reduce skew from studies with very high event counts.
    """
    start, end = period
    is_signed_in_range = run.on_days(
        SIGNED_AT, start - STUDY_DATE_MARGIN, end + STUDY_DATE_MARGIN
    )
    studies = (
        ai_assisted_conclusions(conclusions, run)
        .filter(is_non_empty("study_uid") & is_signed_in_range)
        .select("study_uid", "modality")
        .distinct()
    )
    last_two_segments = substring_index("series_iuid", ".", -2)
    model_id = regexp_extract(last_two_segments, r"\A0*([1-9][0-9]{0,3})\.", 1)
    event_counts = (
        get_valid_ai_events(viewer_log)
        .filter((run.on_days if local_days else on_dates)("opened_at", *period))
        .groupBy(
            "study_uid",
            "series_tag",
            run.local_day("opened_at").alias("event_date"),
            empty_to_null(model_id).cast("int").alias("model_id"),
            "procedure_name",
            "access_method",
        )
        .count()
        .filter(isnotnull("model_id"))
    )
    matched_counts = join_events_to_studies(event_counts, studies)
    return matched_counts.groupBy(*MODEL_USAGE_KEYS).agg(
        F.sum("count").alias("event_count")
    )


def compare_reading_times(
    conclusions: DataFrame, viewer_log: DataFrame, run: Run
) -> DataFrame:
    """Compute mean and median reading time by month, modality and in-window AI interaction type."""
    studies = checkpoint(
        build_reading_windows(conclusions, run)
        .select("study_uid", "modality", "describe_start", "conclusion_time")
        .withColumn("seconds", seconds_between("describe_start", "conclusion_time"))
        .filter(col("describe_start") <= col("conclusion_time"))
        .filter(col("seconds") <= MAX_READING_SECONDS)
    )
    interactions = (
        tag_events(viewer_log, studies)
        .filter("in_window")
        .groupBy("study_uid")
        .agg(interaction_type(col("in_window")).alias("ai_interaction"))
    )
    readings = (
        studies.join(interactions, "study_uid", "left")
        .fillna({"ai_interaction": "no_ai"})
        .withColumn("month_start", month_start(run.local_day("conclusion_time")))
    )
    keys = ["month_start", "modality", "ai_interaction"]
    month_modality_window = Window.partitionBy("month_start", "modality")
    return duration_stats(readings, keys, "seconds").select(
        *keys,
        col("n").alias("n_studies"),
        (col("n") / F.sum("n").over(month_modality_window)).alias("study_share"),
        col("mean").alias("avg_seconds"),
        col("median").alias("median_seconds"),
    )


def ai_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 3,
    full_audit: bool = False,
    stored_reports: bool = False,
) -> DataFrame:
    """Refresh the AI usage mart for studies signed in the `days` days ending yesterday.

    A re-signed study moves to another date partition, so the upsert uses a key index to find its
    existing row. The written partitions are then deduplicated, or all partitions if `full_audit`.
    """
    warehouse = Warehouse(spark, target)
    table_names = ("conclusions", "ai_reports", "viewer_log")
    conclusions, *other_tables = read_sources(
        spark, data_dir, table_names, target, stored_reports
    )
    period = (run.days_ago(days), run.yesterday)
    signed_df = filter_read_at_centre(conclusions, run).filter(
        run.on_days(SIGNED_AT, *period)
    )
    signed_df = checkpoint(signed_df.select(*READING_COLUMNS))
    missing_uid_df = ai_assisted_conclusions(signed_df, run).filter(
        isnull(empty_to_null("study_uid"))
    )
    if dropped_count := missing_uid_df.select(*STUDY_KEY).distinct().count():
        log.warning(
            "dropped %d studies without a uid, which no viewer event can name",
            dropped_count,
        )

    usage = measure_usage(signed_df, *other_tables, run, period)
    mart = warehouse.dated("ai_usage", "doc_date")
    keys = ["study_uid"]
    batch = with_load_metadata(
        usage.withColumn("doc_date", run.local_day("conclusion_time")), run, period
    )
    index = warehouse.index_of(mart, keys)
    written_partitions = index.merge(
        batch, make_latest_version_combiner(keys, batch_wins_ties=True)
    )
    if deduplicate_table(
        mart, batch.schema, keys, partitions=None if full_audit else written_partitions
    ):
        index.rebuild(batch.schema)
    return mart.read(usage.select(*USAGE_SUMMARY_COLUMNS).schema)


def ai_model_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 3,
    full_audit: bool = False,
    local_days: bool = False,
) -> DataFrame:
    """Refresh the daily event counts per AI model for the `days` days ending yesterday.

    Events are filtered by UTC date but grouped by local date, so a load misses the first hours of
    its first day and overwrites the more complete count from an earlier load. Set `local_days` to
    load complete local days instead.
    """
    period = (run.days_ago(days), run.yesterday)
    tables = read_tables(spark, data_dir, "conclusions", "viewer_log")
    event_counts = count_model_events(*tables, run, period, local_days)
    mart = Warehouse(spark, target).dated("ai_model_usage", "event_date")
    batch = with_load_metadata(event_counts, run, period)
    keys = MODEL_USAGE_KEYS
    written_partitions = merge_latest(mart, batch, keys, batch_wins_ties=True)
    deduplicate_table(
        mart, batch.schema, keys, partitions=None if full_audit else written_partitions
    )
    return mart.read(event_counts.schema)


def ai_effect_on_reading_time(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare monthly reading times across active, passive and no AI usage."""
    return compare_reading_times(
        *read_tables(spark, data_dir, "conclusions", "viewer_log"), run
    )
