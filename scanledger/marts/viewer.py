"""Doctors' interactions with AI series in the image viewer, matched to reading windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc_nulls_last, isnotnull, lit, when

from scanledger.functions.columns import first_by, is_true
from scanledger.functions.text import is_non_empty
from scanledger.marts.studies import filter_read_at_centre
from scanledger.operators.joins import lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sources.tables import (
    AUTHOR_NAME,
    READ_START,
    READING_FACILITY,
    SIGNED_AT,
    read_tables,
)

# Study modality -> the series tags under which the viewer logs its AI output.
SERIES_TAGS = {
    "CT": ("CT", "CT_ASMT"),
    "MRI": ("MR", "MR_ASMT"),
    "XR": ("ASMT", "CR", "DX"),
    "MMG": ("ASMT", "MG"),
}

# Series access methods: opened by the doctor (active) or displayed automatically (passive).
ACTIVE_METHODS = ("MANUAL_LOAD", "SCROLL")
PASSIVE_METHODS = ("AUTO_LOAD", "AUTO_GRID")

VIEW_ACTIONS = ("AI_VIEW_START", "AI_VIEW_END")
ENLARGE_ACTION = "AI_VIEW_ENLARGE"

# Doctors open the images shortly before the reading is logged as started.
LEAD_TIME = timedelta(minutes=5)

# Conclusion columns required by `build_reading_windows`.
READING_COLUMNS = (
    "study_uid",
    "accession_number",
    "device_type",
    "diagnostic_name",
    AUTHOR_NAME,
    READING_FACILITY,
    READ_START,
    SIGNED_AT,
)


def is_active() -> Column:
    return col("access_method").isin(*ACTIVE_METHODS)


def is_passive() -> Column:
    return col("access_method").isin(*PASSIVE_METHODS)


def is_action(*actions: str) -> Column:
    return col("procedure_name").isin(*actions)


def interaction_type(condition: Column) -> Column:
    """Aggregate events matching `condition` to 'active', 'passive' or null, in priority order."""
    is_user_initiated = is_active() | is_action(*VIEW_ACTIONS, ENLARGE_ACTION)
    return when(bool_or(condition & is_user_initiated), "active").when(
        bool_or(condition & is_passive()), "passive"
    )


def ai_assisted_conclusions(conclusions: DataFrame, run: Run) -> DataFrame:
    """Return the centre's signed conclusions whose `modality` is covered by AI models."""
    return (
        filter_read_at_centre(conclusions, run)
        .filter(isnotnull(SIGNED_AT) & col("device_type").isin(*SERIES_TAGS))
        .withColumnRenamed("device_type", "modality")
    )


def build_reading_windows(conclusions: DataFrame, run: Run) -> DataFrame:
    """Return the earliest reading start, earliest signing time and first reader per `study_uid`.

    If a UID has several modalities, the one with the latest reading start is kept.
    """

    def earliest_value(column: str) -> Column:
        return first_by(column, order=[READ_START, column])

    readings = (
        ai_assisted_conclusions(conclusions, run)
        .filter(is_non_empty("study_uid"))
        .groupBy("study_uid", "modality")
        .agg(
            earliest_value("accession_number").alias("accession_number"),
            earliest_value(AUTHOR_NAME).alias("doctor_fio"),
            earliest_value("diagnostic_name").alias("diagnostic_name"),
            F.min(READ_START).alias("describe_start"),
            F.min(SIGNED_AT).alias("conclusion_time"),
        )
    )
    return first_per_key(
        readings, ["study_uid"], [desc_nulls_last("describe_start"), "modality"]
    )


def get_valid_ai_events(viewer_log: DataFrame) -> DataFrame:
    """Return events with a timestamp and an AI `series_tag`, with `study_uid` as the join key."""
    ai_tags = sorted({tag for tags in SERIES_TAGS.values() for tag in tags})
    events = viewer_log.withColumnsRenamed(
        {"study_iuid": "study_uid", "modality": "series_tag"}
    )
    return events.filter(isnotnull("opened_at") & col("series_tag").isin(ai_tags))


def join_events_to_studies(events: DataFrame, studies: DataFrame) -> DataFrame:
    """Join events to studies on `study_uid`, keeping series tags valid for the `modality`."""
    tag_matches_modality = lit(False)
    for modality, tags in SERIES_TAGS.items():
        tag_matches_modality |= (col("modality") == modality) & col("series_tag").isin(
            *tags
        )
    return lookup_join(events, studies, ["study_uid"], "inner").filter(
        tag_matches_modality
    )


def tag_events(viewer_log: DataFrame, reading_windows: DataFrame) -> DataFrame:
    """Return the AI events for studies in `reading_windows`, with an `in_window` flag."""
    window_bounds = reading_windows.select(
        "study_uid", "modality", "describe_start", "conclusion_time"
    )
    in_window = col("opened_at").between(
        col("describe_start") - lit(LEAD_TIME), col("conclusion_time")
    )
    return join_events_to_studies(
        get_valid_ai_events(viewer_log), window_bounds
    ).select(
        "study_uid",
        "modality",
        "opened_at",
        "procedure_name",
        "access_method",
        is_true(in_window).alias("in_window"),
    )


def viewer_events_tagged(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag whether each viewer event falls within its study's reading window."""
    conclusions, viewer_log = read_tables(spark, data_dir, "conclusions", "viewer_log")
    return tag_events(viewer_log, build_reading_windows(conclusions, run))
