"""Study-level lookups shared by several marts. Each is first aggregated to one row per study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from scanledger.functions.columns import first_by
from scanledger.functions.text import is_non_empty
from scanledger.functions.times import hours_between, descending_time_key
from scanledger.run import Run
from scanledger.sources.landed import feed
from scanledger.sources.tables import (
    READING_FACILITY,
    RESULT_TYPE,
    SIGNED_AT,
    read_table,
)

STUDY_KEY = ["accession_number"]

ADULT_AGE = 18
PRIMARY_READ = 1
RE_READ = 3
DONE = "done"
WITHDRAWN = "DEL_ASSIGNMENT"

# Readings longer than this are assumed to have been left open and idle.
MAX_READING_SECONDS = 6 * 3600

# Queue source column -> output column name in the study state.
_QUEUE_COLUMNS = {
    "status": "queue_status",
    "reading_type_code": "queue_reading_type",
    "action_code": "queue_action",
    "cito": "queue_cito",
}


def filter_study_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty accession number."""
    return df.filter(is_non_empty("accession_number"))


def filter_read_at_centre(conclusions: DataFrame, run: Run) -> DataFrame:
    return conclusions.filter(col(READING_FACILITY) == run.centre_id)


def countable_conclusions(conclusions: DataFrame) -> DataFrame:
    """Return signed study conclusions, excluding re-reads, which do not count as new work."""
    return filter_study_rows(conclusions).filter(
        isnotnull(SIGNED_AT) & (col(RESULT_TYPE) != RE_READ)
    )


def aggregate_exam_attributes(exams: DataFrame, *columns: str) -> DataFrame:
    """Take the minimum of each column per study, to resolve conflicts deterministically."""
    min_exprs = (F.min(column).alias(column) for column in columns)
    return filter_study_rows(exams).groupBy(*STUDY_KEY).agg(*min_exprs)


def age_group() -> Column:
    age = col("patient_age")
    group = when(age >= ADULT_AGE, "adult").when(age < ADULT_AGE, "child")
    return group.otherwise("unspecified").alias("age_group")


def get_latest_hold_ends(study_tasks: DataFrame) -> DataFrame:
    """Return the latest `hold_end` for each study that has been on hold."""
    holds = filter_study_rows(feed(study_tasks, "hold"))
    return holds.groupBy(*STUDY_KEY).agg(F.max("ended_at").alias("hold_end"))


def turnaround_start() -> Column:
    """Return `hold_end` if set, else the exam time, since a study cannot be read while on hold."""
    return coalesce("hold_end", "conduct_date")


def turnaround_hours() -> Column:
    return hours_between(turnaround_start(), SIGNED_AT)


def turnaround_band() -> Column:
    """Return a conclusion's SLA band. A null turnaround falls into the slowest band."""
    hours = turnaround_hours()
    band = (
        when(hours < 24, "under_24h")
        .when(hours < 48, "under_48h")
        .otherwise("48h_plus")
    )
    return band.alias("time_interval")


def get_current_task_state(study_tasks: DataFrame) -> DataFrame:
    """Compute each study's current hold, trauma, queue and referral state in one aggregation.

    A queue withdrawal is terminal, so it takes precedence over newer queue rows.
    """
    feed_name = col("feed")
    last_hold = first_by(
        struct(col("ended_at").alias("hold_end"), col("status").alias("hold_status")),
        order=[descending_time_key("ended_at"), "status"],
        where=(feed_name == "hold") & isnotnull("ended_at"),
    )
    not_withdrawn = ~col("action_code").eqNullSafe(WITHDRAWN)
    queue_state = first_by(
        struct(*(col(source).alias(name) for source, name in _QUEUE_COLUMNS.items())),
        order=[not_withdrawn, descending_time_key("created_at"), *_QUEUE_COLUMNS],
        where=feed_name == "queue",
    )
    return (
        filter_study_rows(feed(study_tasks, "hold", "trauma", "queue", "referral"))
        .groupBy(*STUDY_KEY)
        .agg(
            bool_or((feed_name == "hold") & isnull("ended_at")).alias("on_hold"),
            last_hold.alias("last_hold"),
            bool_or(feed_name == "trauma").alias("is_trauma"),
            queue_state.alias("queue"),
            F.min(when(feed_name == "referral", col("job_name"))).alias("referrer_job"),
        )
        .select(
            *STUDY_KEY, "on_hold", "last_hold.*", "is_trauma", "queue.*", "referrer_job"
        )
    )


def select_facility_names(
    facilities: DataFrame, id_alias: str, name_alias: str
) -> DataFrame:
    """Select the facility id as `id_alias` and the short name as `name_alias`."""
    return facilities.select(
        col("lpu_id").alias(id_alias), col("lpu_short_name").alias(name_alias)
    )


def study_task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hold, trauma, queue and referral histories into one state row per study."""
    return get_current_task_state(read_table(spark, data_dir, "study_tasks"))
