"""Studies that were put on hold because their images could not be read as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from scanledger.functions.columns import first_by
from scanledger.functions.text import clean_comment, is_non_empty
from scanledger.functions.times import descending_time_key
from scanledger.marts.studies import (
    STUDY_KEY,
    filter_study_rows,
    get_current_task_state,
)
from scanledger.operators.aggregates import covered_seconds
from scanledger.operators.joins import KeyFilter, flag_matches
from scanledger.registers.reshoots import read_uploads, extract_accession_numbers
from scanledger.reports.organisations import get_first_exams
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sources.landed import feed
from scanledger.sources.tables import read_tables


def summarise_holds(
    exams: DataFrame, holds: DataFrame, reshoots: DataFrame, queue: DataFrame, run: Run
) -> DataFrame:
    """Return one row per study in `holds` with its hold state and total time on hold.

    Comments in `holds` must already be cleaned. An open-ended hold is measured up to the run time,
    but its state is "reshot" rather than "open" if the study was re-shot.
    """
    holds = filter_study_rows(holds)
    latest_first = [descending_time_key("created_at"), "comments"]
    studies = holds.groupBy(*STUDY_KEY).agg(
        count_distinct(struct("created_at", "ended_at")).alias("holds"),
        F.min("created_at").alias("first_held_at"),
        bool_and(isnotnull("ended_at")).alias("all_ended"),
        first_by("comments", latest_first, where=is_non_empty("comments")).alias(
            "last_comment"
        ),
    )
    intervals = holds.withColumn("until", coalesce("ended_at", run.now))
    study_filter = KeyFilter(holds, STUDY_KEY)
    queue = study_filter.sift(queue).withColumn("job_name", lit(None).cast("string"))
    state = (
        when(col("all_ended"), "ended")
        .when(col("is_reshot"), "reshot")
        .otherwise("open")
    )
    return (
        flag_matches(studies, reshoots, STUDY_KEY, "is_reshot")
        .join(
            covered_seconds(intervals, STUDY_KEY, "created_at", "until"),
            STUDY_KEY,
            "left",
        )
        .join(get_first_exams(study_filter.sift(exams)), STUDY_KEY, "left")
        .join(get_current_task_state(queue), STUDY_KEY, "left")
        .select(
            *STUDY_KEY,
            "conduct_mo_name",
            "holds",
            "first_held_at",
            "is_reshot",
            state.alias("hold_state"),
            zeroifnull("seconds").alias("held_seconds"),
            "last_comment",
            "queue_status",
        )
    )


def hold_dashboard(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List every study ever put on hold with its state, duration, last comment and re-shoot flag."""
    exams, study_tasks, landed_files = read_tables(
        spark, data_dir, "exams", "study_tasks", "landed_files"
    )
    holds = feed(study_tasks, "hold").withColumn("comments", clean_comment("comments"))
    reshoots = extract_accession_numbers(read_uploads(landed_files))
    return summarise_holds(exams, holds, reshoots, feed(study_tasks, "queue"), run)
