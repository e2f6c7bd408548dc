"""Study hold rates and referral counts by organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lit, rank

from scanledger.functions.times import month_start
from scanledger.marts.studies import (
    STUDY_KEY,
    aggregate_exam_attributes,
    filter_study_rows,
)
from scanledger.operators.graphs import roll_up_hierarchy
from scanledger.operators.ranking import first_per_key
from scanledger.registers.reshoots import read_uploads, extract_accession_numbers
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sources.landed import feed
from scanledger.sources.tables import read_tables


def get_first_exams(exams: DataFrame) -> DataFrame:
    """Return each study's earliest exam with a non-null timestamp and organisation.

    The study is attributed to that exam's organisation.
    """
    sort_keys = ["conduct_date", "conduct_mo_name"]
    return first_per_key(
        filter_study_rows(exams).select(*STUDY_KEY, *sort_keys).dropna(),
        STUDY_KEY,
        sort_keys,
    )


def rank_organisations_by_hold_rate(
    exams: DataFrame, holds: DataFrame, reshoots: DataFrame, run: Run
) -> DataFrame:
    """Rank organisations within each month by the share of studies put on hold, lowest first.

    A hold means that the images could not be read as delivered.
    """

    def flag_studies(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(*STUDY_KEY).distinct().withColumn(flag_col, lit(True))

    month_window = Window.partitionBy("month_start").orderBy("hold_share")
    return (
        get_first_exams(exams)
        .join(flag_studies(holds, "held"), STUDY_KEY, "left")
        .join(flag_studies(reshoots, "reshot"), STUDY_KEY, "left")
        .groupBy(
            month_start(run.local_day("conduct_date")).alias("month_start"),
            "conduct_mo_name",
        )
        .agg(
            count("*").alias("studies"),
            count_if("held").alias("held_studies"),
            count_if(col("held") & col("reshot")).alias("reshot_studies"),
        )
        .withColumn("hold_share", col("held_studies") / col("studies"))
        .withColumn("month_rank", rank().over(month_window))
    )


def roll_up_referrals(facilities: DataFrame, exams: DataFrame) -> DataFrame:
    """Return each facility's root organisation and referred study count, including descendants."""
    referral_counts = (
        aggregate_exam_attributes(exams, "assignment_mu_id")
        .groupBy(col("assignment_mu_id").alias("lpu_id"))
        .agg(count("*").alias("own_studies"))
    )
    nodes = checkpoint(
        facilities.join(referral_counts, "lpu_id", "left").fillna({"own_studies": 0})
    )
    return roll_up_hierarchy(
        nodes, "lpu_id", "main_lpu_id", "own_studies"
    ).withColumnsRenamed({"top": "top_lpu_id", "total": "tree_studies"})


def organisation_hold_rating(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank organisations by their monthly study hold rate."""
    exams, tasks, files = read_tables(
        spark, data_dir, "exams", "study_tasks", "landed_files"
    )
    return rank_organisations_by_hold_rate(
        exams, feed(tasks, "hold"), extract_accession_numbers(read_uploads(files)), run
    )


def facility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up referred studies over the facility hierarchy, which mergers can nest to any depth."""
    return roll_up_referrals(*read_tables(spark, data_dir, "facilities", "exams"))
