"""Source data quality checks: duplicate keys, empty columns, hot keys and review sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.functions.numbers import hash_bucket
from scanledger.functions.text import is_non_empty
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.operators.profiling import (
    audit_keys,
    find_frequent_values,
    profile_emptiness,
)
from scanledger.operators.shaping import union_with_label
from scanledger.sources.tables import read_table, read_table_with_inferred_schema

# Columns expected to uniquely identify a row in each large source.
NATURAL_KEYS = {
    "exams": ("accession_number",),
    "conclusions": ("accession_number", "diagnostic_code"),
    "viewer_log": ("study_iuid", "series_iuid", "opened_at", "procedure_name"),
    "status_changes": ("event_id", "change_time", "status"),
}
PROFILED_TABLES = ("exams", "conclusions", "study_tasks")

# Fraction of viewer log events at which a study is considered a hot key.
HOT_STUDY_SHARE = 0.002


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicate rows in each large source."""
    audits = {
        name: audit_keys(read_table(spark, data_dir, name), keys)
        for name, keys in NATURAL_KEYS.items()
    }
    return union_with_label(audits, "table_name")


def emptiness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the main sources and flag columns that are over 80% empty."""
    profiles = {
        name: profile_emptiness(read_table_with_inferred_schema(spark, data_dir, name))
        for name in PROFILED_TABLES
    }
    return union_with_label(profiles, "table_name")


def viewer_hot_studies_approx(
    spark: SparkSession, data_dir: str, *, share: float = HOT_STUDY_SHARE
) -> DataFrame:
    """Find studies that are hot keys in the viewer log, such as screen calibration studies."""
    events = read_table(spark, data_dir, "viewer_log").filter(
        is_non_empty("study_iuid")
    )
    hot_studies = find_frequent_values(events, "study_iuid", share)
    return hot_studies.toDF("study_uid", "approx_events", "total_events")


def review_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each study to one of 100 stable hash buckets, so `bucket < n` gives an n% sample."""
    studies = (
        filter_study_rows(read_table(spark, data_dir, "exams"))
        .select(*STUDY_KEY)
        .distinct()
    )
    return studies.withColumn("bucket", hash_bucket("accession_number"))
