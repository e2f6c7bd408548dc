"""Sanitisation of comment exports whose free text would break downstream loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.functions.text import clean_comment
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.delimited import (
    parse_csv_files,
    explode_csv_records,
    has_columns,
)
from scanledger.sources.landed import feed, log_rejects
from scanledger.sources.tables import read_table

SEPARATOR = ";"
COLUMNS = ("accession_number", "status", "comments")


def read_comment_files(landed_files_df: DataFrame) -> DataFrame:
    return parse_csv_files(feed(landed_files_df, "comments"), SEPARATOR)


def clean_records(files_df: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return cleaned records from `read_comment_files`, skipping files with no comments column."""
    records_df = explode_csv_records(
        files_df.filter(has_columns("comments")), SEPARATOR, COLUMNS, file_col
    )
    return records_df.withColumn("comments", clean_comment("comments"))


def comment_csv_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Re-export the landed comment files with quotes and line breaks removed from the comments.

    A file without a comments column is a different type of export, so the entire file is rejected.
    """
    files_df = read_comment_files(read_table(spark, data_dir, "landed_files"))
    log_rejects(
        files_df.filter(~has_columns("comments")), "files without a comments column"
    )
    cleaned_df = checkpoint(clean_records(files_df))
    Warehouse(spark, target).export("comment_csv_clean", cleaned_df, run, SEPARATOR)
    return cleaned_df
