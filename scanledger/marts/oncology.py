"""Exams referred by oncology units, and whether they have a conclusion yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit, when

from scanledger.functions.text import is_non_empty
from scanledger.marts.studies import ADULT_AGE
from scanledger.operators.joins import flag_matches
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import read_tables

# An oncology unit has the marker in its name, or is one of the site's listed centres.
ONCOLOGY_MARKER = "ONCO"
TRACKED_SINCE = date(2024, 1, 1)
DEFAULT_PAYER = "insurance"


def count_oncology_exams(
    exams: DataFrame, conclusions: DataFrame, run: Run, start: date = TRACKED_SINCE
) -> DataFrame:
    """Count distinct accessions by day, referrer, device and procedure. Null ages map to "child"."""
    referrer = col("assignment_mu_name")
    centres = list(run.site_codes.oncology_centres)
    oncology_exams = exams.filter(
        isnotnull("ae_title")
        & run.since("conduct_date", start)
        & (referrer.contains(ONCOLOGY_MARKER) | referrer.isin(centres))
    )
    valid_conclusions = conclusions.filter(is_non_empty("study_uid"))
    is_adult = col("patient_age") >= ADULT_AGE
    return (
        flag_matches(oncology_exams, valid_conclusions, ["study_uid"], "described")
        .groupBy(
            run.local_day("conduct_date").alias("conduct_day"),
            "assignment_mu_name",
            "conduct_mo_name",
            "conduct_mu_name",
            "research_subtype_name",
            "device_type",
            "ae_title",
            "research_id",
            "research_name",
            coalesce("payment_source", lit(DEFAULT_PAYER)).alias("payment_source"),
            when(is_adult, "adult").otherwise("child").alias("age_group"),
            "described",
        )
        .agg(count_distinct("accession_number").alias("cnt"))
    )


def oncology_referrals(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    start: date = TRACKED_SINCE,
) -> DataFrame:
    """Fully rebuild the oncology mart from `start`, since conclusions can arrive late for any exam."""
    counts = count_oncology_exams(
        *read_tables(spark, data_dir, "exams", "conclusions"), run, start
    )
    mart = Warehouse(spark, target).whole("oncology_referrals")
    replace_all(mart, counts)
    return mart.read(counts.schema)
