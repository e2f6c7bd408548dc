"""Inpatient studies, which arrive as extracts from the hospitals' own system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    lit,
)

from scanledger.functions.parsing import parse_plain_time
from scanledger.functions.times import instant
from scanledger.operators.joins import lookup_join
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import replace_window
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed, parse_json_lines, log_rejects
from scanledger.sources.tables import read_tables

STUDY_LINE_SCHEMA = """struct<
    naz_id: string, run_dt: string, facility_id: string, device_type: string, ae_title: string,
    naz_code: string, naz_name: string, accession_number: string, studyuid: string>"""
ORDER_LINE_SCHEMA = """struct<
    naz_id: string, patient_id: string, pay_type_name: string, sign_emp_id: string>"""


def inpatient_studies(landed_files: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return study records that have a UID, adding `date_time`, `organisation` and `unit_name`."""
    studies = (
        parse_json_lines(feed(landed_files, "inpatient_studies"), STUDY_LINE_SCHEMA)
        .select("record.*", parse_plain_time("record.run_dt").alias("date_time"))
        .filter(isnotnull("studyuid"))
    )
    facility_names = facilities.select(
        col("lpu_id").cast("string").alias("facility_id"),
        col("main_lpu_short_name").alias("organisation"),
        col("lpu_short_name").alias("unit_name"),
    )
    return lookup_join(studies, facility_names, ["facility_id"])


def _read_studies_since(
    landed_files: DataFrame, facilities: DataFrame, start: date
) -> DataFrame:
    recent_studies = inpatient_studies(landed_files, facilities).filter(
        col("date_time") >= instant(start)
    )
    return recent_studies.withColumn("date_dt", col("date_time").cast("date"))


def _read_orders(landed_files: DataFrame) -> DataFrame:
    return parse_json_lines(
        feed(landed_files, "inpatient_orders"), ORDER_LINE_SCHEMA
    ).select("record.*")


def flatten_inpatient_studies(
    landed_files: DataFrame, facilities: DataFrame, start: date
) -> DataFrame:
    """Join study records since `start` to their order records, filling null strings with ''.

    Studies whose order has not arrived yet are kept. Duplicate order records are shuffled as one
    row with a count and exploded after the join.
    """
    orders = _read_orders(landed_files)
    orders = orders.groupBy(*orders.columns).agg(count("*").cast("int").alias("copies"))
    return (
        _read_studies_since(landed_files, facilities, start)
        .join(orders, "naz_id", "left")
        .withColumn("copy", explode_outer(array_repeat(lit(True), col("copies"))))
        .select(
            "date_dt",
            "date_time",
            "facility_id",
            col("unit_name").alias("facility_short_name"),
            "device_type",
            "ae_title",
            col("naz_code").alias("procedure_code"),
            col("naz_name").alias("procedure_name"),
            "patient_id",
            "accession_number",
            col("studyuid").alias("study_uid"),
            "pay_type_name",
            "sign_emp_id",
        )
        .fillna("")
    )


def count_by_signer(
    landed_files: DataFrame, facilities: DataFrame, start: date
) -> DataFrame:
    """Count distinct studies since `start` by day, unit, modality and signing doctor.

    An order with multiple signers is attributed to the lowest id. Unsigned studies have a null id.
    """
    signers = (
        _read_orders(landed_files)
        .groupBy("naz_id")
        .agg(F.min("sign_emp_id").alias("sign_emp_id"))
    )
    return (
        lookup_join(
            _read_studies_since(landed_files, facilities, start), signers, ["naz_id"]
        )
        .groupBy("date_dt", "sign_emp_id", "organisation", "unit_name", "device_type")
        .agg(count_distinct("studyuid").alias("studies"))
    )


def inpatient_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
    keep_if_empty: bool = False,
) -> DataFrame:
    """Refresh the denormalised inpatient fact table for today and the previous `days` days.

    With `keep_if_empty`, an empty window is treated as an outage and the mart is left unchanged.
    """
    landed_files, facilities = read_tables(
        spark, data_dir, "landed_files", "facilities"
    )
    extracts = feed(landed_files, "inpatient_studies", "inpatient_orders")
    parsed_lines = parse_json_lines(extracts, "struct<naz_id: string>")
    log_rejects(parsed_lines.filter(isnull("record")), "unreadable inpatient lines")

    start = run.days_ago(days)
    studies = flatten_inpatient_studies(landed_files, facilities, start)
    mart = Warehouse(spark, target).dated("inpatient_fact", "date_dt")
    replace_window(mart, studies, start, clear_if_empty=not keep_if_empty)
    return mart.read(studies.schema)


def inpatient_doctor_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 30,
) -> DataFrame:
    """Refresh inpatient study counts per signing doctor for today and the previous `days` days.

    Summing the fact table would overcount, because duplicate records fan out in its join.
    """
    start = run.days_ago(days)
    counts = count_by_signer(
        *read_tables(spark, data_dir, "landed_files", "facilities"), start
    )
    mart = Warehouse(spark, target).dated("inpatient_doctor_workload", "date_dt")
    replace_window(mart, with_load_metadata(counts, run), start)
    return mart.read(counts.schema)
