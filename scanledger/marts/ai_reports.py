"""AI report parsing, study-level verdicts, and detection of failed or late results.

A report's study UID and dates exist only inside its JSON, so filtering by date requires a full
scan. Reports are therefore parsed once, incrementally as files arrive, into a table bucketed by
study. Functions that take `reports` accept either parsed or raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    from_json,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from scanledger.functions.columns import ColumnOrName, as_column, is_true
from scanledger.functions.parsing import ISO_TIME, parse_integer, parse_time
from scanledger.functions.text import empty_to_null, null_to_empty
from scanledger.functions.times import instant, month_start, seconds_between
from scanledger.operators.joins import KeyFilter
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import with_parsed_json
from scanledger.sources.tables import (
    FILE_VERSION,
    list_table_files,
    read_table,
    read_table_files,
    repartition_for_parsing,
)

PRODUCTION_SOURCE = "CDS"
NORMAL_VERDICT = "1"
ABNORMAL = "0"

# SLA thresholds: a result is late if its delay is at or above the threshold.
FAST_MODEL_SLA_SECONDS = 180
OTHER_MODEL_SLA_SECONDS = 390

PARSED_REPORTS_TABLE = "ai_report_fields"
REPORT_SCHEMA = """
    app_source string, payload_missing boolean, study_uid string, model_id int, norma string,
    error_text string, ready_at timestamp_ntz, sent_at timestamp_ntz, latest_image_at timestamp_ntz
"""

_SOURCE_TABLE = "ai_reports"
_PAYLOAD_SCHEMA = """struct<
    studyIUID: string, aiResult: struct<norma: string, modelId: string, error: string>>"""
_TRACKING_SCHEMA = """struct<
    studyUid: string, modelId: string, pumStudyReadyForAiTime: string, pumReportSentTime: string,
    pumReportLatestDicomInstanceTime: string>"""


def parse_reports(ai_reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each report into a typed row, keeping `passthrough_cols`. Malformed JSON gives nulls.

    The payload is `null` when a model produces no output. The study UID and model id then fall
    back to the platform's accompanying tracking document.
    """
    reports = with_parsed_json(ai_reports, "payload", "raw_data", _PAYLOAD_SCHEMA)
    reports = with_parsed_json(reports, "tracking", "computed_data", _TRACKING_SCHEMA)
    model_id = _payload_or_tracking_field(
        "payload.aiResult.modelId", "tracking.modelId"
    )
    return reports.select(
        "app_source",
        _is_payload_missing().alias("payload_missing"),
        empty_to_null(
            _payload_or_tracking_field("payload.studyIUID", "tracking.studyUid")
        ).alias("study_uid"),
        parse_integer(model_id, "int").alias("model_id"),
        empty_to_null("payload.aiResult.norma").alias("norma"),
        empty_to_null("payload.aiResult.error").alias("error_text"),
        parse_time("tracking.pumStudyReadyForAiTime", ISO_TIME).alias("ready_at"),
        parse_time("tracking.pumReportSentTime", ISO_TIME).alias("sent_at"),
        parse_time("tracking.pumReportLatestDicomInstanceTime", ISO_TIME).alias(
            "latest_image_at"
        ),
        *passthrough_cols,
    )


def _is_payload_missing() -> Column:
    return col("raw_data").eqNullSafe("null")


def _payload_or_tracking_field(
    payload_field: ColumnOrName, tracking_field: ColumnOrName
) -> Column:
    return when(_is_payload_missing(), as_column(tracking_field)).otherwise(
        as_column(payload_field)
    )


def get_typed_reports(
    reports: DataFrame, study_filter: KeyFilter | None = None
) -> DataFrame:
    """Return typed production reports, optionally prefiltered on `study_uid` by `study_filter`.

    For raw reports that the filter excludes, only the UID is parsed.
    """
    reports = reports.filter(col("app_source") == PRODUCTION_SOURCE)
    apply_filter = study_filter.sift if study_filter else lambda df: df
    if "raw_data" not in reports.columns:
        return apply_filter(reports)
    uid = _payload_or_tracking_field(
        from_json("raw_data", "studyIUID string")["studyIUID"],
        from_json("computed_data", "studyUid string")["studyUid"],
    )
    return parse_reports(
        apply_filter(repartition_for_parsing(reports).withColumn("study_uid", uid))
    )


def refresh_reports(warehouse: Warehouse, data_dir: str, afresh: bool = False) -> None:
    """Refresh the parsed reports table from new and changed files, or all files if `afresh`."""
    spark = warehouse.spark

    def parse_files(files: DataFrame) -> DataFrame:
        raw_reports = read_table_files(spark, data_dir, _SOURCE_TABLE, files)
        return parse_reports(repartition_for_parsing(raw_reports), FILE_VERSION)

    source_files = list_table_files(spark, data_dir, _SOURCE_TABLE)
    warehouse.parsed(PARSED_REPORTS_TABLE, ["study_uid"]).refresh(
        source_files, parse_files, afresh
    )


def read_reports(
    spark: SparkSession, data_dir: str, target: str | None, as_stored: bool = False
) -> DataFrame:
    """Read all parsed reports from `target`, or raw reports for a dry run without a `target`.

    The table is refreshed first unless `as_stored` is set. It supports only one writer at a time,
    so concurrent jobs should use `as_stored` after a single shared refresh.
    """
    if target is None:
        return read_table(spark, data_dir, _SOURCE_TABLE)
    warehouse = Warehouse(spark, target)
    parsed_table = warehouse.parsed(PARSED_REPORTS_TABLE, ["study_uid"])
    if not as_stored:
        refresh_reports(warehouse, data_dir)
    elif not parsed_table.is_settled():
        raise RuntimeError(
            f"{parsed_table.rows.path} is incomplete; run {PARSED_REPORTS_TABLE} first"
        )
    return parsed_table.rows.read(StructType.fromDDL(REPORT_SCHEMA))


def read_sources(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    target: str | None,
    stored_reports: bool = False,
) -> list[DataFrame]:
    """Read the given source tables, using `read_reports` for the AI reports table."""
    return [
        (
            read_reports(spark, data_dir, target, stored_reports)
            if name == _SOURCE_TABLE
            else read_table(spark, data_dir, name)
        )
        for name in table_names
    ]


def filter_production_reports(
    reports: DataFrame, studies: DataFrame | None = None
) -> DataFrame:
    """Return production reports with a non-null `study_uid` and `ready_at`.

    If `studies` is given, prefilter on its `study_uid` values. The prefilter is approximate, so a
    few reports for other studies may remain.
    """
    typed_reports = get_typed_reports(
        reports, None if studies is None else KeyFilter(studies, ["study_uid"])
    )
    return typed_reports.filter(isnotnull("study_uid") & isnotnull("ready_at"))


def _aggregate_verdict() -> Column:
    """Take the minimum verdict, with null as '', so a study is normal only if all reports agree."""
    return F.min(when(~col("payload_missing"), null_to_empty("norma"))).alias(
        "norma_value"
    )


def get_study_verdicts(
    reports: DataFrame, studies: DataFrame | None = None
) -> DataFrame:
    """Return `norma_value` and `report_count` per `study_uid`, over reports with a payload."""
    return (
        filter_production_reports(reports, studies)
        .filter(~col("payload_missing"))
        .groupBy("study_uid")
        .agg(_aggregate_verdict(), count("*").alias("report_count"))
    )


def assess_results(
    reports: DataFrame,
    run: Run,
    since: datetime | None = None,
    studies: DataFrame | None = None,
) -> DataFrame:
    """Compute the verdict and the `failed` and `late` flags per study and model.

    `delay` is the time from `ready_at`, when the study first reached the model, to the model's last
    output. Reports that were ready before `since` contribute only to the verdict.
    """
    is_monitored = col("ready_at") >= instant(since) if since else lit(True)
    is_failed = col("payload_missing") | isnotnull("error_text")
    ready_at = F.min(when(is_monitored, col("ready_at")))
    finished_at = F.max(when(is_monitored, greatest("sent_at", "latest_image_at")))
    is_fast_model = col("model_id").isin(list(run.site_codes.fast_models))
    sla_seconds = when(is_fast_model, FAST_MODEL_SLA_SECONDS).otherwise(
        OTHER_MODEL_SLA_SECONDS
    )
    return (
        filter_production_reports(reports, studies)
        .groupBy("study_uid", "model_id")
        .agg(
            _aggregate_verdict(),
            bool_or(is_monitored & is_failed).alias("failed"),
            ready_at.alias("ready_at"),
            seconds_between(ready_at, finished_at).alias("delay"),
        )
        .withColumn("late", is_true(col("delay") >= sla_seconds))
    )


def assess_studies(
    reports: DataFrame, run: Run, studies: DataFrame | None = None
) -> DataFrame:
    """Compute the verdict per `study_uid` and flag whether any model failed or was late."""
    return (
        assess_results(reports, run, run.ai_monitored_since, studies)
        .groupBy("study_uid")
        .agg(
            F.min("norma_value").alias("norma_value"),
            bool_or("failed").alias("has_failure"),
            bool_or("late").alias("has_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def compute_model_reliability(reports: DataFrame, run: Run) -> DataFrame:
    """Aggregate failure and latency metrics by model and `ready_at` month."""
    return (
        assess_results(reports, run)
        .groupBy(
            "model_id", month_start(run.local_day("ready_at")).alias("month_start")
        )
        .agg(
            count("*").alias("studies"),
            count_if("failed").alias("failed_studies"),
            count_if("late").alias("late_studies"),
            (count_if(col("failed") | col("late")) / count("*")).alias("defect_share"),
            avg("delay").alias("avg_delay_seconds"),
        )
    )


def has_defect() -> Column:
    """Return a predicate matching `assess_studies` rows where any model failed or was late."""
    return is_true(col("has_failure") | col("has_late"))


def ai_report_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    afresh: bool = False,
) -> DataFrame:
    """Parse AI report JSON into typed columns with UTC timestamps and store the result.

    Subsequent runs parse only new or changed files. Set `afresh` to force a full refresh.
    """
    warehouse = Warehouse(spark, target)
    refresh_reports(warehouse, data_dir, afresh)
    return read_reports(spark, data_dir, warehouse.folder, as_stored=True)


def ai_verdicts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return the aggregated AI verdict for each study, as used by the marts."""
    return get_study_verdicts(read_reports(spark, data_dir, target))


def ai_defects(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """List the studies for which an AI model failed or breached its SLA."""
    studies = assess_studies(read_reports(spark, data_dir, target), run)
    return studies.filter(has_defect()).drop("norma_value")


def ai_model_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report failed and late results by AI model and month over the full history."""
    return compute_model_reliability(read_reports(spark, data_dir, target), run)
