"""Validation of AI verdicts against doctor-entered labels."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    try_divide,
    when,
)

from scanledger.functions.text import trim_space
from scanledger.functions.times import month_start
from scanledger.marts.ai_reports import (
    ABNORMAL,
    NORMAL_VERDICT,
    filter_production_reports,
    read_sources,
    get_study_verdicts,
)
from scanledger.marts.studies import STUDY_KEY, countable_conclusions
from scanledger.operators.joins import lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import AUTHOR_ID, AUTHOR_NAME, SIGNED_AT

# Maps a doctor's verdict and impression to true (abnormal), false (normal) or null (ambiguous).
VerdictRule = Callable[[Column, Column], Column]

_SOURCE_TABLES = ("conclusions", "ai_reports", "doctor_verdicts")


def entered_verdict(verdict: Column, impression: Column) -> Column:
    """Parse the verdict field into an abnormal flag, ignoring case and surrounding spaces."""
    normalised = lower(trim_space(verdict))
    return when(normalised.isin("normal", "abnormal"), normalised == "abnormal")


def get_labelled_studies(
    conclusions: DataFrame,
    doctor_verdicts: DataFrame,
    rule: VerdictRule = entered_verdict,
) -> DataFrame:
    """Return each study's first conclusion, excluding re-reads, with a `doctor_abnormal` label.

    Later verdict entries are corrections, so only the latest entry per conclusion is used. Studies
    with no entry, or whose latest entry is ambiguous, are dropped.
    """
    detail_cols = [
        "diagnostic_code",
        AUTHOR_ID,
        "study_uid",
        AUTHOR_NAME,
        "device_type",
    ]
    studies = first_per_key(
        countable_conclusions(conclusions), STUDY_KEY, [SIGNED_AT, *detail_cols]
    )
    conclusion_keys = [*STUDY_KEY, "signed_at"]
    is_abnormal = rule(col("verdict"), col("impression")).alias("doctor_abnormal")
    latest_labels = first_per_key(
        doctor_verdicts.select(*conclusion_keys, "entry_id", is_abnormal),
        conclusion_keys,
        [desc("entry_id")],
    )
    return (
        studies.select(*STUDY_KEY, col(SIGNED_AT).alias("signed_at"), *detail_cols)
        .join(latest_labels, conclusion_keys)
        .filter(isnotnull("doctor_abnormal"))
    )


def find_disagreements(studies: DataFrame, reports: DataFrame, run: Run) -> DataFrame:
    """Return the studies from `get_labelled_studies` where the doctor and the AI disagree."""
    doctor_abnormal = col("doctor_abnormal")
    return (
        lookup_join(studies, get_study_verdicts(reports), ["study_uid"], "inner")
        .filter(
            col("norma_value")
            == when(doctor_abnormal, NORMAL_VERDICT).otherwise(ABNORMAL)
        )
        .select(
            *STUDY_KEY,
            "study_uid",
            run.local_day("signed_at").alias("doc_date"),
            "device_type",
            "diagnostic_code",
            AUTHOR_ID,
            AUTHOR_NAME,
            "entry_id",
            when(doctor_abnormal, "doctor_only")
            .otherwise("ai_only")
            .alias("finding_seen_by"),
        )
    )


def measure_accuracy(studies: DataFrame, reports: DataFrame, run: Run) -> DataFrame:
    """Compute agreement with doctors by model and signing month. All-time rows have a null month.

    A model's prediction for a study is abnormal if any of its reports for that study is abnormal.
    """
    predictions = (
        filter_production_reports(reports)
        .filter(isnotnull("model_id") & col("norma").isin(NORMAL_VERDICT, ABNORMAL))
        .groupBy("study_uid", "model_id")
        .agg(bool_or(col("norma") == ABNORMAL).alias("ai_abnormal"))
    )
    ai_abnormal = col("ai_abnormal")
    doctor_abnormal = col("doctor_abnormal")
    confusion_cells = {
        "both_abnormal": ai_abnormal & doctor_abnormal,
        "ai_only": ai_abnormal & ~doctor_abnormal,
        "doctor_only": ~ai_abnormal & doctor_abnormal,
        "both_normal": ~ai_abnormal & ~doctor_abnormal,
    }
    tp, fp, fn, tn = (col(name).cast("double") for name in confusion_cells)
    # This form of Cohen's kappa is exactly 0 at chance agreement.
    kappa = try_divide(
        2 * (tp * tn - fp * fn),
        (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn),
    )
    return (
        lookup_join(studies, predictions, ["study_uid"], "inner")
        .withColumn("month_start", month_start(run.local_day("signed_at")))
        .groupingSets(
            [["model_id", "month_start"], ["model_id"]], "model_id", "month_start"
        )
        .agg(
            count("*").alias("cases"),
            *(count_if(confusion_cells[name]).alias(name) for name in confusion_cells),
        )
        .withColumns(
            {
                "sensitivity": try_divide(tp, tp + fn),
                "specificity": try_divide(tn, tn + fp),
                "kappa": kappa,
            }
        )
    )


def ai_doctor_disagreement(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    start: date | None = None,
    rule: VerdictRule = entered_verdict,
) -> DataFrame:
    """Rebuild the mart of studies where the AI and the doctor disagree, for manual review.

    Covers the full history, or studies first signed on or after `start`. `verdict_source` records
    the name of the `rule` used to derive the doctor's label.
    """
    conclusions, reports, verdicts = read_sources(
        spark, data_dir, _SOURCE_TABLES, target
    )
    studies = get_labelled_studies(conclusions, verdicts, rule)
    if start:
        studies = studies.filter(run.since("signed_at", start))
    disagreements = find_disagreements(studies, reports, run)
    disagreements = disagreements.withColumn("verdict_source", lit(rule.__name__))
    mart = Warehouse(spark, target).whole("ai_doctor_disagreement")
    replace_all(mart, with_load_metadata(disagreements, run))
    return mart.read(disagreements.schema)


def ai_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    rule: VerdictRule = entered_verdict,
) -> DataFrame:
    """Evaluate each AI model against doctor labels: sensitivity, specificity and Cohen's kappa."""
    conclusions, reports, verdicts = read_sources(
        spark, data_dir, _SOURCE_TABLES, target
    )
    return measure_accuracy(
        get_labelled_studies(conclusions, verdicts, rule), reports, run
    )
