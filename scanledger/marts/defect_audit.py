"""Outcomes of studies that staff labelled with a defect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    struct,
    when,
)

from scanledger.functions.text import normalise_study_number
from scanledger.functions.times import hours_between
from scanledger.marts.studies import STUDY_KEY, WITHDRAWN, get_current_task_state
from scanledger.operators.joins import KeyFilter, flag_matches
from scanledger.operators.shaping import with_load_metadata
from scanledger.registers.defects import LABEL_ORDER, MENU, Menu, defect_labels
from scanledger.registers.reshoots import read_uploads, extract_accession_numbers
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import write_work_table
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import SIGNED_AT, read_tables

# Unresolved outcomes that still need follow-up.
CURRENT_OUTCOMES = ("open", "unknown")


def resolve_defect_outcomes(
    labels: DataFrame,
    reshoots: DataFrame,
    conclusions: DataFrame,
    exams: DataFrame,
    study_tasks: DataFrame,
    run: Run,
) -> DataFrame:
    """Return one row per labelled study with its latest label, `outcome` and `stuck_hours`.

    Staff enter accession numbers in varying formats, so they are normalised where possible. A signed
    conclusion takes precedence, whether before or after the first label, followed by a re-shoot and
    then a withdrawal. Remaining studies are open, or unknown if there is no matching exam.
    """
    accession_number = coalesce(
        normalise_study_number("accession_number"), "accession_number"
    )
    latest_label = F.max(struct(*LABEL_ORDER, "group_no", "category_no"))
    studies = write_work_table(
        labels.groupBy(accession_number.alias("accession_number")).agg(
            count("*").alias("labels"),
            F.min("entered_at").alias("first_labelled_at"),
            latest_label.group_no.alias("group_no"),
            latest_label.category_no.alias("category_no"),
        )
    )
    conclusions, exams, queue = map(
        KeyFilter(studies, STUDY_KEY).sift,
        (conclusions, exams, feed(study_tasks, "queue")),
    )
    first_signatures = conclusions.groupBy(*STUDY_KEY).agg(
        F.min(SIGNED_AT).alias("signed_at")
    )
    enriched = studies.join(first_signatures, STUDY_KEY, "left").join(
        get_current_task_state(queue), STUDY_KEY, "left"
    )
    enriched = flag_matches(
        flag_matches(enriched, reshoots, STUDY_KEY, "reshot"),
        exams,
        STUDY_KEY,
        "examined",
    )

    outcome = (
        when(col("signed_at") <= col("first_labelled_at"), "already_signed")
        .when(isnotnull("signed_at"), "signed")
        .when(col("reshot"), "reshot")
        .when(col("queue_action") == WITHDRAWN, "withdrawn")
        .when(col("examined"), "open")
        .otherwise("unknown")
    )
    stuck_until = when(outcome == "signed", col("signed_at")).when(
        outcome == "open", greatest(run.now, "first_labelled_at")
    )
    return enriched.select(
        *studies.columns,
        "signed_at",
        outcome.alias("outcome"),
        hours_between("first_labelled_at", stuck_until).alias("stuck_hours"),
    )


def defect_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    menu: Menu = MENU,
) -> DataFrame:
    """Determine the outcome of every study labelled with a defect.

    Unresolved studies are written to `current_defects` and resolved studies to
    `completed_defects`.
    """
    landed_files, *tables = read_tables(
        spark, data_dir, "landed_files", "conclusions", "exams", "study_tasks"
    )
    labels = defect_labels(spark, data_dir, menu=menu)
    reshoots = extract_accession_numbers(read_uploads(landed_files))
    audit = write_work_table(resolve_defect_outcomes(labels, reshoots, *tables, run))
    warehouse = Warehouse(spark, target)
    is_current = col("outcome").isin(*CURRENT_OUTCOMES)
    replace_all(
        warehouse.whole("completed_defects"),
        with_load_metadata(audit.filter(~is_current), run),
    )
    replace_all(
        warehouse.whole("current_defects"),
        with_load_metadata(audit.filter(is_current), run),
    )
    return audit
