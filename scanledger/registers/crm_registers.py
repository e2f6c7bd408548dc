"""The two registers sourced from the CRM: patient appeals and staff departures."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.functions.formatting import format_day
from scanledger.functions.parsing import written_date
from scanledger.functions.text import null_to_empty, trim_space
from scanledger.functions.times import week_start
from scanledger.operators.profiling import profile_emptiness
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import with_load_metadata
from scanledger.registers.crm import (
    ITEM_KEYS,
    decode_columns,
    is_unreadable,
    read_item_pages,
    latest_first_order,
    explode_page_items,
)
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import log_rejects
from scanledger.sources.tables import read_table

log = logging.getLogger(__name__)

# Register column -> CRM field.
APPEAL_FIELDS = {
    "stage": "stageId",
    "direction": "ufDirection",
    "kind": "ufKind",
    "title": "title",
    "channel": "sourceId",
    "created_by": "createdBy",
    "assigned_to": "assignedById",
    "reasons": "ufReason",
    "doctors": "ufDoctors",
    "appeal_text": "ufText",
    "urgent": "ufUrgent",
    "note": "ufNote",
    "received_on": "ufReceived",
    "created_on": "createdTime",
}
DISMISSAL_FIELDS = {
    "employee_name": "ufEmployee",
    "created_by": "createdBy",
    "assigned_to": "assignedById",
    "stage": "stageId",
    "department": "ufDepartment",
    "grounds": "ufGrounds",
    "rehired": "ufRehired",
}

# Filters for appeals relevant to the centre. Repeat appeals are excluded to avoid double counting.
APPEALS_SINCE = date(2026, 1, 1)
APPEAL_STAGES = ("Methods", "Reference", "Answered")
APPEAL_DIRECTIONS = ("Methods", "Reading", "Reference")
REPEAT_MARKER = "Repeat"

NOT_FILLED = "Not filled"
MISSING_DATE_SENTINEL = date(1900, 1, 1)


def select_appeals(
    landed_files: DataFrame,
    start: date = APPEALS_SINCE,
    stages: Sequence[str] = APPEAL_STAGES,
    directions: Sequence[str] = APPEAL_DIRECTIONS,
) -> DataFrame:
    """Decode the latest version of each appeal relevant to the centre. Missing fields are null."""
    items = explode_page_items(read_item_pages(landed_files, "appeals")).filter(
        isnotnull("item_id")
    )
    latest_items = checkpoint(
        first_per_key(items, ["item_id"], latest_first_order("item_index"))
    )
    received_date = written_date("received_on")
    created_date = written_date("created_on")
    return (
        decode_columns(latest_items, landed_files, APPEAL_FIELDS)
        .filter(
            (received_date >= start)
            & col("stage").isin(list(stages))
            & col("direction").isin(list(directions))
            & ~is_true(col("kind").contains(REPEAT_MARKER))
        )
        .withColumns(
            {
                "received_on": format_day(received_date),
                "created_on": coalesce(format_day(created_date), "created_on"),
                "first_day_of_week": week_start(created_date),
            }
        )
        .withColumnRenamed("item_id", "appeal_id")
    )


def count_feedback(appeals: DataFrame) -> DataFrame:
    """Count appeals by week, direction and reason.

    An appeal with several reasons is counted under each. `week_share` is the group's share of all
    appeals that week, so a week's shares may sum to more than 1.
    """
    distinct_reasons = array_remove(array_distinct(split("reasons", "; ")), "")
    reasons = when(size(distinct_reasons) > 0, distinct_reasons).otherwise(
        lit([NOT_FILLED])
    )
    weekly_total = F.sum("firsts").over(Window.partitionBy("week_start"))
    return (
        appeals.select("*", posexplode(reasons).alias("place", "reason"))
        .groupBy(col("first_day_of_week").alias("week_start"), "direction", "reason")
        .agg(
            count("*").alias("appeals"),
            count_if(col("stage") == "Answered").alias("answered"),
            count_if(col("urgent") == "yes").alias("urgent"),
            count_if(col("place") == 0).alias("firsts"),
        )
        .withColumn("week_share", col("appeals") / weekly_total)
        .drop("firsts")
    )


def select_dismissals(landed_files: DataFrame) -> DataFrame:
    """Decode the latest version of each staff departure and fill nulls with defaults.

    Items without a valid id get id 0. They cannot be deduplicated, so all of them are kept.
    """
    items = explode_page_items(read_item_pages(landed_files, "dismissals")).fillna(
        {"item_id": 0}
    )
    fallback_key = when(col("item_id") == 0, struct(*ITEM_KEYS))
    latest_items = checkpoint(
        first_per_key(
            items, ["item_id", fallback_key], latest_first_order("item_index")
        )
    )
    fields = {**DISMISSAL_FIELDS, "left_on": "ufLeaveDate"}
    return decode_columns(latest_items, landed_files, fields).select(
        "item_id",
        *(null_to_empty(trim_space(name)).alias(name) for name in DISMISSAL_FIELDS),
        coalesce(written_date("left_on"), lit(MISSING_DATE_SENTINEL)).alias(
            "dismissal_date"
        ),
    )


def _report_unreadable(landed_files: DataFrame, feed_name: str) -> None:
    log_rejects(
        read_item_pages(landed_files, feed_name).filter(is_unreadable()),
        "unreadable pages",
    )


def appeals_register(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    start: date = APPEALS_SINCE,
    stages: Sequence[str] = APPEAL_STAGES,
    directions: Sequence[str] = APPEAL_DIRECTIONS,
) -> DataFrame:
    """Rebuild and export the register of patient appeals received on or after `start`.

    Mostly empty columns are logged because they usually indicate a renamed CRM field.
    An empty result is treated as a CRM outage and leaves the stored register unchanged.
    """
    landed_files = read_table(spark, data_dir, "landed_files")
    _report_unreadable(landed_files, "appeals")
    appeals = checkpoint(select_appeals(landed_files, start, stages, directions))
    for column_stats in profile_emptiness(appeals).filter("mostly_empty").collect():
        log.warning(
            "appeals column %s is %.0f%% empty",
            column_stats.column_name,
            column_stats.empty_pct,
        )

    filled_appeals = appeals.fillna(NOT_FILLED)
    warehouse = Warehouse(spark, target)
    warehouse.export("appeals_register", filled_appeals, run)
    register = warehouse.whole("appeals_register")
    replace_all(register, with_load_metadata(filled_appeals, run), keep_if_empty=True)
    return register.read(filled_appeals.schema)


def appeal_feedback(
    spark: SparkSession, data_dir: str, *, start: date = APPEALS_SINCE
) -> DataFrame:
    """Count total, urgent and answered patient appeals by week, direction and reason."""
    appeals = select_appeals(read_table(spark, data_dir, "landed_files"), start)
    return count_feedback(appeals.fillna(NOT_FILLED))


def dismissals_register(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Rebuild the register of staff departures."""
    landed_files = read_table(spark, data_dir, "landed_files")
    _report_unreadable(landed_files, "dismissals")
    dismissals = select_dismissals(landed_files)
    register = Warehouse(spark, target).whole("dismissals_register")
    replace_all(register, with_load_metadata(dismissals, run))
    return register.read(dismissals.schema)
