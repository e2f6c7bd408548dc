"""Backlog of studies that have been conducted but not yet read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    greatest,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from scanledger.functions.columns import is_true
from scanledger.functions.numbers import hash_bucket, rounded_ratio
from scanledger.functions.times import hours_between
from scanledger.marts.benefits import with_benefit
from scanledger.marts.personnel import get_latest_assignees
from scanledger.marts.studies import (
    DONE,
    STUDY_KEY,
    WITHDRAWN,
    aggregate_exam_attributes,
    filter_study_rows,
    get_current_task_state,
)
from scanledger.operators.aggregates import duration_stats, count_open_per_day
from scanledger.operators.joins import (
    KeyFilter,
    with_global_aggregate,
    flag_matches,
    lookup_join,
)
from scanledger.operators.ranking import first_per_key, rank_snapshots
from scanledger.operators.shaping import LOAD_TIME, with_load_metadata
from scanledger.registers.defects import (
    MENU,
    TRAUMA,
    Menu,
    defect_labels,
    get_latest_labels,
    with_menu_names,
)
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import checkpoint
from scanledger.sinks.loads import add_missing_columns, append_snapshot, replace_all
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed
from scanledger.sources.tables import AUTHOR_NAME, SIGNED_AT, read_tables

TRACKED_SINCE = date(2026, 1, 1)
SNAPSHOT_RETENTION = timedelta(days=3)

# A device and procedure pair counts as a trauma workflow if it was routed to trauma care within
# the lookback window. Screening procedures are exempt and stay with the centre.
TRAUMA_LOOKBACK_DAYS = 14
SCREENING_PROCEDURES = (33, 34, 427)

TRAUMA_FEATURES = ["conduct_mu_name", "device_type", "research_name"]

_EXAM_COLUMNS = (
    "conduct_date",
    "assignment_conduct_id",
    "assignment_status",
    "conduct_mo_name",
    "conduct_mu_name",
    "research_id",
    "research_name",
    "device_type",
    "ae_title",
    "patient_id",
)

# Stored for the dashboard's filters, but excluded from the job's result.
_EXAM_DETAIL_COLUMNS = (
    "study_uid",
    "assignment_id",
    "assignment_mu_id",
    "assignment_mu_name",
    "research_subtype_name",
    "patient_age",
    "patient_birth_date",
    "payment_source",
    "is_contrast",
    "dose_msv",
)


def find_trauma_workflows(
    exams: DataFrame, study_tasks: DataFrame, run: Run, exempt: Sequence[int]
) -> DataFrame:
    """Return the (`ae_title`, `research_id`) pairs recently routed to trauma care.

    Both sides are deduplicated before the join, limiting each study to devices x procedures rows.
    """
    devices = checkpoint(
        filter_study_rows(feed(study_tasks, "trauma"))
        .filter(run.since("created_at", run.days_ago(TRAUMA_LOOKBACK_DAYS)))
        .select(*STUDY_KEY, "ae_title")
        .distinct()
    )
    procedures = (
        KeyFilter(devices, STUDY_KEY)
        .sift(exams.filter(~col("research_id").isin(list(exempt))))
        .select(*STUDY_KEY, "research_id")
        .distinct()
    )
    return (
        devices.join(procedures, STUDY_KEY).select("ae_title", "research_id").distinct()
    )


def filter_unfinished_exams(exams: DataFrame, run: Run, start: date) -> DataFrame:
    return filter_study_rows(exams).filter(
        isnotnull("ae_title")
        & (col("assignment_status") != DONE)
        & run.since("conduct_date", start)
    )


def get_pending_studies(
    exams: DataFrame,
    study_tasks: DataFrame,
    run: Run,
    start: date = TRACKED_SINCE,
    exempt: Sequence[int] = SCREENING_PROCEDURES,
    study_filter: KeyFilter | None = None,
    unfinished_exams: DataFrame | None = None,
) -> DataFrame:
    """Return one row per unfinished study with its task state.

    Trauma cases and withdrawn studies are excluded. Pass `unfinished_exams` or their key filter,
    `study_filter`, to avoid recomputing them.
    """
    if unfinished_exams is None:
        unfinished_exams = filter_unfinished_exams(exams, run, start)
    study_filter = study_filter or KeyFilter(unfinished_exams, STUDY_KEY)
    trauma_workflows = find_trauma_workflows(exams, study_tasks, run, exempt)
    centre_exams = lookup_join(
        unfinished_exams, trauma_workflows, trauma_workflows.columns, "left_anti"
    )
    return (
        first_per_key(centre_exams, STUDY_KEY, [*_EXAM_COLUMNS, *_EXAM_DETAIL_COLUMNS])
        .join(get_current_task_state(study_filter.sift(study_tasks)), STUDY_KEY, "left")
        .filter(~is_true("is_trauma") & ~col("queue_action").eqNullSafe(WITHDRAWN))
    )


def take_snapshot(
    exams: DataFrame,
    conclusions: DataFrame,
    study_tasks: DataFrame,
    staff: DataFrame,
    benefits: DataFrame,
    run: Run,
    start: date = TRACKED_SINCE,
    exempt: Sequence[int] = SCREENING_PROCEDURES,
) -> DataFrame:
    """Build a snapshot of pending studies with the details dispatchers need to follow up.

    Most studies are finished, so each history table is filtered to unfinished ones before ranking.
    `meta_load_date` is the latest exam time in the snapshot and indicates source freshness.
    """
    unfinished_exams = checkpoint(filter_unfinished_exams(exams, run, start))
    study_filter = KeyFilter(unfinished_exams, STUDY_KEY)
    last_authors = first_per_key(
        study_filter.sift(conclusions),
        STUDY_KEY,
        [desc_nulls_last(SIGNED_AT), AUTHOR_NAME],
    ).select(*STUDY_KEY, col(AUTHOR_NAME).alias("last_author"))
    orders = checkpoint(study_filter.sift(exams).select(*STUDY_KEY, "assignment_id"))
    assignees = get_latest_assignees(
        KeyFilter(orders, ["assignment_id"]).sift(study_tasks), orders, staff
    )
    studies = (
        get_pending_studies(
            exams, study_tasks, run, start, exempt, study_filter, unfinished_exams
        )
        .join(last_authors, STUDY_KEY, "left")
        .join(assignees.select(*STUDY_KEY, "task_list_fio"), STUDY_KEY, "left")
        .withColumn("conduct_day", run.local_day("conduct_date"))
    )
    benefits = checkpoint(KeyFilter(unfinished_exams, ["patient_id"]).sift(benefits))
    snapshot = with_benefit(studies, benefits, run).select(
        *STUDY_KEY,
        *_EXAM_COLUMNS,
        "last_author",
        is_true("on_hold").alias("on_hold"),
        "hold_end",
        "hold_status",
        "queue_status",
        "queue_reading_type",
        "queue_action",
        "queue_cito",
        "task_list_fio",
        "benefit",
        *_EXAM_DETAIL_COLUMNS,
    )
    return with_load_metadata(
        with_global_aggregate(
            checkpoint(snapshot), "meta_load_date", F.max("conduct_date")
        ),
        run,
    )


def compute_trauma_rates(exams: DataFrame, study_tasks: DataFrame) -> DataFrame:
    """Compute the percentage of studies routed to trauma care per unit, modality and procedure."""
    studies = (
        filter_study_rows(exams)
        .select(*STUDY_KEY, *TRAUMA_FEATURES)
        .dropna()
        .distinct()
    )
    percentage = rounded_ratio(count_if("is_trauma") * 100, count("*"), 1)
    return (
        flag_matches(studies, feed(study_tasks, "trauma"), STUDY_KEY, "is_trauma")
        .groupBy(*TRAUMA_FEATURES)
        .agg(percentage.alias("trauma_pct"))
    )


def with_backlog_reasons(
    studies: DataFrame,
    defects: DataFrame,
    menu: Menu = MENU,
    drop_all_defects: bool = False,
) -> DataFrame:
    """Add each study's `defect_group` and the `reason` and `category` names from its defect label.

    Studies labelled as trauma are dropped. With `drop_all_defects`, every labelled study is dropped.
    """
    is_excluded = lit(True) if drop_all_defects else col("category") == TRAUMA
    reasons = with_menu_names(defects, menu).select(
        *STUDY_KEY,
        col("group_no").alias("defect_group"),
        "reason",
        "category",
        is_excluded.alias("out"),
    )
    return lookup_join(studies, reasons, STUDY_KEY).filter(~is_true("out")).drop("out")


def with_trauma_probability(studies: DataFrame, trauma_rates: DataFrame) -> DataFrame:
    return (
        lookup_join(studies, trauma_rates, TRAUMA_FEATURES)
        .withColumn("trauma_probability_pct", zeroifnull(bround("trauma_pct", 1)))
        .drop("trauma_pct")
    )


def build_backlog_view(
    snapshots: DataFrame,
    trauma_rates: DataFrame | None,
    defects: DataFrame,
    drop_all_defects: bool = False,
    menu: Menu = MENU,
) -> DataFrame:
    """Build the dashboard view of the stored snapshots.

    Extends the output of `with_backlog_reasons` with the snapshot's `version_rank` (1 is the latest),
    a sampling `bucket` and, if `trauma_rates` is provided, `trauma_probability_pct`.
    """
    view = rank_snapshots(
        with_backlog_reasons(snapshots, defects, menu, drop_all_defects), LOAD_TIME
    )
    if trauma_rates is not None:
        view = with_trauma_probability(view, trauma_rates)
    return view.withColumn("bucket", hash_bucket("accession_number"))


def count_by_reason(studies: DataFrame) -> DataFrame:
    """Aggregate study counts and `wait_hours` by organisation, modality, reason and category."""
    keys = ["conduct_mo_name", "device_type", "reason", "category"]
    studies = studies.withColumn("held_studies", col("on_hold").cast("long"))
    return duration_stats(
        studies, keys, "wait_hours", rollups={"held_studies": F.sum}
    ).select(
        *keys,
        col("n").alias("studies"),
        "held_studies",
        col("median").alias("median_wait_hours"),
        col("max").alias("max_wait_hours"),
    )


def reconstruct_history(
    exams: DataFrame, conclusions: DataFrame, run: Run, start: date
) -> DataFrame:
    """Count studies awaiting a conclusion per modality and day, from `start` through yesterday."""
    first_signatures = (
        filter_study_rows(conclusions)
        .groupBy(*STUDY_KEY)
        .agg(F.min(SIGNED_AT).alias(SIGNED_AT))
    )
    intervals = (
        aggregate_exam_attributes(exams, "conduct_date", "device_type")
        .filter(run.since("conduct_date", start))
        .join(first_signatures, STUDY_KEY, "left")
        .select(
            "device_type",
            run.local_day("conduct_date").alias("opened"),
            least(run.local_day(SIGNED_AT), lit(run.today)).alias("closed"),
        )
    )
    return count_open_per_day(intervals, ["device_type"], "opened", "closed").select(
        col("day").alias("report_day"),
        "device_type",
        col("open").alias("open_studies"),
        col("new").alias("new_open"),
        datediff("day", "oldest").alias("oldest_days"),
    )


def backlog_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    start: date = TRACKED_SINCE,
    exempt: Sequence[int] = SCREENING_PROCEDURES,
) -> DataFrame:
    """Append a backlog snapshot, retaining the last three days of snapshots.

    Covers exams since `start`. The `exempt` procedures never count as trauma workflows.
    """
    table_names = ("exams", "conclusions", "study_tasks", "staff", "benefits")
    snapshot = take_snapshot(
        *read_tables(spark, data_dir, *table_names), run, start, exempt
    )
    mart = Warehouse(spark, target).by_run("backlog_snapshot")
    if mart.exists():
        add_missing_columns(mart, snapshot.schema)
    append_snapshot(mart, snapshot, run, keep=SNAPSHOT_RETENTION)
    return mart.read(snapshot.drop(*_EXAM_DETAIL_COLUMNS).schema)


def backlog_by_reason(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    menu: Menu = MENU,
    start: date = TRACKED_SINCE,
    exempt: Sequence[int] = SCREENING_PROCEDURES,
    trauma_probability: bool = False,
) -> DataFrame:
    """Summarise backlog counts and wait hours by staff-reported reason.

    The study-level rows are written to `backlog_reasons`, including `trauma_probability_pct` if
    `trauma_probability` is set.
    """
    exams, study_tasks = read_tables(spark, data_dir, "exams", "study_tasks")
    pending_studies = get_pending_studies(
        exams, study_tasks, run, start, exempt
    ).select(
        *STUDY_KEY,
        *_EXAM_COLUMNS,
        is_true("on_hold").alias("on_hold"),
        greatest(hours_between("conduct_date", run.now), lit(0)).alias("wait_hours"),
    )
    defects = get_latest_labels(defect_labels(spark, data_dir, menu=menu))
    studies = with_backlog_reasons(pending_studies, defects, menu)
    if trauma_probability:
        studies = with_trauma_probability(
            studies, compute_trauma_rates(exams, study_tasks)
        )
    mart = Warehouse(spark, target).whole("backlog_reasons")
    replace_all(mart, with_load_metadata(studies, run))
    return count_by_reason(mart.read(studies.schema))


def backlog_daily_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    start: date = TRACKED_SINCE,
) -> DataFrame:
    """Compute the size and age of the backlog for each past day."""
    return reconstruct_history(
        *read_tables(spark, data_dir, "exams", "conclusions"), run, start
    )
