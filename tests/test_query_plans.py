"""Tests for the physical plan properties that jobs rely on to scale."""

from datetime import date
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scanledger.marts.ai_reports import ai_report_fields, read_sources
from scanledger.marts.ai_usage import measure_usage
from scanledger.marts.backlog import take_snapshot
from scanledger.marts.benefits import select_cohort
from scanledger.marts.centre import count_touched_days
from scanledger.marts.turnaround import find_overdue
from scanledger.marts.workload import summarise_workload
from scanledger.monitoring.freshness import check_sources
from scanledger.operators.joins import lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.run import DEFAULT_RUN
from scanledger.sources.tables import read_table, read_tables

WORKLOAD_SOURCES = ("conclusions", "exams", "ai_reports", "study_tasks", "tariffs")
JUNE_START = date(2026, 6, 1)
JSON_PARSE_MARKER = "from_json(StructField(document"
VERDICT_AGG_MARKER = "partial_min(CASE WHEN NOT payload_missing"
BLOOM_FILTER_MARKER = "shiftleft(1, "


@pytest.fixture(scope="module")
def parsed(spark, datasets, tmp_path_factory):
    """Return a target directory containing the sample dataset's parsed AI reports."""
    target = str(tmp_path_factory.mktemp("parsed"))
    ai_report_fields(spark, datasets["sample"], target=target)
    return target


def plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "broadcast_limit, remedy", [(-1, "skew=true"), ("1m", "BroadcastHash")]
)
def test_join_skew_is_mitigated_between_aggregations_on_join_key(
    cluster, broadcast_limit, remedy
):
    cluster.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_limit)
    facts_df = cluster.range(60_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 5000), -1) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = facts_df.groupBy("key").count()
    result_df = (
        lookup_join(facts_df, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(result_df.collect()) == 5000
    assert remedy in plan(result_df)


def test_first_per_key_applies_group_limit_before_shuffle(cluster):
    df = cluster.range(100, numPartitions=4).withColumn("key", col("id") % 3)
    pre_shuffle_plan = plan(first_per_key(df, ["key"], ["id"])).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_raw_reports_are_parsed_once_and_only_within_date_window(cluster, datasets):
    tables = read_sources(cluster, datasets["sample"], WORKLOAD_SOURCES, target=None)
    subtrees = list(
        find_plan_subtrees(
            plan(summarise_workload(*tables, DEFAULT_RUN, JUNE_START)),
            JSON_PARSE_MARKER,
        )
    )
    assert len(subtrees) == 2 and all(
        BLOOM_FILTER_MARKER in subtree for subtree in subtrees
    )


def test_workload_prunes_scans_and_skips_json_parsing(cluster, datasets, parsed):
    tables = read_sources(cluster, datasets["sample"], WORKLOAD_SOURCES, parsed)
    plan_text = plan(summarise_workload(*tables, DEFAULT_RUN, DEFAULT_RUN.days_ago(30)))
    for bloom_filter in list(find_plan_subtrees(plan_text, "+- Subquery")):
        assert "Join" not in bloom_filter
        plan_text = plan_text.replace(bloom_filter, "")
    for name in WORKLOAD_SOURCES:
        assert plan_text.count(f"{name}.parquet") == (name != "ai_reports")
    assert "from_json" not in plan_text
    assert (
        "GreaterThanOrEqual(assignment_result_doc_created_date,2026-05-31T21:00)"
        in plan_text
    )
    assert "EqualTo(app_source,CDS)" in plan_text
    assert "ReadSchema: struct<accession_number:string,patient_age:bigint>" in plan_text
    for expensive_op in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert expensive_op not in plan_text


def find_plan_subtrees(plan_text, pattern):
    """Yield the subtree below each plan line that contains `pattern`."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line) for line in plan_text.splitlines()
    ]
    for index, (depth, line) in enumerate(nodes):
        if pattern in line:
            descendants = takewhile(lambda node: node[0] > depth, nodes[index + 1 :])
            yield "\n".join(line for _, line in descendants)


@pytest.mark.parametrize(
    "build, sources, window, costly",
    [
        (
            summarise_workload,
            WORKLOAD_SOURCES,
            JUNE_START,
            [VERDICT_AGG_MARKER, "partial_min(patient_age"],
        ),
        (
            count_touched_days,
            WORKLOAD_SOURCES[:3],
            JUNE_START,
            [VERDICT_AGG_MARKER, "partial_min(patient_age"],
        ),
        (
            select_cohort,
            (
                "conclusions",
                "exams",
                "benefits",
                "facilities",
                "ai_reports",
                "study_tasks",
            ),
            JUNE_START,
            [VERDICT_AGG_MARKER, "partial_min(patient_id", "partial_min_by"],
        ),
        (
            measure_usage,
            ("conclusions", "ai_reports", "viewer_log"),
            (JUNE_START, JUNE_START),
            ["min(norma"],
        ),
        (
            find_overdue,
            ("conclusions", "study_tasks", "status_changes"),
            JUNE_START,
            ["partial_collect_list(struct(change_time"],
        ),
        (
            take_snapshot,
            ("exams", "conclusions", "study_tasks", "staff", "benefits"),
            JUNE_START,
            [
                "], [assignment_result_doc_created_date#",
                "], [assigned_at#",
                "partial_min_by",
            ],
        ),
    ],
)
def test_history_is_filtered_to_date_window_before_expensive_operators(
    cluster, datasets, parsed, monkeypatch, build, sources, window, costly
):
    monkeypatch.setattr(type(cluster.range(0)), "checkpoint", lambda df: df)
    tables = read_sources(
        cluster, datasets["sample"], sources, parsed, stored_reports=True
    )
    plan_text = plan(build(*tables, DEFAULT_RUN, window))
    for marker in costly:
        subtrees = list(find_plan_subtrees(plan_text, marker))
        assert subtrees and all(
            BLOOM_FILTER_MARKER in subtree for subtree in subtrees
        ), marker


def test_source_check_counts_only_conclusions_of_recent_exams(
    cluster, datasets, monkeypatch
):
    monkeypatch.setattr(type(cluster.range(0)), "checkpoint", lambda df: df)
    tables = read_tables(
        cluster, datasets["sample"], "exams", "conclusions", "study_tasks"
    )
    subtrees = list(
        find_plan_subtrees(
            plan(check_sources(*tables, DEFAULT_RUN)), "partial_count(1)"
        )
    )
    assert subtrees and all(BLOOM_FILTER_MARKER in subtree for subtree in subtrees)


def test_non_contiguous_local_dates_are_pushed_down_as_range_filters(cluster, datasets):
    days = {date(2026, 6, 2), date(1970, 1, 1), date(2026, 6, 1)}
    exams_df = read_table(cluster, datasets["sample"], "exams")
    assert (
        "Or(And(GreaterThanOrEqual(conduct_date,1969-12-31T21:00),"
        "LessThan(conduct_date,1970-01-01T21:00)),"
        "And(GreaterThanOrEqual(conduct_date,2026-05-31T21:00),"
        "LessThan(conduct_date,2026-06-02T21:00)))"
    ) in plan(exams_df.filter(DEFAULT_RUN.on_any_day("conduct_date", days)))
