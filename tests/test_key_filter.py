"""Key filters keep all matching rows at any size and bound a job's shuffle by its date window."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, explode, lit, sequence

from scanledger.marts.backlog import take_snapshot
from scanledger.marts.turnaround import find_overdue
from scanledger.marts.work_lists import count_work_lists
from scanledger.monitoring.freshness import check_sources
from scanledger.operators.joins import (
    FILTER_SIZE_SETTING,
    KeyFilter,
    prefiltered_semi_join,
)
from scanledger.reports.reading_time import SERVICE_ACCOUNTS, sample_readings
from scanledger.run import DEFAULT_RUN
from scanledger.sources.tables import read_table, read_tables
from scanledger.specs import load_spec_sql
from tests.support.costs import measured
from tests.support.examples import make_reading
from tests.support.tables import at, to_multiset, make_df, run_sql

FILTER_STRATEGIES = {
    "broadcast": {"spark.sql.autoBroadcastJoinThreshold": "10m"},
    "Bloom filter": {},
    "shuffle": {FILTER_SIZE_SETTING: "8"},
}

# Key columns to change so that each copy of the history refers to different studies and patients.
TEXT_KEYS = {"accession_number", "study_uid", "event_id"}
NUMBER_KEYS = {"assignment_id", "patient_id"}


@pytest.fixture(params=FILTER_STRATEGIES)
def session(request, cluster):
    for name, value in FILTER_STRATEGIES[request.param].items():
        cluster.conf.set(name, value)
    return cluster


def test_every_strategy_keeps_all_matches_and_semi_join_is_exact(session):
    history = [(n % 500, name, n) for n in range(2000) for name in ("a", "", None)]
    history_df = make_df(session, "id long, name string, value int", history)
    keys = [(n, name) for n in range(0, 600, 7) for name in ("a", None)]
    keys_df = make_df(session, "id int, name string", [*keys, *keys, (None, "")])
    matching = [row for row in history if row[:2] in keys]
    assert to_multiset(
        prefiltered_semi_join(history_df, keys_df, keys_df.columns)
    ) == to_multiset(row for row in matching if row[1])
    filtered = to_multiset(
        KeyFilter(keys_df, keys_df.columns, nulls_match=True).sift(history_df)
    )
    assert to_multiset(matching) <= filtered and filtered.total() < 1.05 * len(matching)
    assert KeyFilter(keys_df.limit(0), keys_df.columns).sift(history_df).count() == 0


@pytest.mark.parametrize("size, strangers", [("32m", 0.01), ("64k", 0.15)])
def test_bloom_filter_avoids_shuffle_and_respects_size_limit(
    cluster, tmp_path, size, strangers
):
    cluster.conf.set(FILTER_SIZE_SETTING, size)
    key_filter = KeyFilter(cluster.range(100_000), ["id"])
    with measured(cluster, tmp_path) as metrics:
        filtered_df = key_filter.sift(cluster.range(1_100_000))
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(id < 100000)", "count_if(id >= 100000)"
        ).first()
    assert true_positives == 100_000
    assert strangers / 5 < false_positives / 1_000_000 < strangers
    assert metrics["shuffled"] < 100


def with_older_history(df, num_copies):
    """Union `df` with `num_copies` re-keyed copies, each five years older than the previous one."""
    copy_index, replacements = col("copy"), {}
    for name, dtype in df.dtypes:
        if dtype == "timestamp_ntz":
            replacements[name] = col(name) - lit(timedelta(days=1826)) * copy_index
        elif name in TEXT_KEYS:
            replacements[name] = concat(name, lit("/"), copy_index)
        elif name in NUMBER_KEYS:
            replacements[name] = col(name) + copy_index * 10**14
    copies_df = df.withColumn("copy", explode(sequence(lit(1), lit(num_copies))))
    return df.union(copies_df.withColumns(replacements).drop("copy"))


@pytest.mark.parametrize(
    "build, sources, days",
    [
        (
            take_snapshot,
            ("exams", "conclusions", "study_tasks", "staff", "benefits"),
            [181],
        ),
        (find_overdue, ("conclusions", "study_tasks", "status_changes"), [19]),
        (count_work_lists, ("study_tasks", "exams", "staff", "conclusions"), [5]),
        (check_sources, ("exams", "conclusions", "study_tasks"), []),
    ],
)
def test_older_history_does_not_increase_shuffle(
    cluster, datasets, tmp_path, build, sources, days
):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    tables = read_tables(cluster, datasets["sample"], *sources)
    # Don't extend study_tasks for the source check: an old hold that never ended is still active.
    unchanged_table = "study_tasks" if build is check_sources else "staff"
    extended_tables = [
        df if name == unchanged_table else with_older_history(df, 10)
        for name, df in zip(sources, tables)
    ]
    window_args = [DEFAULT_RUN, *map(DEFAULT_RUN.days_ago, days)]
    with measured(cluster, tmp_path) as baseline_metrics:
        expected = to_multiset(build(*tables, *window_args))
    with measured(cluster, tmp_path) as extended_metrics:
        assert to_multiset(build(*extended_tables, *window_args)) == expected
    assert extended_metrics["read"] > baseline_metrics["read"] + 10_000
    assert extended_metrics["shuffled"] < 1.05 * baseline_metrics["shuffled"]


@pytest.mark.parametrize("data, size", [("sample", 5), ("awkward", 20)])
def test_small_sample_matches_full_history_ranking(spark, datasets, data, size):
    columns, ranked = run_sql(datasets[data], load_spec_sql("reading_time_sample"))
    expected = [row for row in ranked if row[columns.index("recency_rank")] <= size]
    conclusions_df = read_table(spark, datasets[data], "conclusions")
    assert len(expected) < len(ranked)
    assert to_multiset(
        sample_readings(conclusions_df, DEFAULT_RUN, size, SERVICE_ACCOUNTS)
    ) == to_multiset(expected)


def hours_ago(hours):
    return str(at("2026-07-01 09:00") - timedelta(hours=hours))


def test_sample_looks_back_past_ineligible_readings(spark, deliver):
    left_open = [make_reading(f"open {n}", hours_ago(n), 7 * 3600) for n in range(12)]
    started_long_ago = [
        make_reading("again", hours_ago(hours), 60) for hours in (-5, 9000)
    ]
    typical = [
        make_reading(f"typical {n}", hours_ago(100 * n), 60) for n in range(1, 40)
    ]
    rare = [make_reading("rare", hours_ago(50_000), 60, code=None)]
    data = deliver(conclusions=left_open + started_long_ago + typical + rare)
    sample_df = sample_readings(
        read_table(spark, data, "conclusions"), DEFAULT_RUN, 2, ["Robot"]
    )
    assert to_multiset(
        sample_df.select("accession_number", "recency_rank")
    ) == to_multiset([("typical 1", 1), ("typical 2", 2), ("rare", 1)])


def test_older_history_does_not_increase_shuffle_for_full_sample(
    cluster, deliver, tmp_path
):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    data = deliver(
        conclusions=[make_reading(f"A{n}", hours_ago(n), 60) for n in range(2000)]
    )
    conclusions_df = read_table(cluster, data, "conclusions")
    samples, shuffle_counts = [], []
    for df in (conclusions_df, with_older_history(conclusions_df, 10)):
        with measured(cluster, tmp_path) as metrics:
            samples.append(
                to_multiset(sample_readings(df, DEFAULT_RUN, 100, SERVICE_ACCOUNTS))
            )
        shuffle_counts.append(metrics["shuffled"])
    assert samples[0] == samples[1] and samples[0].total() == 100
    assert shuffle_counts[1] - shuffle_counts[0] < 60
