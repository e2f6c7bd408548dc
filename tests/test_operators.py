"""Compare operators with naive Python references on random data with ties, nulls and a hot key."""

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc

from scanledger.operators.aggregates import (
    active_hours,
    concat_in_time_order,
    duration_stats,
)
from scanledger.operators.dialogs import replay_dialogs
from scanledger.operators.graphs import connected_components, roll_up_hierarchy
from scanledger.operators.joins import flag_matches, lookup_join
from scanledger.operators.profiling import find_frequent_values, profile_emptiness
from scanledger.operators.ranking import (
    latest_per_key,
    number_rows,
    rank_snapshots,
    top_per_key,
)
from scanledger.operators.shaping import (
    TargetColumn,
    clean_column_names,
    conform_to_schema,
)
from scanledger.operators.temporal import nearest_join, period_lookup
from tests.support.awkward import RandomDataGenerator
from tests.support.tables import at, to_multiset, make_df

START = at("2026-06-01")

# Thresholds at which no key, only the hot key, or every key is treated as skewed.
LIST_LIMITS = [10_000, 40, 0]


def nulls_last_key(value):
    return (value is None, value or type(value)())


@pytest.mark.parametrize("longest_list", LIST_LIMITS)
def test_period_lookup_selects_matching_period_with_latest_start(spark, longest_list):
    rng = RandomDataGenerator(2)

    def random_date():
        return rng.pick([date(1969, 10, 1) + timedelta(days=rng.randrange(200))])

    periods = [
        (rng.number(9), rng.pick("abc"), random_date(), random_date())
        for _ in range(300)
    ]
    periods.append((1, "always", date.min, date.max))
    rows = [(rng.number(10), random_date()) for _ in range(400)] + [
        (1, date.min),
        (1, date.max),
    ]

    def find_period(key, lookup_date):
        matches = [
            period[1:]
            for period in periods
            if None not in (key, lookup_date, *period[2:])
            and period[0] == key
            and period[2] <= lookup_date <= period[3]
        ]
        matches.sort(
            key=lambda period: (
                -period[1].toordinal(),
                nulls_last_key(period[0]),
                period[2],
            )
        )
        return matches[0] if matches else (None, None, None)

    result_df = period_lookup(
        make_df(spark, "key long, day date", rows),
        make_df(spark, "key long, name string, first date, last date", periods),
        ["key"],
        "day",
        "first",
        "last",
        longest_list,
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *find_period(*row)) for row in rows
    )


@pytest.mark.parametrize("longest_list", LIST_LIMITS)
def test_nearest_join_matches_earlier_and_later_events(spark, longest_list):
    rng = RandomDataGenerator(3)

    def random_timestamp():
        return rng.pick([START + timedelta(minutes=10 * rng.randrange(300))])

    events = [
        (rng.number(9), f"e{rng.randrange(10**6)}", random_timestamp())
        for _ in range(200)
    ]
    events += [(9, "never ran 2", None), (9, "never ran 1", None)]
    rows = [(rng.number(11), random_timestamp()) for _ in range(500)]

    def find_nearest(key, timestamp):
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and None not in (key, timestamp)
        ]
        candidates.sort(
            key=lambda event: (
                abs(event[1] - timestamp) if event[1] else timedelta.max,
                event[0],
            )
        )
        return candidates[0] if candidates else (None, None)

    result_df = nearest_join(
        make_df(spark, "key long, signed timestamp_ntz", rows),
        make_df(spark, "key long, event string, ran timestamp_ntz", events),
        ["key"],
        "signed",
        "ran",
        "event",
        longest_list,
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *find_nearest(*row)) for row in rows
    )


def test_null_join_keys_are_kept_as_unmatched(spark):
    df = make_df(spark, "key long", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "key long", [(1,), (1,), (None,)])
    assert to_multiset(lookup_join(df, lookup_df, ["key"], "left_anti")) == to_multiset(
        [(2,), (None,)]
    )
    assert to_multiset(flag_matches(df, lookup_df, ["key"], "hit")) == to_multiset(
        [(1, True), (2, False), (None, False)]
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_key_is_exact_with_and_without_salting(spark, limit):
    rng = RandomDataGenerator(4)
    rows = [(rng.number(4), rng.randrange(50), row_id) for row_id in range(12_000)]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups[row[0]].append((*row, len(groups[row[0]]) + 1))
    scores_df = make_df(spark, "key long, score long, id long", rows)
    top_df = top_per_key(
        scores_df, ["key"], [desc("score"), "id"], limit, "rank", salts=2
    )
    assert to_multiset(top_df) == to_multiset(
        row for group in groups.values() for row in group[:limit]
    )


def test_latest_per_key_handles_cutoff_within_an_hour(spark):
    rng = RandomDataGenerator(10)
    rows = [
        (rng.number(9), START + timedelta(minutes=rng.key(900)), n) for n in range(900)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (START - row[1], row[2])):
        groups[row[0]].append((*row, len(groups[row[0]]) + 1))
    readings_df = make_df(spark, "key long, time timestamp_ntz, id long", rows)
    latest_df = latest_per_key(readings_df, ["key"], "time", "id", 55, "rank")
    assert to_multiset(latest_df) == to_multiset(
        row for group in groups.values() for row in group[:55]
    )


def test_number_rows_is_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [*RandomDataGenerator(5).sample(range(1000), 1000), None]
    numbered_df = number_rows(
        make_df(session, "value long", zip(values)), ["value"], "place"
    )
    assert to_multiset(numbered_df) == to_multiset(
        zip([*range(1000), None], range(1, 1002))
    )


def test_snapshots_in_same_minute_share_rank(spark):
    ranks = {
        at("2026-06-01 09:00:01"): 2,
        at("2026-06-01 09:00:59"): 2,
        at("2026-06-03"): 1,
    }
    snapshots_df = make_df(spark, "loaded timestamp_ntz", zip(ranks))
    assert to_multiset(rank_snapshots(snapshots_df, "loaded")) == to_multiset(
        ranks.items()
    )


@pytest.mark.parametrize("unit", [1, 60])
def test_duration_stats_are_exact(spark, unit):
    rng = RandomDataGenerator(6)
    rows = [(rng.number(60), rng.pick(range(400))) for _ in range(300)]
    expected = []
    for key in {key for key, seconds in rows if seconds is not None}:
        durations = [
            seconds
            for row_key, seconds in rows
            if row_key == key and seconds is not None
        ]
        truncated = [seconds // unit for seconds in durations]
        stats = (
            statistics.fmean(durations),
            statistics.median(truncated),
            min(truncated),
            max(truncated),
        )
        expected.append((key, len(durations), *stats))
    stats_df = duration_stats(
        make_df(spark, "key long, seconds long", rows), ["key"], "seconds", unit
    )
    assert to_multiset(stats_df) == to_multiset(expected)


@pytest.mark.parametrize("longest_list", [100, 2])
def test_concat_in_time_order_keeps_duplicates_and_sorts_across_hours(
    spark, longest_list
):
    events = [
        (600, "D"),
        (61, "C"),
        (0, "B"),
        (0, "A"),
        (61, "C 2"),
        (61, "C"),
        (59, "Z"),
    ]
    rows = [
        (None, START + timedelta(minutes=minute), label) for minute, label in events
    ]
    changes_df = make_df(
        spark, "key long, time timestamp_ntz, label string", [*rows, (2, START, "A")]
    )
    result_df = concat_in_time_order(
        changes_df, ["key"], "time", "label", ">", longest_list=longest_list
    )
    assert to_multiset(result_df) == to_multiset([(None, "A>B>Z>C>C>C 2>D"), (2, "A")])


def test_active_hours(spark):
    rows = [
        ("CT", at(f"2026-06-01 {time_of_day}"))
        for time_of_day in ("08:05", "08:55", "11:01")
    ]
    rows += [("CT", at("2026-06-02 00:00")), ("CT", at("2026-06-02 23:59"))]
    exams_df = make_df(spark, "device string, time timestamp_ntz", rows)
    hours_df = active_hours(exams_df, ["device"], "time")
    assert to_multiset(hours_df) == to_multiset(
        [("CT", date(2026, 6, 1), 2, 4), ("CT", date(2026, 6, 2), 2, 24)]
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = RandomDataGenerator(7)
    chain = rng.sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1300, leaf) for leaf in range(1000, 1300))]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a long, b long", edges * 2))
    ) == to_multiset(expected)


@pytest.mark.parametrize("depth", [1, 4, 130])
def test_roll_up_hierarchy_handles_any_depth_and_cycles(spark, depth):
    chain = [(node, node - 1, 2) for node in range(depth + 1)]
    cycle = [(900, 901, 1), (901, 900, 1), (902, 901, 1)]
    nodes_df = make_df(
        spark, "id long, parent long, weight long", [*chain, *cycle, (950, 950, 5)]
    )
    expected = [(node, 0, node, 2, 2 * (depth + 1 - node)) for node in range(depth + 1)]
    expected += [(node, None, None, 1, None) for node, _, _ in cycle] + [
        (950, 950, 0, 5, 5)
    ]
    assert to_multiset(
        roll_up_hierarchy(nodes_df, "id", "parent", "weight")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "mention_share", [0.1, 0.6], ids=["queue drains", "queue grows"]
)
def test_chunked_and_resumed_replays_match_full_replay(spark, mention_share):
    rng = RandomDataGenerator(8)

    def make_turn(index):
        if rng.random() < mention_share:
            return rng.key(3), 3 * index, START, rng.sample("abcdefghijklmnop", 2), None
        return rng.key(3), 3 * index, START, [], rng.randint(1, 5)

    schema = "chat_id long, message_id long, sent_at timestamp_ntz, items array<string>, answer int"
    turns_df = make_df(spark, schema, [make_turn(index) for index in range(400)] * 2)
    full = replay_dialogs(turns_df, [3, 3, 4, 2])
    chunked = replay_dialogs(turns_df, [3, 3, 4, 2], piece_size=30)
    assert full.labels.count() > 20
    assert to_multiset(chunked.labels) == to_multiset(full.labels)
    assert to_multiset(chunked.states) == to_multiset(full.states)

    initial = replay_dialogs(turns_df.filter("message_id < 500"), [3, 3, 4, 2])
    resumed = replay_dialogs(
        turns_df, [3, 3, 4, 2], initial.states, initial.queued, piece_size=30
    )
    assert to_multiset(initial.labels) + to_multiset(resumed.labels) == to_multiset(
        full.labels
    )


def test_unanswered_item_does_not_trigger_spark_job_per_chunk(spark):
    """The queue never drains, so each chunk's initial state depends on the previous chunk."""
    steps = [(["abandoned"], None)]
    for index in range(500):
        steps += [([str(index)], None), ([], 1), ([], 2)]
    schema = "chat_id long, message_id long, sent_at timestamp_ntz, items array<string>, answer int"
    turns_df = make_df(
        spark, schema, [(1, index, START, *step) for index, step in enumerate(steps)]
    )
    sc, job_counts = spark.sparkContext, {}
    for chunk_size in (300, 30):
        sc.setJobGroup(f"pieces of {chunk_size}", "")
        labels_df = replay_dialogs(turns_df, [3], piece_size=chunk_size).labels.orderBy(
            "message_id"
        )
        assert [label.item for label in labels_df.collect()] == [
            "abandoned",
            *map(str, range(499)),
        ]
        job_counts[chunk_size] = len(
            sc.statusTracker().getJobIdsForGroup(f"pieces of {chunk_size}")
        )
    assert job_counts[30] <= job_counts[300] + 3


def test_find_frequent_values_handles_sketch_overflow(spark):
    """Of 600,000 rows, a third are 0, 0.2% are 1, just under 0.1% are 2 and the rest are unique."""
    value_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 1800 THEN 1 WHEN id > 599102 THEN 2 ELSE id END"
    df = spark.range(600_000, numPartitions=5).selectExpr(
        f"string({value_expr}) AS value"
    )
    frequencies = {
        row[0]: row[1:] for row in find_frequent_values(df, "value", 0.002).collect()
    }
    assert frequencies == {
        "0": (pytest.approx(200_000, abs=150), 600_000),
        "1": (pytest.approx(1200, abs=150), 600_000),
    }


def test_exactly_eighty_percent_empty_is_not_flagged(spark):
    rows = [("", None, 0.0)] * 4 + [(" ", None, float("nan"))]
    profile_df = profile_emptiness(make_df(spark, "a string, b long, c double", rows))
    assert to_multiset(profile_df) == to_multiset(
        [("a", 5, 4, 80.0, False), ("b", 5, 5, 100.0, True), ("c", 5, 0, 0.0, False)]
    )


def test_conform_to_schema_casts_types_and_handles_invalid_values(spark):
    rows = [
        (1.0, "7", True),
        (1.5, "x", None),
        (float("nan"), "900", False),
        (1e300, None, None),
    ]
    target_columns = [
        TargetColumn("flag", "string"),
        TargetColumn("size", "int", source="text", default=0, bounds=(0, 100)),
        TargetColumn("code", "string"),
    ]
    conformed_df = conform_to_schema(
        make_df(spark, "code double, text string, flag boolean", rows), target_columns
    )
    assert conformed_df.columns == ["flag", "size", "code"]
    assert to_multiset(conformed_df) == Counter(
        [("1", 7, "1"), (None, 0, "1.5"), ("0", 100, None), (None, 0, "1.0E300")]
    )


def test_conform_to_schema_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="absent: dose, age"):
        conform_to_schema(
            spark.range(1), [TargetColumn("dose", "double"), TargetColumn("age", "int")]
        )


def test_column_names_are_cleaned(spark):
    names = ['\N{ZERO WIDTH NO-BREAK SPACE}"id"', "status.display"]
    df = make_df(spark, "a long, b long", []).toDF(*names)
    assert clean_column_names(df).columns == ["id", "status_display"]
