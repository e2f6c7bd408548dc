"""Tests for load strategies: retention, overwrites, idempotency and failure handling."""

import itertools
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, dayofmonth, raise_error, when

from scanledger.run import Run
from scanledger.session import scratch_tables, get_shared_folder, write_work_table
from scanledger.sinks import loads
from scanledger.sinks.changes import ChangeLog
from scanledger.storage import list_names
from tests.support.costs import files
from tests.support.tables import at, to_multiset, make_df


def make_june_rows(*days, load=1):
    return [(date(2026, 6, day), load) for day in days]


@pytest.fixture
def days(spark):
    return lambda rows: make_df(spark, "day date, load int", rows)


def with_task_failure(df):
    """Return `df` with an error injected into the task that computes the June 12 row."""
    failure = when(dayofmonth("day") == 12, raise_error("the source went away"))
    return df.repartition(3).withColumn("load", coalesce(failure, "load"))


@pytest.mark.parametrize("period", ["day", "month"])
def test_replace_window_overwrites_window_and_deletes_missing_days(
    spark, warehouse, days, period
):
    table = warehouse.dated("mart", "day", period)
    outside_window = [(date(2026, 5, 31), 1), (None, 1), *make_june_rows(10)]
    table.append(
        days([*outside_window, *make_june_rows(11, 12, 14), (date(2026, 7, 2), 1)])
    )
    for _ in range(2):
        loads.replace_window(
            table, days(make_june_rows(12, 12, 13, load=2)), date(2026, 6, 11)
        )
        assert to_multiset(table.read()) == to_multiset(
            outside_window + make_june_rows(12, 12, 13, load=2)
        )
    assert spark.read.parquet(table.path).count() == 6


def test_replace_window_does_not_rewrite_earlier_partitions(warehouse, days):
    table = warehouse.dated("mart", "day")
    table.append(days(make_june_rows(10)))
    files_before = files(table)
    loads.replace_window(table, days(make_june_rows(11)), date(2026, 6, 11))
    assert files_before.items() < files(table).items()


@pytest.mark.parametrize("period", ["day", "month"])
def test_empty_batch_clears_window_only_when_requested(warehouse, days, period):
    table = warehouse.dated("mart", "day", period)
    table.append(days(make_june_rows(10, 11)))
    loads.replace_window(table, days([]), date(2026, 6, 11))
    assert to_multiset(table.read()) == to_multiset(make_june_rows(10, 11))
    loads.replace_window(table, days([]), date(2026, 6, 11), clear_if_empty=True)
    assert to_multiset(table.read()) == to_multiset(make_june_rows(10))


@pytest.mark.parametrize("stray", [date(2026, 6, 10), None])
def test_replace_window_rejects_rows_outside_window(warehouse, days, stray):
    table = warehouse.dated("mart", "day")
    table.append(days(make_june_rows(10, 11)))
    with pytest.raises(Exception, match="outside the window that starts on 2026-06-11"):
        loads.replace_window(
            table, days([*make_june_rows(11, load=2), (stray, 2)]), date(2026, 6, 11)
        )
    assert to_multiset(table.read()) == to_multiset(make_june_rows(10, 11))


@pytest.mark.parametrize("layout", ["whole", "dated"])
def test_failed_load_leaves_files_unchanged(warehouse, days, layout):
    table = (
        warehouse.whole("mart") if layout == "whole" else warehouse.dated("mart", "day")
    )
    table.append(days(make_june_rows(10, 11, 12)))
    files_before = files(table)
    with pytest.raises(Exception, match="the source went away"):
        loads.replace_all(
            table, with_task_failure(days(make_june_rows(11, 12, 13, load=2)))
        )
    assert files(table) == files_before
    assert to_multiset(table.read()) == to_multiset(make_june_rows(10, 11, 12))


@pytest.mark.parametrize("failing_write", [1, 2, 3])
def test_load_that_drops_partitions_is_atomic(
    warehouse, days, monkeypatch, failing_write
):
    table = warehouse.dated("mart", "day")
    old_rows = make_june_rows(11, 12)
    new_rows = make_june_rows(13, load=2)
    table.append(days(old_rows))
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_or_interrupt(*args):
        if next(write_counter) == failing_write:
            raise KeyboardInterrupt
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loads.replace_window(table, days(new_rows), date(2026, 6, 11))
    assert to_multiset(table.read()) == to_multiset(
        old_rows if failing_write == 1 else new_rows
    )
    loads.replace_window(table, days(new_rows), date(2026, 6, 11))
    assert to_multiset(
        table.spark.read.parquet(table.path).select("day", "load")
    ) == to_multiset(new_rows)


def test_replace_all_truncates_on_empty_batch_unless_keep_if_empty(warehouse, days):
    table = warehouse.whole("mart")
    assert loads.replace_all(table, days([]), keep_if_empty=True) == 0
    assert table.read().columns == ["day", "load"]
    assert loads.replace_all(table, days(make_june_rows(1, 2))) == 2
    loads.replace_all(table, days([]), keep_if_empty=True)
    assert table.read().count() == 2
    loads.replace_all(table, days([]))
    assert table.read().count() == 0


def test_load_rejects_non_table_directory(warehouse, days):
    table = warehouse.whole("documents")
    Path(table.path).mkdir(parents=True)
    Path(table.path, "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        loads.replace_all(table, days(make_june_rows(1)))
    assert [path.name for path in Path(table.path).iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("period", ["day", "year"])
def test_replace_days_preserves_days_not_in_batch(warehouse, days, period):
    table = warehouse.dated("mart", "day", period)
    table.append(days(make_june_rows(1, 1, 2, 3)))
    loads.replace_days(table, days(make_june_rows(1, 3, load=2)))
    assert to_multiset(table.read()) == to_multiset(
        make_june_rows(2) + make_june_rows(1, 3, load=2)
    )


def test_append_snapshot_deletes_expired_snapshots_and_is_idempotent(spark, warehouse):
    table = warehouse.by_run("snapshots")
    retention = timedelta(days=3)
    run_times = [
        at("2026-06-01 08:59:59"),
        at("2026-06-01 09:00"),
        at("2026-06-04 09:00"),
    ]
    for run_time in [*run_times, run_times[-1]]:
        loads.append_snapshot(table, spark.range(1), Run(run_time), retention)
    assert to_multiset(
        spark.read.parquet(table.path).select("load_datetime")
    ) == to_multiset(zip(run_times[1:]))
    assert not any("p_run=20260601085959" in path for path in table.read().inputFiles())


def test_append_log_updates_load_time_of_reloaded_rows_and_keeps_others(
    spark, warehouse
):
    def load_log(run_day, *event_days):
        events_df = make_df(
            spark,
            "loaded timestamp_ntz",
            [(at(f"2026-06-{n:02d}"),) for n in event_days],
        )
        run = Run(at(f"2026-06-{run_day}"))
        loads.append_log(
            warehouse.whole("log"), events_df, "loaded", run, timedelta(days=15)
        )

    load_log(10, 4, 5, 6, 6, 11)
    load_log(20, 4, 6, 11, 21)
    stored = [
        (event_time.day, run_time.day)
        for event_time, run_time in warehouse.whole("log").read().collect()
    ]
    assert to_multiset(stored) == to_multiset([(5, 10), (6, 20), (11, 20)])


def test_upsert_updates_inserts_and_deletes_rows(spark, warehouse):
    table = warehouse.keyed("list", ["key"])
    schema = "key string, value long, gone boolean"
    first_batch = [
        ("a", 1, False),
        ("b", 1, False),
        ("c", 1, False),
        (None, 1, False),
        ("x", 1, True),
    ]
    second_batch = [
        ("a", None, False),
        ("b", 2, True),
        ("d", 2, False),
        (None, 2, False),
    ]
    for rows in (first_batch, second_batch, second_batch):
        loads.upsert(table, make_df(spark, schema, rows), ["key"], delete_if="gone")
    assert to_multiset(table.read()) == to_multiset(
        [("a", None), ("c", 1), ("d", 2), (None, 2)]
    )


def test_small_upsert_rewrites_one_bucket(spark, warehouse):
    table = warehouse.keyed("list", ["id"])
    loads.upsert(table, spark.range(500), ["id"])
    files_before = files(table)
    loads.upsert(table, spark.range(1), ["id"])
    assert len(files_before.keys() - files(table).keys()) == 1


def test_merge_keeps_latest_version_regardless_of_load_order(spark, warehouse):
    table = warehouse.keyed("mart", ["key"])
    schema = "key string, value long, version int"
    old_rows = [(None, 1, 1), ("a", 1, 1), ("b", 1, 1)]
    new_rows = [("", 2, 2), ("a", 2, 2), ("a", 3, 2)]
    for rows in (new_rows, old_rows, new_rows):
        loads.merge_latest(table, make_df(spark, schema, rows), ["key"], ["version"])
    assert to_multiset(table.read()) == to_multiset([*new_rows, ("b", 1, 1)])

    corrected_df = make_df(spark, schema, [("a", 4, 2)])
    loads.merge_latest(table, corrected_df, ["key"], ["version"], batch_wins_ties=True)
    assert to_multiset(table.read().filter("key = 'a'")) == to_multiset([("a", 4, 2)])


def test_merge_moves_key_across_partitions(spark, warehouse):
    table = warehouse.dated("mart", "day")
    schema = "key string, day date, version int"
    for version in (1, 2):
        batch_df = make_df(spark, schema, [("a", date(2026, 6, version), version)])
        loads.merge_latest(table, batch_df, ["key"], ["version"])
    assert to_multiset(table.read()) == to_multiset([("a", date(2026, 6, 2), 2)])


def test_deduplicate_removes_superseded_and_duplicate_rows(spark, warehouse):
    table = warehouse.dated("mart", "day")
    expected = [("a", date(2026, 6, 2), 2), ("b", date(2026, 6, 3), 1)]
    rows = [*expected, expected[0], ("a", date(2026, 6, 1), 1)]
    batch_df = make_df(spark, "key string, day date, version int", rows)
    table.append(batch_df)
    assert loads.deduplicate_table(table, batch_df.schema, ["key"], ["version"]) == 1
    assert to_multiset(table.read()) == to_multiset(expected)
    assert loads.deduplicate_table(table, batch_df.schema, ["key"], ["version"]) == 0


def test_deduplicate_keeps_null_and_empty_keys_of_same_version(spark, warehouse):
    table = warehouse.whole("mart")
    batch_df = make_df(spark, "key string, version int", [(None, 1), ("", 1)])
    table.append(batch_df)
    assert loads.deduplicate_table(table, batch_df.schema, ["key"], ["version"]) == 0


def test_change_log_only_appends_until_bucket_needs_compaction(spark, warehouse):
    change_log = ChangeLog(
        warehouse.keyed("list", ["id"]), ["version"], "gone", max_writes=2
    )

    def add_batch(version, size):
        change_log.add(
            spark.range(size).selectExpr(
                "id", f"{version} version", f"id < {version} gone"
            )
        )
        return files(change_log.table).items()

    assert add_batch(1, 5000) < add_batch(2, 1000)
    current_df = change_log.current(change_log.table.read())
    assert to_multiset(current_df.groupBy("version").count()) == to_multiset(
        [(1, 4000), (2, 998)]
    )
    add_batch(3, 1000)
    assert to_multiset(
        change_log.table.read().groupBy("version").count()
    ) == to_multiset([(1, 4000), (3, 997)])


def test_insert_missing_does_not_update_existing_rows(warehouse, days):
    table = warehouse.dated("registry", "day", "month")
    assert (
        loads.insert_missing(table, days([*make_june_rows(1, 2), (None, 1)]), ["day"])
        == 3
    )
    for expected_inserts in (1, 0):
        batch_df = days([*make_june_rows(2, 3, load=2), (None, 2)])
        assert loads.insert_missing(table, batch_df, ["day"]) == expected_inserts
    assert to_multiset(table.read()) == to_multiset(
        [*make_june_rows(1, 2), (None, 1), *make_june_rows(3, load=2)]
    )


@pytest.mark.parametrize("old_ids", [[1], []])
def test_schema_migration_backfills_only_existing_rows(spark, warehouse, old_ids):
    table = warehouse.whole("mart")
    table.append(make_df(spark, "id long", zip(old_ids)))
    batch_df = make_df(spark, "payer string, note string, id long", [(None, "new", 2)])
    assert loads.add_missing_columns(table, batch_df.schema, {"payer": ""}) == [
        "payer",
        "note",
    ]
    assert loads.add_missing_columns(table, batch_df.schema, {"payer": ""}) == []
    table.append(batch_df)
    assert to_multiset(table.read().select("id", "payer", "note")) == to_multiset(
        [(old_id, "", None) for old_id in old_ids] + [(2, None, "new")]
    )


def test_current_export_is_latest_successful_export(warehouse, days):
    run = Run(at("2026-07-01"))
    folders = [
        warehouse.export("report", days(make_june_rows(day)), run) for day in (1, 2)
    ]
    with pytest.raises(Exception, match="the source went away"):
        warehouse.export("report", with_task_failure(days(make_june_rows(12))), run)
    assert warehouse.current_export("report") == folders[1] != folders[0]
    assert "2026-06-01" in "".join(
        part.read_text() for part in Path(folders[0]).glob("*.csv")
    )


def test_scratch_cleanup_deletes_only_scratch_tables(spark):
    tables_before = set(list_names(spark, get_shared_folder(spark)))
    with scratch_tables(spark) as write_scratch:
        result_df = write_work_table(write_scratch(spark.range(3)))
    tables_after = set(list_names(spark, get_shared_folder(spark)))
    assert (
        tables_before < tables_after
        and len(tables_after - tables_before) == 1
        and result_df.count() == 3
    )
