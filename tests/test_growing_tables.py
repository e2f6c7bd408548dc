"""Test that partition splits, key indexes and parse caching tie load cost to batch size."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import create_map, dayofmonth

from scanledger.jobs import discover_jobs
from scanledger.marts.ai_reports import ai_report_fields, ai_verdicts
from scanledger.marts.workload import workload_summary
from scanledger.sinks import loads, ranges
from scanledger.sinks.changes import ChangeLog
from scanledger.sinks.ranges import HashPartitionedTable, SortedTable
from scanledger.sources import tables
from scanledger.specs import load_spec_sql
from tests.support.costs import files, measured, stopped_at, unreadable
from tests.support.examples import make_ai_report, make_conclusion
from tests.support.tables import to_multiset, make_df, run_sql, write_tables

MAX_PARTITION_BYTES = 40_000


def make_padded_df(spark, start, end, key_expr="id"):
    """Return a DataFrame whose rows hold at least 32 bytes of incompressible data."""
    return spark.range(start, end, numPartitions=1).selectExpr(
        f"{key_expr} key", "md5(string(id)) pad"
    )


def get_partition_sizes(table):
    return [
        sum(
            path.stat().st_size for path in Path(table.path).glob(f"*={name}/*.parquet")
        )
        for name in table.partitions()
    ]


def test_growing_buckets_split_and_keep_latest_version_per_key(spark, target):
    change_log = ChangeLog(
        HashPartitionedTable(spark, target, ["key"], 2, MAX_PARTITION_BYTES),
        ["version"],
        "gone",
    )
    for version in range(4):
        df = make_padded_df(spark, 2000 * version, 2000 * version + 3000)
        change_log.add(
            df.selectExpr("*", f"{version} version", f"key = {2000 * version} gone")
        )
        assert max(get_partition_sizes(change_log.table)) <= MAX_PARTITION_BYTES
    assert len(change_log.table.partitions()) > 8
    change_log.compact()
    expected = [
        (key, min(key // 2000, 3)) for key in range(9000) if key % 2000 or key == 8000
    ]
    assert to_multiset(
        spark.read.parquet(target).select("key", "version")
    ) == to_multiset(expected)

    reopened = HashPartitionedTable(spark, target, ["key"], 2, 10 * MAX_PARTITION_BYTES)
    files_before = files(change_log.table)
    loads.upsert(reopened, make_padded_df(spark, 5, 6), ["key"])
    assert len(files_before.keys() - files(reopened).keys()) == 1
    assert reopened.read().count() == len(expected)


@pytest.mark.parametrize("step", ["parts", "record", "emptying"])
def test_interrupted_split_does_not_lose_or_duplicate_rows(
    spark, target, monkeypatch, step
):
    table = SortedTable(spark, target, "key", MAX_PARTITION_BYTES)
    df = make_padded_df(spark, 0, 3000)
    table.append(df)
    if step == "record":
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(ranges, "create_file", lambda *_: 1 / 0)
            table.split(["0"])
    else:
        with stopped_at(1 if step == "parts" else 2):
            table.split(["0"])
    assert to_multiset(table.read()) == to_multiset(df)

    assert (
        loads.insert_missing(table, make_padded_df(spark, 2500, 4000), ["key"]) == 1000
    )
    assert max(get_partition_sizes(table)) <= MAX_PARTITION_BYTES
    assert to_multiset(spark.read.parquet(target).drop("p_range")) == to_multiset(
        make_padded_df(spark, 0, 4000)
    )


@pytest.mark.parametrize("hot", ["string(NULL)", "'3'"])
def test_hot_key_is_isolated_in_range_that_compaction_skips(spark, target, hot):
    table = SortedTable(spark, target, "key", MAX_PARTITION_BYTES)
    df = make_padded_df(spark, 0, 6000, f"if(id % 3 = 0, {hot}, string(id))")
    table.append(df)
    for _ in range(2):
        loads.compact(table, table.partitions())
    compacted_files = files(table)
    loads.compact(table, table.partitions())
    assert files(table) == compacted_files
    assert sum(size > MAX_PARTITION_BYTES for size in get_partition_sizes(table)) == 1
    assert to_multiset(table.read()) == to_multiset(df)
    assert table.rows_near(make_padded_df(spark, 0, 1, hot)).count() == 2000


@pytest.mark.parametrize(
    "key", ["id", "if(id % 9 = 0, id, 7)", "if(id % 9 = 0, string(id), NULL)"]
)
def test_large_write_to_one_range_is_distributed_across_tasks(
    cluster, target, tmp_path, key
):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    table = SortedTable(cluster, target, "key", MAX_PARTITION_BYTES)
    df = make_padded_df(cluster, 0, 8000, key)
    with measured(cluster, tmp_path) as metrics:
        assert table.append(df.withColumn("tags", create_map("pad", "key"))) == 8000
    assert metrics["largest"] < 1000
    assert to_multiset(table.read(df.schema)) == to_multiset(df)


def test_file_count_and_reads_stay_bounded_over_many_batches(spark, target, tmp_path):
    table = SortedTable(spark, target, "key", MAX_PARTITION_BYTES)

    def load_batch(batch_id):
        batch_df = make_padded_df(
            spark, 300 * batch_id, 300 * batch_id + 400, "format_string('A%06d', id)"
        )
        return loads.insert_missing(table, batch_df, ["key"], max_writes=2)

    assert [load_batch(batch_id) for batch_id in range(24)] == [400] + [300] * 23
    assert max(map(table.count_writes, table.partitions())) <= 2
    assert max(get_partition_sizes(table)) <= MAX_PARTITION_BYTES
    with measured(spark, tmp_path) as metrics:
        assert load_batch(10) == 0
    assert metrics["read"] < 2500 < table.read().count() == 7300


class TestKeyIndex:
    """Test indexed merges into a mart partitioned by day, with key n initially on June n."""

    @pytest.fixture(autouse=True)
    def mart(self, spark, warehouse):
        self.spark, self.table = spark, warehouse.dated("mart", "day")
        self.index = warehouse.index_of(self.table, ["key"])
        self.load(1, {"1": 1, "2": 2, "3": 3, None: 4})

    def load(self, version, days):
        rows = [(key, date(2026, 6, day), version) for key, day in days.items()]
        batch_df = make_df(self.spark, "key string, day date, version int", rows)
        written_partitions = self.index.merge(
            batch_df, loads.make_latest_version_combiner(["key"], ["version"])
        )
        return sorted(int(name[-2:]) for name in written_partitions)

    def days(self):
        return to_multiset(self.table.read().select("key", dayofmonth("day")))

    def only_readable(self, *days):
        other_files = [
            file for file in files(self.table) if int(file.parent.name[-2:]) not in days
        ]
        assert other_files
        return unreadable(other_files)

    def test_merge_reads_only_partitions_containing_batch_keys(self):
        with self.only_readable(2, 4):
            assert self.load(2, {"2": 9, "": 9, "new": 9}) == [2, 4, 9]
        with self.only_readable(9):
            assert self.load(3, {"2": 9}) == [9]
            assert self.load(3, {}) == []
        assert self.days() == to_multiset(
            [("1", 1), ("2", 9), ("3", 3), ("", 9), ("new", 9)]
        )

    def test_stale_version_does_not_change_key_partition(self):
        assert self.load(0, {"2": 9}) == [2, 9]
        assert self.load(2, {"2": 8}) == [2, 8]
        assert self.days() == to_multiset([("1", 1), ("2", 8), ("3", 3), (None, 4)])

    @pytest.mark.parametrize(
        "write, suspects", [(1, [2]), (2, [2, 9]), (3, [2, 9]), (4, [2, 9])]
    )
    def test_interrupted_load_keeps_all_keys_indexed(self, write, suspects):
        with stopped_at(write):
            self.load(2, {"2": 9})
        with self.only_readable(*suspects):
            assert self.load(3, {"2": 10}) == [*suspects, 10]
        assert self.load(4, {"2": 10}) == [10]
        assert self.days() == to_multiset([("1", 1), ("2", 10), ("3", 3), (None, 4)])

    def test_missing_index_is_backfilled(self, warehouse):
        unindexed_table = warehouse.dated("older", "day")
        unindexed_table.append(self.table.read())
        self.table, self.index = unindexed_table, warehouse.index_of(
            unindexed_table, ["key"]
        )
        assert self.load(2, {"2": 9}) == [2, 9]
        with self.only_readable(3):
            assert self.load(3, {"3": 8}) == [3, 8]


def test_marts_from_stored_reports_match_sql_over_raw_reports(spark, datasets, target):
    for name in ("ai_defects", "ai_usage", "ai_study_flow", "centre_daily_counts"):
        actual_df = discover_jobs()[name](spark, datasets["awkward"], target=target)
        assert to_multiset(actual_df) == to_multiset(
            run_sql(datasets["awkward"], load_spec_sql(name))[1]
        ), name


class TestParsedReports:
    @pytest.fixture(autouse=True)
    def source(self, spark, target, tmp_path):
        self.spark, self.target, self.data = spark, target, str(tmp_path / "the tables")
        self.deliver(
            make_ai_report("A"),
            make_ai_report("B"),
            make_ai_report("B"),
            {"raw_data": "{"},
        )

    def deliver(self, *reports):
        conclusions = [make_conclusion(study, "2026-06-30") for study in "ABC"]
        write_tables(self.data, ai_reports=reports, conclusions=conclusions)

    def source_files(self):
        return sorted(Path(self.data, "ai_reports.parquet").iterdir())

    def check(self, job, spec_name, untouched=(), **options):
        expected = to_multiset(run_sql(self.data, load_spec_sql(spec_name))[1])
        with unreadable(untouched):
            assert (
                to_multiset(job(self.spark, self.data, target=self.target, **options))
                == expected
            )

    def test_rerun_reads_only_new_files(self, warehouse):
        self.check(workload_summary, "workload_summary")
        stored_files = files(warehouse.whole("ai_report_fields"))
        processed_files = self.source_files()
        self.check(workload_summary, "workload_summary", untouched=processed_files)
        assert files(warehouse.whole("ai_report_fields")) == stored_files

        self.deliver(make_ai_report("A", norma=0), make_ai_report("C", delay=999))
        self.check(workload_summary, "workload_summary", untouched=processed_files)
        assert files(warehouse.whole("ai_report_fields")).items() > stored_files.items()
        self.check(ai_verdicts, "ai_verdicts", untouched=self.source_files())

    @pytest.mark.parametrize("named_files", [10, 0], ids=["named", "joined"])
    def test_rows_from_overwritten_and_deleted_files_are_removed(
        self, monkeypatch, named_files
    ):
        monkeypatch.setattr(tables, "MAX_NAMED_FILES", named_files)
        self.deliver(make_ai_report("C"))
        self.deliver(make_ai_report("B", norma=0))
        self.check(ai_report_fields, "ai_report_fields")
        first_file, second_file, _ = self.source_files()
        second_file.replace(first_file)
        self.check(ai_report_fields, "ai_report_fields")
        self.check(ai_report_fields, "ai_report_fields", afresh=True)

    @pytest.mark.parametrize("is_first, write", [(True, 2), (False, 2), (False, 3)])
    def test_interrupted_refresh_does_not_lose_or_duplicate_reports(
        self, is_first, write
    ):
        if not is_first:
            ai_report_fields(self.spark, self.data, target=self.target)
            self.deliver(make_ai_report("C"), make_ai_report("C"))
        with stopped_at(write):
            ai_report_fields(self.spark, self.data, target=self.target)
        with pytest.raises(RuntimeError, match="run ai_report_fields first"):
            workload_summary(
                self.spark, self.data, target=self.target, stored_reports=True
            )
        self.check(ai_report_fields, "ai_report_fields")
