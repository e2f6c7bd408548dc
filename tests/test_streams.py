"""Tests that streams produce the same results regardless of batching, redelivery or failures."""

import os
import random
import threading
import time
from datetime import timedelta
from functools import partial

import pytest

from scanledger.jobs import discover_jobs
from scanledger.registers.tickets import support_tickets
from scanledger.sinks import loads
from scanledger.sinks.table import Table
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import stream_folder
from scanledger.specs import load_spec_sql
from scanledger.streaming import chats, counts, runner
from scanledger.streaming.chats import defect_register_stream, message_feed_stream
from scanledger.streaming.landed import (
    ticket_upsert_stream,
    upload_watch_stream,
    watch_uploads,
)
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_tables
from tests.support.costs import files, measured
from tests.support.examples import make_conclusion, day, make_viewer_event
from tests.support.tables import at, to_multiset, landed, run_sql, workbook

# Stream name -> source tables, for streams whose input rows may arrive in any order.
UNORDERED_STREAMS = {
    "message_feed_stream": ["chat_messages"],
    "ticket_upsert_stream": ["landed_files"],
    "viewer_activity_stream": ["viewer_log"],
    "late_data_refresh_stream": ["conclusions"],
    "deferred_readings_stream": ["status_changes"],
    "undescribed_studies_stream": ["exams", "conclusions"],
}


def make_chat_messages(*texts, first_id=1):
    """Build synthetic chat messages with sequential IDs starting at `first_id`."""
    return [
        {
            "message_id": message_id,
            "chat_id": 1,
            "sent_at": at("2026-06-30"),
            "message_text": text,
        }
        for message_id, text in enumerate(texts, first_id)
    ]


@pytest.fixture
def break_write(monkeypatch):
    """Return a function that makes the n-th subsequent write raise after modifying its table."""
    original_write = Table._write
    writes_until_failure = [0]

    def flaky_write(*args, **kwargs):
        result = original_write(*args, **kwargs)
        writes_until_failure[0] -= 1
        if writes_until_failure[0] == 0:
            raise OSError("the connection dropped")
        return result

    def inject_failure(n, retry_pauses=()):
        writes_until_failure[0] = n
        monkeypatch.setattr(runner, "RETRY_PAUSES", retry_pauses)

    monkeypatch.setattr(Table, "_write", flaky_write)
    return inject_failure


@pytest.mark.parametrize("name", UNORDERED_STREAMS)
def test_stream_matches_spec_after_out_of_order_batches_and_crash(
    spark, deliver, target, break_write, name
):
    job = discover_jobs()[name]
    tables = generate_edge_case_tables(seed=2)
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def deliver_batch(batch_index):
        return deliver(
            **{
                table: tables[table][batch_index::3]
                for table in UNORDERED_STREAMS[name]
            }
        )

    data_dir = deliver_batch(0)
    assert to_multiset(job(spark, data_dir, target=target)) == to_multiset(
        run_sql(data_dir, load_spec_sql(name))[1]
    )

    deliver_batch(1)
    deliver_batch(2)
    break_write(1)
    with pytest.raises(Exception, match="the connection dropped"):
        job(spark, data_dir, target=target, files_per_batch=1)
    resumed_df = job(spark, data_dir, target=target, files_per_batch=1)
    assert to_multiset(resumed_df) == to_multiset(
        run_sql(data_dir, load_spec_sql(name))[1]
    )


@pytest.mark.parametrize("failing_write", [4, 5, 6], ids=["labels", "queues", "states"])
def test_dialog_state_persists_across_batches_and_crashes(
    spark, deliver, target, break_write, failing_write
):
    messages = sorted(
        generate_edge_case_tables(seed=3)["chat_messages"],
        key=lambda row: row["message_id"],
    )
    for start in range(0, len(messages), 330):
        data_dir = deliver(
            chat_messages=messages[start : start + 330] + messages[:start:7]
        )
    break_write(failing_write)
    with pytest.raises(Exception, match="the connection dropped"):
        defect_register_stream(spark, data_dir, target=target, files_per_batch=1)
    register_df = defect_register_stream(
        spark, data_dir, target=target, files_per_batch=1
    )
    assert to_multiset(register_df) == to_multiset(
        brute_force.defect_register(data_dir)
    )


def test_failed_write_is_retried(spark, deliver, break_write):
    break_write(1, retry_pauses=(0,))
    data_dir = deliver(chat_messages=make_chat_messages("1234 5678", "9", "1", "2"))
    assert to_multiset(defect_register_stream(spark, data_dir)) == to_multiset(
        [("1234", 1, 2, at("2026-06-30"), 4)]
    )


def test_follow_mode_processes_new_files_until_stopped(spark, deliver, warehouse):
    data_dir = deliver(chat_messages=make_chat_messages("old", "first"))
    options = {
        "target": warehouse.folder,
        "every": timedelta(seconds=0.2),
        "after_id": 1,
    }
    stream_thread = threading.Thread(
        target=message_feed_stream,
        args=(spark, data_dir),
        kwargs={"follow": True, **options},
    )
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    deliver(chat_messages=make_chat_messages("second", first_id=3))
    query.processAllAvailable()
    query.stop()
    stream_thread.join()
    feed_df = warehouse.sorted("message_feed", "message_id").read()
    assert to_multiset(feed_df.select("message_text")) == to_multiset(
        [("first",), ("second",)]
    )


def test_ticket_stream_handles_year_rollover_in_follow_mode(spark, deliver, warehouse):
    page = [
        {"key": year, "createdAt": f"{year}-01-01T00:00:00.000+0300"}
        for year in (2025, 2027)
    ]
    data_dir = deliver(landed_files=[landed(1, "tickets", page)])
    options = {
        "target": warehouse.folder,
        "every": timedelta(seconds=0.2),
        "follow": True,
    }
    stream_thread = threading.Thread(
        target=ticket_upsert_stream, args=(spark, data_dir), kwargs=options
    )
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    query.stop()
    stream_thread.join()
    tickets_df = warehouse.keyed("support_tickets", ["ticket_key"]).read()
    assert to_multiset(tickets_df.select("ticket_key")) == to_multiset([("2027",)])


def test_upload_stream_defers_excess_files_and_recovers_from_crash(
    spark, deliver, target, break_write
):
    contents = [
        workbook(["11111", "22222"]),
        b"broken",
        workbook(["a22222"], ["33333", "x"]),
    ]
    uploads = [
        landed(n, "uploads", content, name="a.xlsx")
        for n, content in enumerate(contents)
    ]
    existing_upload = landed(
        9, "uploads", workbook(["11111"]), "2026-05-31", "old.xlsx"
    )
    data_dir = deliver(landed_files=[existing_upload, *reversed(uploads)])
    break_write(3)
    with pytest.raises(Exception, match="the connection dropped"):
        upload_watch_stream(spark, data_dir, target=target, files_per_cycle=2)
    deliver(
        landed_files=[landed(3, "uploads", workbook(["33333", "44444"]), name="b.XLS")]
    )
    processed_df = upload_watch_stream(
        spark, data_dir, target=target, files_per_cycle=2
    )
    assert to_multiset(processed_df) == to_multiset(
        [(0, True, 2, 2), (1, False, 0, 0), (2, True, 2, 1), (3, True, 2, 1)]
    )


def test_folder_stream_processes_files_regardless_of_age(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    uploads = {
        "2026-06-30": ["11111", "22222"],
        "2020-01-01": ["22222", "33333", "44444"],
    }
    for modified_date, study_ids in uploads.items():
        (inbox / f"{modified_date}.txt").write_text("55555")
        (inbox / f"{modified_date}.xlsx").write_bytes(workbook(study_ids))
        os.utime(inbox / f"{modified_date}.xlsx", (0, at(modified_date).timestamp()))
        stream_df = stream_folder(
            spark, str(inbox), "uploads", as_text=False, files_per_batch=1
        )
        processed_df = watch_uploads(stream_df, warehouse, since=at("2000-01-01"))
    assert to_multiset(processed_df.select("found_ids", "added_ids")) == to_multiset(
        [(2, 2), (3, 2)]
    )


@pytest.mark.parametrize("job", [ticket_upsert_stream, support_tickets])
def test_ticket_upsert_is_append_only_until_compaction(spark, deliver, warehouse, job):
    def upsert_tickets(file_id, status, count, **options):
        ticket = {
            "createdAt": "2026-01-01T00:00:00.000+0300",
            "status": {"display": status},
        }
        page = [{"key": f"T-{number}", **ticket} for number in range(count)]
        data_dir = deliver(landed_files=[landed(file_id, "tickets", page)])
        tickets_df = job(spark, data_dir, target=warehouse.folder, **options)
        return dict(tickets_df.groupBy("status_display").count().collect())

    table = warehouse.keyed("support_tickets", ["ticket_key"])
    assert upsert_tickets(2, "open", 1500) == {"open": 1500}
    files_before = files(table)
    assert upsert_tickets(3, "closed", 1000) == {"open": 500, "closed": 1000}
    assert files_before.items() < files(table).items() and table.read().count() == 2500
    assert upsert_tickets(1, "outdated", 9, compact=True) == {
        "open": 500,
        "closed": 1000,
    }
    assert table.read().count() == 1500


def test_micro_batch_does_not_recompute_full_day(spark, deliver, target, tmp_path):
    timestamps = (at("2026-06-30") + timedelta(seconds=n) for n in range(60_000))
    data_dir = deliver(
        viewer_log=[make_viewer_event("A", str(timestamp)) for timestamp in timestamps]
    )
    counts.viewer_activity_stream(spark, data_dir, target=target)
    deliver(
        viewer_log=[make_viewer_event(study, "2026-06-30 16:00") for study in "ABC"]
    )
    with measured(spark, tmp_path) as metrics:
        activity_df = counts.viewer_activity_stream(spark, data_dir, target=target)
    assert to_multiset(activity_df) == to_multiset(
        run_sql(data_dir, load_spec_sql("viewer_activity_stream"))[1]
    )
    assert metrics["shuffled"] < 500 and metrics["read"] < 30_000


def make_conclusions(signed_at, studies):
    return [
        make_conclusion(study, signed_at, conduct_date=at("2026-05-01"))
        for study in studies
    ]


def test_first_batch_is_distributed_across_tasks(cluster, deliver, tmp_path):
    # The compressed batch is too small for Spark to split automatically.
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    cluster.conf.set("spark.sql.shuffle.partitions", 8)
    data_dir = deliver(
        conclusions=make_conclusions("2026-05-02", map(str, range(8000)))
    )
    with measured(cluster, tmp_path) as metrics:
        study_counts_df = counts.late_data_refresh_stream(cluster, data_dir)
    assert to_multiset(study_counts_df) == to_multiset(
        [(day("2026-05-01"), "CT", 8000, 0)]
    )
    assert metrics["largest"] < 2000


@pytest.mark.parametrize(
    "failing_write", [1, 2, 3, 4], ids=["ledger", "deltas", "sums", "mart"]
)
def test_retried_batch_applies_deltas_exactly_once(
    spark, deliver, target, break_write, monkeypatch, failing_write
):
    monkeypatch.setattr(
        counts, "insert_missing", partial(loads.insert_missing, max_writes=1)
    )
    deliver(conclusions=make_conclusions("2026-06-30", "ABC"))
    data_dir = deliver(
        conclusions=make_conclusions("2026-05-02", "AD")
        + make_conclusions("2026-06-30", "B")
    )
    break_write(3 + failing_write, retry_pauses=(0,))
    study_counts_df = counts.late_data_refresh_stream(
        spark, data_dir, target=target, files_per_batch=1
    )
    assert to_multiset(study_counts_df) == to_multiset(
        [(day("2026-05-01"), "CT", 2, 2)]
    )


def test_counts_remain_correct_after_checkpoint_loss(
    spark, deliver, target, monkeypatch, tmp_path
):
    data_dir = deliver(conclusions=make_conclusions("2026-05-02", "AB"))
    counts.late_data_refresh_stream(spark, data_dir, target=target)
    deliver(conclusions=make_conclusions("2026-05-02", "BC"))
    monkeypatch.setattr(
        Warehouse, "progress_folder", lambda *_: str(tmp_path / "new progress")
    )
    study_counts_df = counts.late_data_refresh_stream(spark, data_dir, target=target)
    assert to_multiset(study_counts_df) == to_multiset(
        [(day("2026-05-01"), "CT", 3, 0)]
    )


def test_queue_compaction_retains_only_pending_studies(
    spark, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(chats, "compact", partial(loads.compact, max_writes=0))
    deliver(chat_messages=make_chat_messages("1111 2222 3333", "1", "1", "2"))
    data_dir = deliver(chat_messages=make_chat_messages("3333 1111", "2", first_id=5))
    register_df = defect_register_stream(
        spark, data_dir, target=warehouse.folder, files_per_batch=1
    )
    assert to_multiset(
        register_df.select("accession_number", "group_no")
    ) == to_multiset([("1111", 1), ("2222", 2)])
    queues_df = warehouse.sorted("defect_queues", "chat_id").read()
    assert to_multiset(queues_df) == to_multiset([(1, 2, "3333"), (1, 3, "1111")])
