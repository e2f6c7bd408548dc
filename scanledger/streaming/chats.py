"""Streaming jobs over polled chat messages. A poll may redeliver any earlier message."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scanledger.operators.dialogs import QUEUE_SCHEMA, STATE_SCHEMA
from scanledger.operators.joins import lookup_join
from scanledger.registers.defects import (
    LABEL_ORDER,
    MENU,
    Menu,
    filter_human_messages,
    get_latest_labels,
    replay_chats,
)
from scanledger.sinks.changes import ChangeLog
from scanledger.sinks.loads import compact, insert_missing
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import stream_table
from scanledger.streaming.runner import run_stream

FLUSH_INTERVAL = timedelta(seconds=180)

_REGISTER_SCHEMA = """
    accession_number string, group_no int, category_no int, entered_at timestamp_ntz,
    message_id long
"""


def message_feed_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    follow: bool = False,
    every: timedelta = FLUSH_INTERVAL,
    files_per_batch: int | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Append deduplicated human-written messages with ids above `after_id` to the feed table.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Batches are deduplicated against the feed instead. It is sorted by id, so only nearby ids are read.
    """
    warehouse = Warehouse(spark, target)
    feed_table = warehouse.sorted("message_feed", "message_id")
    messages = filter_human_messages(
        stream_table(spark, data_dir, "chat_messages", files_per_batch)
    )
    if after_id is not None:
        messages = messages.filter(col("message_id") > after_id)

    def append_new_messages(batch: DataFrame, _: int) -> None:
        insert_missing(feed_table, batch.distinct(), ["message_id"])

    checkpoint_dir = warehouse.progress_folder("message_feed")
    run_stream(messages, append_new_messages, checkpoint_dir, every if follow else None)
    return feed_table.read(messages.schema)


def defect_register_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    follow: bool = False,
    every: timedelta = FLUSH_INTERVAL,
    files_per_batch: int | None = None,
    menu: Menu = MENU,
) -> DataFrame:
    """Maintain the latest defect reason per stuck study. Chat messages must arrive in order.

    Each chat's queue, open question and last message are stored in tables rather than in Spark's
    per-key state, which would put a busy chat in one task. Dialog states are written last, so a
    retried batch either sees the old states or finds its labels and queued studies already stored.
    """
    warehouse = Warehouse(spark, target)
    register = ChangeLog(
        warehouse.keyed("defect_register", ["accession_number"]), LABEL_ORDER
    )
    dialogs = ChangeLog(
        warehouse.keyed("defect_dialogs", ["chat_id"]), ["last_message_id"]
    )
    queues = warehouse.sorted("defect_queues", "chat_id")
    state_schema, queue_schema = map(StructType.fromDDL, (STATE_SCHEMA, QUEUE_SCHEMA))

    def filter_pending(queued: DataFrame) -> DataFrame:
        heads = dialogs.current_for(queued, state_schema).select("chat_id", "head")
        return (
            lookup_join(queued, heads, ["chat_id"])
            .filter("offset >= head")
            .drop("head")
            .distinct()
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        states = queued = None
        if dialogs.table.exists():
            states = dialogs.current(dialogs.table.rows_near(batch, state_schema))
            queued = queues.rows_near(batch, queue_schema)
        replay = replay_chats(batch, states, queued, menu)
        register.add(get_latest_labels(replay.labels))
        queues.append(replay.queued)
        dialogs.add(replay.states)
        compact(queues, queues.partitions(), filter_pending)

    messages = stream_table(spark, data_dir, "chat_messages", files_per_batch)
    checkpoint_dir = warehouse.progress_folder("defect_register")
    run_stream(messages, process_batch, checkpoint_dir, every if follow else None)
    register.compact()
    return register.table.read(StructType.fromDDL(_REGISTER_SCHEMA))
