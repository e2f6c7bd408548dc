"""Replay of labelling dialogs, in which a bot asks two menu questions about each queued item.

Each chat has a queue of items. The first answer assigns a group to the item at the head. The second
selects a category within that group, which labels and dequeues the item.

Queues can be long, so they are never stored as a single value. Each enqueued item is a row with an
`offset`, the chat state holds only the `head` and `tail` offsets, and labels are joined to their
items on the offset.

Each answer depends on all preceding turns, but a high-volume chat must not bottleneck on one task.
Long chats are therefore split into chunks (the `piece` column) and replayed in parallel, initially
from an empty queue. Each chunk emits a summary, and a prefix scan over the summaries derives the
initial states for the next pass. This repeats until it reaches a fixed point, which guarantees the
same result as a sequential replay. It converges in three passes if the queue drains periodically
or never. A pass can keep invalidating the next only when pending items are mentioned repeatedly.
Such chats eventually fall back to a sequential replay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanledger.functions.numbers import integer_divide
from scanledger.operators.joins import KeyFilter, lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.operators.shaping import create_empty_df
from scanledger.session import checkpoint, write_work_table

CHUNK_SIZE = 50_000
MAX_PASSES = 8

STATE_SCHEMA = "chat_id long, last_message_id long, head long, tail long, group_no int"
QUEUE_SCHEMA = "chat_id long, offset long, item string"

_CHAT_KEY = ["chat_id"]
_CHUNK_KEYS = ["chat_id", "piece"]
_QUEUE_KEYS = ["chat_id", "offset"]

# A chunk's initial state: one state row, plus one row per `item` that may still be pending.
_INITIAL_STATE_SCHEMA = """
    chat_id long, piece int, head long, tail long, group_no int, item string, offset long
"""

# A chunk emits one row per enqueued `item` (`number` is its index within the chunk), one row per
# label (non-null `category_no`) and one summary row (non-null `tail`).
_CHUNK_RESULT_SCHEMA = f"""
    {_INITIAL_STATE_SCHEMA}, number long, message_id long, sent_at timestamp_ntz, category_no int,
    n_queued long, if_busy array<struct<n_needed: long, n_labels: long, group_no: int>>
"""


class ReplayResult(NamedTuple):
    """The assigned labels, each replayed chat's final state, and the newly `queued` items."""

    labels: DataFrame
    states: DataFrame
    queued: DataFrame


def replay_dialogs(
    turns: DataFrame,
    group_sizes: Sequence[int],
    states: DataFrame | None = None,
    queued: DataFrame | None = None,
    piece_size: int = CHUNK_SIZE,
    max_passes: int = MAX_PASSES,
) -> ReplayResult:
    """Replay each chat's turns in message order.

    Args:
        turns: `chat_id`, `message_id`, `sent_at`, the `items` mentioned in the message and its menu
            `answer`, if any. Duplicate rows are dropped.
        group_sizes: number of categories in each menu group.
        states: chat states from previous replays. Turns already processed are skipped.
        queued: items enqueued by previous replays, required with `states`. Rows before a chat's
            head may be omitted.
        piece_size: target turns per chunk. A task holds fewer than twice this many per chat.
        max_passes: maximum parallel passes before unconverged chats are replayed sequentially.
    """
    turns = turns.distinct()
    if states is None:
        seed_chunk = pending_items = create_empty_df(
            turns.sparkSession, StructType.fromDDL(_CHUNK_RESULT_SCHEMA)
        )
    else:
        turns = write_work_table(
            lookup_join(turns, states.select("chat_id", "last_message_id"), _CHAT_KEY)
            .where(
                isnull("last_message_id") | (col("message_id") > col("last_message_id"))
            )
            .drop("last_message_id")
        )
        seed_chunk = write_work_table(_build_seed_chunk(states, queued, turns))
        pending_items = seed_chunk.where(isnotnull("item"))
    chunks = _split_into_chunks(turns, piece_size)
    results = _replay_until_converged(chunks, seed_chunk, group_sizes, max_passes)

    new_items = results.where(isnotnull("item"))
    items = new_items.unionByName(pending_items).select(*_QUEUE_KEYS, "item")
    labels = (
        results.where(isnotnull("category_no")).drop("item").join(items, _QUEUE_KEYS)
    )
    final_states = first_per_key(
        results.where(isnotnull("tail")), _CHAT_KEY, [desc("piece")]
    )
    return ReplayResult(
        labels.select(
            "message_id", "chat_id", "item", "group_no", "category_no", "sent_at"
        ),
        final_states.withColumnRenamed("message_id", "last_message_id").to(
            StructType.fromDDL(STATE_SCHEMA)
        ),
        new_items.select(*_QUEUE_KEYS, "item"),
    )


def _build_seed_chunk(
    states: DataFrame, queued: DataFrame, turns: DataFrame
) -> DataFrame:
    """Encode prior state as the result of chunk 0, with only pending items relevant to `turns`."""
    resumed_states = states.join(
        turns.groupBy(*_CHAT_KEY).agg(count("answer").alias("answers")), _CHAT_KEY
    )
    pending_items = lookup_join(
        queued, resumed_states.drop("group_no"), _CHAT_KEY, "inner"
    ).where(col("offset").between(col("head"), col("tail") - 1))
    mentioned_items = KeyFilter(_explode_items(turns), ["chat_id", "item"]).sift(
        pending_items
    )
    head_items = pending_items.where(col("offset") < col("head") + col("answers"))
    items = mentioned_items.union(head_items).select(
        *_QUEUE_KEYS, "item", col("offset").alias("number")
    )
    summaries = resumed_states.withColumn("n_queued", col("tail"))
    seed_chunk = _union_all(summaries, items.distinct()).withColumn("piece", lit(0))
    return seed_chunk.to(StructType.fromDDL(_CHUNK_RESULT_SCHEMA))


def _split_into_chunks(turns: DataFrame, piece_size: int) -> DataFrame:
    """Assign 1-based chunk numbers within each chat, using turn counts per message ID range."""
    turns = turns.withColumn("id_range", integer_divide("message_id", piece_size))
    chat_window = Window.partitionBy("chat_id").orderBy("id_range")
    n_preceding_turns = F.sum("count").over(chat_window) - col("count")
    chunk_lookup = (
        turns.groupBy("chat_id", "id_range")
        .count()
        .withColumn("filled", integer_divide(n_preceding_turns, piece_size))
        .withColumn(
            "piece", dense_rank().over(Window.partitionBy("chat_id").orderBy("filled"))
        )
        .select("chat_id", "id_range", "piece")
    )
    return lookup_join(turns, chunk_lookup, ["chat_id", "id_range"]).drop("id_range")


def _replay_until_converged(
    chunks: DataFrame,
    seed_chunk: DataFrame,
    group_sizes: Sequence[int],
    max_passes: int,
) -> DataFrame:
    """Return every chunk's final result. Each pass replays only the unconverged chats."""
    start = seed_chunk.withColumn("piece", lit(1)).to(
        StructType.fromDDL(_INITIAL_STATE_SCHEMA)
    )
    results = _replay_chunks(chunks, start, group_sizes)
    converged_results = []
    unconverged_chats = results.where("piece = 2 AND tail IS NOT NULL").select(
        *_CHAT_KEY
    )
    n_passes = 1
    while not unconverged_chats.isEmpty():
        converged_results.append(
            lookup_join(results, unconverged_chats, _CHAT_KEY, "left_anti")
        )
        chunks = checkpoint(
            lookup_join(chunks, unconverged_chats, _CHAT_KEY, "left_semi")
        )
        previous_results = lookup_join(
            results.unionByName(seed_chunk), unconverged_chats, _CHAT_KEY, "left_semi"
        )
        if n_passes == max_passes:
            fallback_start = lookup_join(
                start, unconverged_chats, _CHAT_KEY, "left_semi"
            )
            results = _replay_chunks(
                chunks, _trace(chunks, fallback_start, group_sizes), group_sizes
            )
            break
        results = _replay_chunks(
            chunks, _derive_initial_states(previous_results, chunks), group_sizes
        )
        unconverged_chats = write_work_table(
            _find_changed_chats(previous_results, results)
        )
        n_passes = n_passes + 1
    return _union_all(*converged_results, results)


def _derive_initial_states(results: DataFrame, chunks: DataFrame) -> DataFrame:
    """Derive each chunk's initial state, assuming earlier chunks enqueue the items in `results`."""
    schema = to_arrow_schema(StructType.fromDDL(_INITIAL_STATE_SCHEMA))

    def scan_summaries(summaries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_scan(summaries.sort_by("piece").to_pylist())), schema
        )

    summaries = results.where(isnotnull("tail"))
    states = write_work_table(
        summaries.groupBy(*_CHAT_KEY).applyInArrow(
            scan_summaries, _INITIAL_STATE_SCHEMA
        )
    )
    queued = lookup_join(
        results.where(isnotnull("item")).select(*_CHUNK_KEYS, "item", "number"),
        states.select(*_CHUNK_KEYS, "tail"),
        _CHUNK_KEYS,
    ).select(*_CHUNK_KEYS, "item", (col("tail") + col("number")).alias("offset"))
    item_window = Window.partitionBy("chat_id", "item").orderBy("piece")
    last_offset = F.max("offset").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pending_items = (
        _union_all(queued, _explode_items(chunks).select(*_CHUNK_KEYS, "item"))
        .groupBy(*_CHUNK_KEYS, "item")
        .agg(F.max("offset").alias("offset"))
        .withColumn("offset", last_offset)
        .where(isnotnull("offset"))
    )
    return _union_all(states.where("piece > 0"), pending_items)


def _scan(summaries: list[dict]) -> Iterator[dict]:
    """Yield the initial state of each chunk in a chat, using a prefix scan over chunk summaries.

    A chunk that starts with enough pending items never sees an empty queue, so its summary gives
    the exact state transition. Any other chunk drains the queue, so its final state usually
    matches the previous replay, even though that had a different initial state.
    """
    head, tail, group = 0, 0, None
    for summary in summaries:
        yield {**summary, "head": head, "tail": tail, "group_no": group}
        transition = summary["if_busy"] and summary["if_busy"][group or 0]
        stays_nonempty = transition and tail - head >= transition["n_needed"]
        tail += summary["n_queued"]
        if stays_nonempty:
            head = head + transition["n_labels"]
            group = transition["group_no"]
        else:
            head = tail - (summary["tail"] - summary["head"])
            group = summary["group_no"]


def _find_changed_chats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the chats whose results differ in any value used by `_derive_initial_states`."""
    final_state = struct(col("tail") - col("head"), "group_no", "if_busy")
    return (
        old.where("piece > 0")
        .unionByName(new)
        .where(isnull("category_no"))
        .groupBy(*_CHUNK_KEYS, "item", "number", final_state)
        .count()
        .where("count = 1")
        .select(*_CHAT_KEY)
        .distinct()
    )


def _trace(
    chunks: DataFrame, start: DataFrame, group_sizes: Sequence[int]
) -> DataFrame:
    """Compute exact initial states sequentially per chat, holding only one queue per task."""
    schema = to_arrow_schema(StructType.fromDDL(_INITIAL_STATE_SCHEMA))

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dialog = _DialogState(group_sizes)
        chunk_key = {}
        initial_tail = 0
        for batch in batches:
            initial_states = []
            for row in batch.to_pylist():
                if chunk_key != (row_key := {name: row[name] for name in _CHUNK_KEYS}):
                    chunk_key = row_key
                    if chunk_key["piece"] == 1:
                        dialog = _DialogState(group_sizes)
                    else:
                        dialog.forget_labelled()
                        initial_states.append({**chunk_key, **dialog.state()})
                    initial_tail = dialog.tail
                for item in row["items"] or ():
                    if dialog.offsets.get(item, initial_tail) < initial_tail:
                        initial_states.append(
                            {**chunk_key, "item": item, "offset": dialog.offsets[item]}
                        )
                dialog.hear(row)
            yield pa.RecordBatch.from_pylist(initial_states, schema)

    turns = _union_all(chunks.drop("sent_at"), start).repartition(*_CHAT_KEY)
    exact_states = turns.sortWithinPartitions(*_CHUNK_KEYS, "message_id").mapInArrow(
        replay_partition, _INITIAL_STATE_SCHEMA
    )
    return _union_all(start, exact_states)


def _replay_chunks(
    chunks: DataFrame, initial_states: DataFrame, group_sizes: Sequence[int]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_RESULT_SCHEMA))

    def replay(chunk: pa.Table) -> pa.Table:
        rows = chunk.sort_by("message_id", null_placement="at_start").to_pylist()
        return pa.Table.from_pylist(list(_replay_chunk(rows, group_sizes)), schema)

    grouped = _union_all(chunks, initial_states).groupBy(*_CHUNK_KEYS)
    return write_work_table(grouped.applyInArrow(replay, _CHUNK_RESULT_SCHEMA))


def _replay_chunk(rows: list[dict], group_sizes: Sequence[int]) -> Iterator[dict]:
    dialog = _DialogState(group_sizes)
    chunk_key = {name: rows[0][name] for name in _CHUNK_KEYS}
    n_queued, answers = 0, []
    for row in rows:
        queued, label = dialog.hear(row)
        for item in queued:
            yield {
                **chunk_key,
                "item": item,
                "offset": dialog.offsets[item],
                "number": n_queued,
            }
            n_queued += 1
        if label:
            yield {
                **chunk_key,
                **label,
                "message_id": row["message_id"],
                "sent_at": row["sent_at"],
            }
        if row["answer"]:
            answers.append((row["answer"], n_queued))
    initial_groups = [None, *range(1, len(group_sizes) + 1)]
    yield {
        **chunk_key,
        **dialog.state(),
        "message_id": rows[-1]["message_id"],
        "n_queued": n_queued,
        "if_busy": [
            _simulate_nonempty_queue(answers, _DialogState(group_sizes, group=group))
            for group in initial_groups
        ],
    }


def _simulate_nonempty_queue(
    answers: Iterable[tuple[int, int]], dialog: _DialogState
) -> dict:
    """Return a chunk's transition for a never-empty queue and the initial queue size it needs."""
    n_needed = 0
    for answer, n_queued in answers:
        n_needed = max(n_needed, dialog.head + 1 - n_queued)
        dialog.answer(answer)
    return {"n_needed": n_needed, "n_labels": dialog.head, "group_no": dialog.group}


def _explode_items(turns: DataFrame) -> DataFrame:
    return turns.withColumn("item", explode("items"))


def _union_all(*parts: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


@dataclass
class _DialogState:
    """State machine for one chat. An item is pending if its latest offset is at or after `head`."""

    group_sizes: Sequence[int]
    head: int = 0
    tail: int = 0
    group: int | None = None
    offsets: dict[str, int] = field(default_factory=dict)

    def hear(self, row: dict) -> tuple[list[str], dict | None]:
        """Apply a turn or initial-state row. Return the enqueued items and any completed label."""
        queued = []
        if row["tail"] is not None:
            self.head, self.tail, self.group = row["head"], row["tail"], row["group_no"]
        if row["item"] is not None:
            self.offsets[row["item"]] = row["offset"]
        for item in row["items"] or ():
            if self.offsets.get(item, self.head - 1) < self.head:
                self.offsets[item], self.tail = self.tail, self.tail + 1
                queued.append(item)
        is_answer = row["answer"] and self.head < self.tail
        return queued, self.answer(row["answer"]) if is_answer else None

    def answer(self, answer: int) -> dict | None:
        if self.group is None:
            self.group = answer if answer <= len(self.group_sizes) else None
        elif answer <= self.group_sizes[self.group - 1]:
            label = {"offset": self.head, "group_no": self.group, "category_no": answer}
            self.head, self.group = self.head + 1, None
            return label
        return None

    def forget_labelled(self) -> None:
        if len(self.offsets) > 2 * (self.tail - self.head):
            self.offsets = {
                item: offset
                for item, offset in self.offsets.items()
                if offset >= self.head
            }

    def state(self) -> dict:
        return {"head": self.head, "tail": self.tail, "group_no": self.group}
