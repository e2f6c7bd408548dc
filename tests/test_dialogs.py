"""Test that chunked dialog replay produces the same labels as sequential replay."""

import random

import pytest

from scanledger.operators import dialogs
from scanledger.operators.dialogs import replay_dialogs
from tests.support.costs import measured
from tests.support.tables import at, to_multiset, make_df

MENU = [3, 3, 4, 2]
SENT = at("2026-06-30")
TURNS_SCHEMA = "chat_id long, message_id long, sent_at timestamp_ntz, items array<string>, answer int"


def make_chat_turns(chat_id, n_turns, mention_probability, n_items):
    """Yield synthetic turns, each with either random item mentions or a random answer."""
    rng = random.Random(chat_id)
    for message_id in range(n_turns):
        if rng.random() < mention_probability:
            yield chat_id, message_id, SENT, [
                str(rng.randrange(n_items)) for _ in range(2)
            ], None
        else:
            yield chat_id, message_id, SENT, [], rng.randint(1, 5)


def label_turns_sequentially(turns):
    queues, groups, labels = {}, {}, []
    for chat_id, message_id, _, items, answer in turns:
        queue = queues[chat_id] = list(dict.fromkeys(queues.get(chat_id, []) + items))
        if queue and answer and chat_id not in groups:
            groups.update({chat_id: answer} if answer <= len(MENU) else {})
        elif queue and answer and answer <= MENU[groups[chat_id] - 1]:
            labels.append(
                (message_id, chat_id, queue.pop(0), groups.pop(chat_id), answer, SENT)
            )
    return labels


@pytest.fixture
def never_traced(monkeypatch):
    monkeypatch.setattr(
        dialogs, "_trace", lambda *_: pytest.fail("a chat was read in order")
    )


def test_draining_and_backlogged_chats_converge_in_three_passes(spark, never_traced):
    turns = [
        *make_chat_turns(1, 900, 0.05, 10**9),
        *make_chat_turns(2, 900, 0.5, 10**9),
        *make_chat_turns(3, 20, 0.3, 5),
    ]
    replay = replay_dialogs(
        make_df(spark, TURNS_SCHEMA, turns), MENU, piece_size=100, max_passes=3
    )
    assert to_multiset(replay.labels) == to_multiset(label_turns_sequentially(turns))


def test_backlogged_chat_with_duplicate_mentions_converges(spark, never_traced):
    turns = list(make_chat_turns(4, 3000, 0.4, 3000))
    replay = replay_dialogs(make_df(spark, TURNS_SCHEMA, turns), MENU, piece_size=100)
    assert to_multiset(replay.labels) == to_multiset(label_turns_sequentially(turns))


@pytest.mark.parametrize("max_passes", [1, 2, 99])
def test_resumed_replay_matches_full_replay_for_any_max_passes(spark, max_passes):
    turns = [
        *make_chat_turns(5, 400, 0.3, 12),
        *make_chat_turns(6, 400, 0.15, 10**9),
        *make_chat_turns(7, 400, 0.5, 200),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, turns)
    initial = replay_dialogs(turns_df.filter("message_id < 210"), MENU)
    resumed = replay_dialogs(
        turns_df, MENU, *initial[1:], piece_size=50, max_passes=max_passes
    )
    assert to_multiset(initial.labels) + to_multiset(resumed.labels) == to_multiset(
        label_turns_sequentially(turns)
    )
    full_replay = replay_dialogs(turns_df, MENU)
    assert to_multiset(resumed.states) == to_multiset(full_replay.states)
    assert to_multiset(initial.queued) + to_multiset(resumed.queued) == to_multiset(
        full_replay.queued
    )


def test_backlogged_chat_avoids_task_skew_and_queue_copies(cluster, tmp_path):
    cluster.conf.set("spark.sql.shuffle.partitions", 16)
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns = list(make_chat_turns(8, 6000, 0.5, 10**9))
    with measured(cluster, tmp_path) as metrics:
        labels = to_multiset(
            replay_dialogs(
                make_df(cluster, TURNS_SCHEMA, turns), MENU, piece_size=100
            ).labels
        )
    assert labels == to_multiset(label_turns_sequentially(turns))
    assert metrics["largest"] < len(turns) / 3
    assert metrics["wrote"] < 4 * len(turns)
