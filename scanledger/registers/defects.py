"""Defect reasons for blocked studies, reported by staff through a chat bot.

Staff send study numbers, then select a reason from the bot's menu.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from scanledger.functions.text import is_non_empty, study_number_tokens, trim_space
from scanledger.operators.dialogs import ReplayResult, replay_dialogs
from scanledger.operators.ranking import first_per_key
from scanledger.sources.tables import read_table

# Bot menu: group -> categories. Both are numbered from 1 in the order listed.
Menu = Mapping[str, Sequence[str]]

TRAUMA = "trauma"
MENU: Menu = {
    "Stuck at centre": ("assigned", "described", "other"),
    "Stuck in IT": ("not listed", "cannot be taken", "other"),
    "Stuck at clinic": ("re-shot", "no images", "hold", "other"),
    "Other": (TRAUMA, "other"),
}

# The suffix that identifies bot messages, and the markup that identifies system notifications.
BOT_TAG = "#bot"
SYSTEM_MARKUP = r"\[USER=[0-9]+\]|\[/USER\]"

LABEL_ORDER = ("entered_at", "message_id")
REGISTER_COLUMNS = ("accession_number", "group_no", "category_no", *LABEL_ORDER)


def filter_human_messages(messages: DataFrame) -> DataFrame:
    """Trim message text and drop empty, bot and system messages. Supports streaming DataFrames."""
    text = col("message_text")
    return messages.withColumn("message_text", trim_space(text)).filter(
        is_non_empty(text) & ~text.endswith(BOT_TAG) & ~text.rlike(SYSTEM_MARKUP)
    )


def replay_chats(
    messages: DataFrame,
    states: DataFrame | None = None,
    queued_items: DataFrame | None = None,
    menu: Menu = MENU,
) -> ReplayResult:
    """Replay each chat to extract its labels, resuming from `states` and `queued_items` if given.

    Messages with no study number or menu answer cannot change dialog state and are dropped first.
    """
    text = col("message_text")
    turns = (
        filter_human_messages(messages)
        .select(
            "chat_id",
            "message_id",
            "sent_at",
            study_number_tokens(text).alias("items"),
            when(text.rlike(r"\A[1-9]\z"), text.try_cast("int")).alias("answer"),
        )
        .filter(isnotnull("answer") | (size("items") > 0))
    )
    replay = replay_dialogs(turns, list(map(len, menu.values())), states, queued_items)
    column_renames = {"item": "accession_number", "sent_at": "entered_at"}
    return replay._replace(labels=replay.labels.withColumnsRenamed(column_renames))


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the register rows: the latest label for each study across all chats."""
    latest_labels = first_per_key(
        labels, ["accession_number"], [desc(name) for name in LABEL_ORDER]
    )
    return latest_labels.select(*REGISTER_COLUMNS)


def with_menu_names(labels: DataFrame, menu: Menu = MENU) -> DataFrame:
    """Add the menu names of each label's group (`reason`) and `category`."""
    categories = lit([list(names) for names in menu.values()])
    return labels.withColumns(
        {
            "reason": try_element_at(lit(list(menu)), "group_no"),
            "category": try_element_at(
                try_element_at(categories, "group_no"), "category_no"
            ),
        }
    )


def chat_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the study numbers from each chat message, in order of appearance."""
    tokens = posexplode(study_number_tokens("message_text")).alias("index", "token")
    return (
        read_table(spark, data_dir, "chat_messages")
        .select("message_id", tokens)
        .select("message_id", (col("index") + 1).alias("token_no"), "token")
        .distinct()
    )


def defect_labels(
    spark: SparkSession, data_dir: str, *, menu: Menu = MENU
) -> DataFrame:
    """Replay all chats and return every label produced by a completed dialog."""
    return replay_chats(read_table(spark, data_dir, "chat_messages"), menu=menu).labels


def defect_reasons(
    spark: SparkSession, data_dir: str, *, menu: Menu = MENU
) -> DataFrame:
    """Return each labelled study's latest reason and category, decoded to their menu names."""
    return with_menu_names(
        get_latest_labels(defect_labels(spark, data_dir, menu=menu)), menu
    )
