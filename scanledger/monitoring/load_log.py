"""Analysis of the upstream load log, which records when the source tables were refreshed.

Use it to schedule a mart at a time of day when new data is available.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    datediff,
    desc,
    format_string,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from scanledger.functions.numbers import rounded_ratio
from scanledger.functions.parsing import parse_plain_time
from scanledger.functions.times import instant, time_slot
from scanledger.operators.shaping import create_values_df, with_load_metadata
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.loads import append_log
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.landed import feed, parse_json_lines
from scanledger.sources.tables import read_table

MAIN_SOURCES = ("exams", "conclusions", "trauma", "hold")
PROFILED_SOURCES = (*MAIN_SOURCES, "queue", "task")

SLOT_MINUTES = 20
TOP_SLOTS = 3
COPY_RETENTION = timedelta(days=15)

LOAD_LINE_SCHEMA = "struct<entity: string, event_type: string, loaded: string>"


def parse_load_events(landed_files: DataFrame) -> DataFrame:
    """Parse the load log into `entity`, `event_type` and `loaded`, dropping malformed lines."""
    loaded_at = parse_plain_time("record.loaded").alias("loaded")
    return (
        parse_json_lines(feed(landed_files, "load_log"), LOAD_LINE_SCHEMA)
        .select("record.entity", "record.event_type", loaded_at)
        .dropna(subset=["entity", "loaded"])
    )


def count_by_slot(events: DataFrame, run: Run) -> DataFrame:
    """Count loads per entity and local `time_slot` across all days, with first and last times."""
    slot = time_slot(run.local_time("loaded"), SLOT_MINUTES)
    return events.groupBy("entity", slot.alias("time_slot")).agg(
        count("*").alias("load_count"),
        F.min("loaded").alias("first_loaded"),
        F.max("loaded").alias("last_loaded"),
    )


def profile_loads(events: DataFrame, run: Run) -> DataFrame:
    """Compute loads per day and peak slots for each entity. Expected sources always get a row."""
    label = format_string("%s (%d)", "time_slot", "load_count").alias("label")
    ranked_slots = sort_array(collect_list(struct(-col("load_count"), label)))
    profiles = (
        count_by_slot(events, run)
        .groupBy("entity")
        .agg(
            F.sum("load_count").alias("total_events"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            array_join(F.slice(ranked_slots["label"], 1, TOP_SLOTS), ", ").alias(
                "top_slots"
            ),
        )
    )
    days_span = (
        datediff(run.local_day("last_loaded"), run.local_day("first_loaded")) + 1
    )
    expected_sources = create_values_df(events.sparkSession, "entity", PROFILED_SOURCES)
    return profiles.join(expected_sources, "entity", "full").select(
        "entity",
        zeroifnull("total_events").alias("total_events"),
        "first_loaded",
        "last_loaded",
        days_span.alias("days_span"),
        rounded_ratio("total_events", days_span, 2).alias("avg_per_day"),
        "top_slots",
    )


def refresh_profile(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, days: int = 30
) -> DataFrame:
    """Profile how often and at what times each upstream table was loaded in the last `days`."""
    events = parse_load_events(read_table(spark, data_dir, "landed_files"))
    is_recent = col("loaded") >= instant(run.as_of - timedelta(days=days))
    return profile_loads(events.filter(is_recent), run)


def load_peak_slots(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count all upstream loads by time of day and flag each table's peak slot."""
    slots = count_by_slot(
        parse_load_events(read_table(spark, data_dir, "landed_files")), run
    )
    rank_window = Window.partitionBy("entity").orderBy(desc("load_count"), "time_slot")
    is_peak = row_number().over(rank_window) == 1
    return slots.select("entity", "time_slot", "load_count", is_peak.alias("is_peak"))


def load_log_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    catch_up_days: Sequence[int] = (7,),
) -> DataFrame:
    """Maintain a deduplicated copy of the main sources' load events with 15-day retention.

    Runs scheduled `catch_up_days` ago are backfilled first. This is safe if they already ran.
    """
    events = parse_load_events(read_table(spark, data_dir, "landed_files"))
    events = events.filter(col("entity").isin(*MAIN_SOURCES)).select("entity", "loaded")
    target_table = Warehouse(spark, target).whole("load_log_copy")
    for days in sorted({*catch_up_days, 0}, reverse=True):
        scheduled_run = replace(run, as_of=run.as_of - timedelta(days=days))
        append_log(target_table, events, "loaded", scheduled_run, COPY_RETENTION)
    return target_table.read(with_load_metadata(events, run).schema)
