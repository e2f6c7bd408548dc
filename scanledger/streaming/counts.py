"""Incremental counts over time that stay exact with late or duplicate rows.

Spark's built-in deduplication needs either a watermark, which drops late rows, or unbounded state.
Instead, distinct rows are stored in a sorted ledger table, where each batch looks up only its own
keys. A batch's changes to the counts are stored once as deltas, and each day in the mart is the
sum of its deltas. Days are never recomputed from the source rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, isnotnull, lit, when

from scanledger.functions.times import EPOCH, floor_time, instant, seconds_between
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.marts.viewer import is_active, is_passive
from scanledger.operators.merging import find_new_rows
from scanledger.operators.shaping import create_empty_df
from scanledger.run import DEFAULT_RUN, Run
from scanledger.session import write_work_table
from scanledger.sinks.loads import compact, insert_missing, lookup_by_keys, replace_days
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import SIGNED_AT, stream_table
from scanledger.streaming.runner import batch_name, run_stream

ACTIVITY_WINDOW = timedelta(minutes=20)
REFRESH_INTERVAL = timedelta(hours=1)

# Identifies the batch that wrote a ledger row or delta. Null for deltas summed by compaction.
_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class IncrementalCountSpec:
    """Defines a count over distinct rows that can be maintained by adding deltas.

    Attributes:
        count: the function that aggregates rows into counts.
        day: the date column that partitions the counts.
        measures: the columns that `count` computes. Its other columns are the grouping keys.
        unit: the key columns shared by rows that affect how each other is counted. The ledger
            is sorted by the first, which should be a string or an integer that increases over time.
    """

    count: Callable[[DataFrame], DataFrame]
    day: str
    measures: Sequence[str]
    unit: Sequence[str]

    def total(self, counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.measures)
        return counts.groupBy(*counts.drop(*self.measures).columns).agg(*sums)

    def delta(self, existing: DataFrame, new: DataFrame) -> DataFrame:
        """Return the count deltas for `new` rows, given `existing` rows with the same `unit` keys."""
        negated = self.count(existing).withColumns(
            {name: -col(name) for name in self.measures}
        )
        deltas = self.total(self.count(existing.unionByName(new)).unionByName(negated))
        return deltas.filter(" OR ".join(f"{name} != 0" for name in self.measures))


def maintain_count_mart(
    facts: DataFrame,
    spec: IncrementalCountSpec,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally count the distinct rows of the `facts` stream into mart `name`, using `spec`.

    Retries are idempotent: a retried batch ignores the rows its earlier attempt wrote, so it
    computes the same deltas and inserts only the missing ones.
    """
    ledger = warehouse.sorted(f"{name}_ledger", spec.unit[0])
    deltas = warehouse.dated(f"{name}_deltas", spec.day, "month")
    mart = warehouse.dated(name, spec.day)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_tag = lit(batch_name(batch, batch_id))
        incoming = write_work_table(
            batch.distinct().withColumn(_BATCH_COLUMN, batch_tag)
        )
        stored = write_work_table(
            lookup_by_keys(ledger, incoming, spec.unit, incoming.schema)
        )
        ledger.append(find_new_rows(incoming, stored, batch.columns))

        existing = stored.filter(col(_BATCH_COLUMN) != batch_tag)
        delta = spec.delta(existing, find_new_rows(incoming, existing, batch.columns))
        delta = write_work_table(delta.withColumn(_BATCH_COLUMN, batch_tag))

        def sum_prior_deltas(df: DataFrame) -> DataFrame:
            return spec.total(
                df.withColumn(
                    _BATCH_COLUMN, when(col(_BATCH_COLUMN) == batch_tag, batch_tag)
                )
            )

        insert_missing(
            deltas, delta, delta.drop(*spec.measures).columns, sum_prior_deltas
        )
        replace_days(
            mart, spec.total(deltas.rows_near(delta, delta.schema).drop(_BATCH_COLUMN))
        )
        compact(ledger, ledger.partitions_of(incoming))

    run_stream(facts, process_batch, warehouse.progress_folder(name), every)
    return mart.read(spec.count(create_empty_df(warehouse.spark, facts.schema)).schema)


def count_activity(events: DataFrame) -> DataFrame:
    """Count total, active and passive viewer events per window and series tag."""
    window_start = floor_time("opened_at", ACTIVITY_WINDOW).alias("window_start")
    return events.groupBy("event_day", window_start, "modality").agg(
        F.count("*").alias("event_count"),
        count_if(is_active()).alias("active_count"),
        count_if(is_passive()).alias("passive_count"),
    )


def count_arrivals(arrivals: DataFrame) -> DataFrame:
    """Count studies with and without an on-time conclusion per conduct day and modality."""
    return (
        arrivals.groupBy("conduct_day", "device_type", *STUDY_KEY)
        .agg(bool_or("on_time").alias("on_time"))
        .groupBy("conduct_day", "device_type")
        .agg(
            count_if("on_time").alias("cnt"),
            count_if(~col("on_time")).alias("late_cnt"),
        )
    )


def viewer_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    follow: bool = False,
    every: timedelta = ACTIVITY_WINDOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the viewer log and count activity per series tag in 20-minute windows."""
    events = (
        stream_table(spark, data_dir, "viewer_log", files_per_batch)
        .filter(isnotnull("opened_at"))
        .select(
            seconds_between(instant(EPOCH), "opened_at").alias("second"),
            col("opened_at").cast("date").alias("event_day"),
            "*",
        )
    )
    measures = ("event_count", "active_count", "passive_count")
    spec = IncrementalCountSpec(
        count_activity, "event_day", measures, unit=events.columns
    )
    warehouse = Warehouse(spark, target)
    trigger_interval = every if follow else None
    return maintain_count_mart(
        events, spec, warehouse, "viewer_activity", trigger_interval
    ).drop("event_day")


def late_data_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: int = 20,
    follow: bool = False,
    every: timedelta = REFRESH_INTERVAL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream conclusions and count studies per conduct day, with a lateness cutoff of `days`.

    A mart that reloads only a trailing window of this length would miss conclusions signed after
    the cutoff. Those studies are counted separately to show how much such a window would miss.
    """
    conduct_day = run.local_day("conduct_date")
    arrivals = (
        filter_study_rows(stream_table(spark, data_dir, "conclusions", files_per_batch))
        .filter(isnotnull("conduct_date") & isnotnull(SIGNED_AT))
        .select(
            conduct_day.alias("conduct_day"),
            "device_type",
            *STUDY_KEY,
            (datediff(run.local_day(SIGNED_AT), conduct_day) <= days).alias("on_time"),
        )
    )
    spec = IncrementalCountSpec(
        count_arrivals, "conduct_day", ("cnt", "late_cnt"), [*STUDY_KEY, "conduct_day"]
    )
    warehouse = Warehouse(spark, target)
    trigger_interval = every if follow else None
    return maintain_count_mart(
        arrivals, spec, warehouse, "daily_studies", trigger_interval
    )
