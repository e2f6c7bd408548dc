"""The scheduled refresh of all marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scanledger.marts.ai_reports import refresh_reports
from scanledger.marts.ai_usage import ai_model_usage, ai_usage
from scanledger.marts.backlog import backlog_snapshot
from scanledger.marts.benefits import benefit_cohort
from scanledger.marts.centre import centre_daily_counts, primary_conclusions
from scanledger.marts.inpatient import inpatient_fact
from scanledger.marts.mirrors import clean_mirror
from scanledger.marts.oncology import oncology_referrals
from scanledger.marts.turnaround import overdue_studies
from scanledger.marts.workload import workload_summary
from scanledger.registers.crm_registers import dismissals_register
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# The marts that reload a trailing window, whose length in days can be set per run.
WINDOWED_MARTS = (
    workload_summary,
    centre_daily_counts,
    primary_conclusions,
    benefit_cohort,
    inpatient_fact,
    overdue_studies,
    ai_usage,
    ai_model_usage,
)
UNWINDOWED_MARTS = (oncology_referrals, backlog_snapshot, dismissals_register)

# The marts that read the parsed AI reports.
REPORT_DEPENDENT_MARTS = (
    workload_summary,
    centre_daily_counts,
    benefit_cohort,
    ai_usage,
)

# When this many of the marts fail, the cause is shared and the whole run is worth repeating.
OUTAGE_PERCENT = 70

# Loads one table and returns it as stored.
Load = Callable[[], DataFrame]


class Outcome(NamedTuple):
    mart: str
    succeeded: bool
    row_count: int | None


def run_loads(
    spark: SparkSession, loads: Mapping[str, Load], at_once: int = 4
) -> list[Outcome]:
    """Run independent loads, `at_once` at a time to keep the cluster busy. None stops another."""

    def attempt(name: str) -> Outcome:
        try:
            return Outcome(name, True, loads[name]().count())
        except Exception:
            log.exception("%s failed", name)
            return Outcome(name, False, None)

    with ThreadPoolExecutor(at_once) as pool:
        started = [
            pool.submit(inheritable_thread_target(spark)(attempt), name)
            for name in loads
        ]
        return [load.result() for load in started]


def load_results_to_df(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    rows = pa.Table.from_pylist([outcome._asdict() for outcome in outcomes])
    return spark.createDataFrame(rows, "mart string, succeeded boolean, row_count long")


def exit_code(succeeded: Sequence[bool]) -> int:
    """0 if every load succeeded, 2 for an outage, and 1 if only some failed."""
    failed = sum(not outcome for outcome in succeeded)
    if not failed:
        return 0
    return 2 if failed * 100 >= OUTAGE_PERCENT * len(succeeded) else 1


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    days: Mapping[str, int] | None = None,
    at_once: int = 4,
) -> DataFrame:
    """Refresh every mart by its own load rule, and report each one's outcome and stored rows.

    `days` overrides window lengths by mart name. The two AI marts audit all their keys for
    repeats after loading. Every load can be repeated, so the same call finishes a stopped run.

    New AI reports are parsed once for all marts. If that fails, so do the marts that read them.
    """
    warehouse = Warehouse(spark, target)
    target = warehouse.folder
    loads = {
        job.__name__: partial(job, spark, data_dir, target=target, run=run)
        for job in (*WINDOWED_MARTS, *UNWINDOWED_MARTS)
    }
    loads["clean_mirror"] = partial(clean_mirror, spark, data_dir, target=target)
    windowed = [job.__name__ for job in WINDOWED_MARTS]
    for name, length in (days or {}).items():
        if name not in windowed:
            raise ValueError(
                f"{name} has no window; those with one are {', '.join(windowed)}"
            )
        loads[name] = partial(loads[name], days=length)
    for job in (ai_usage, ai_model_usage):
        loads[job.__name__] = partial(loads[job.__name__], full_audit=True)

    with ThreadPoolExecutor(1) as pool:
        refresh = inheritable_thread_target(spark)(refresh_reports)
        parsing = pool.submit(refresh, warehouse, data_dir)

        def after_parsing(load: Callable[..., DataFrame]) -> DataFrame:
            parsing.result()
            return load(stored_reports=True)

        for job in REPORT_DEPENDENT_MARTS:
            loads[job.__name__] = partial(after_parsing, loads[job.__name__])
        return load_results_to_df(spark, run_loads(spark, loads, at_once))
