"""Refresh plans for derived tables, which must be rebuilt after their upstream tables load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanledger.marts.backlog import backlog_snapshot, build_backlog_view
from scanledger.marts.holds import summarise_holds
from scanledger.marts.mirrors import Derivation, clean_mirror, rebuild_derived
from scanledger.models.risk import TRAUMA_LOOKUP, trauma_probability_model
from scanledger.plans.marts import Outcome, load_results_to_df, run_loads
from scanledger.registers.crm_registers import appeals_register, count_feedback
from scanledger.registers.defects import MENU, Menu
from scanledger.registers.reshoots import registry_table, reshoot_registry
from scanledger.reports.organisations import rank_organisations_by_hold_rate
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sinks.warehouse import Warehouse
from scanledger.sources.tables import read_table
from scanledger.streaming.chats import defect_register_stream


def reshoot_derivations(data_dir: str, run: Run) -> dict[str, Derivation]:
    """Return the derivations that depend on the re-shoot registry, keyed by table name."""

    def read_sources(warehouse: Warehouse) -> list[DataFrame]:
        exams_df = read_table(warehouse.spark, data_dir, "exams")
        return [
            exams_df,
            warehouse.whole("hold_mirror").read(),
            registry_table(warehouse).read(),
        ]

    return {
        "held_studies": lambda warehouse: summarise_holds(
            *read_sources(warehouse), warehouse.whole("queue_mirror").read(), run
        ),
        "organisation_hold_rating": lambda warehouse: rank_organisations_by_hold_rate(
            *read_sources(warehouse), run
        ),
    }


def feedback_and_rating_derivations(data_dir: str, run: Run) -> dict[str, Derivation]:
    """Return the rating and feedback derivations, keyed by table name."""
    return {
        **reshoot_derivations(data_dir, run),
        "weekly_feedback": lambda warehouse: count_feedback(
            warehouse.whole("appeals_register").read()
        ),
    }


def derived_views_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load the mirrors, re-shoots and appeals, then rebuild the rating and feedback tables.

    If any of the three loads fails, the derived tables keep their last consistent state and are
    reported as failed. Returns one result row per table.
    """
    warehouse = Warehouse(spark, target)
    target = warehouse.folder
    loads = {
        "clean_mirror": partial(clean_mirror, spark, data_dir, target=target),
        "reshoot_registry": partial(reshoot_registry, spark, data_dir, target=target),
        "appeals_register": partial(
            appeals_register, spark, data_dir, target=target, run=run
        ),
    }
    rebuilds = {
        name: partial(rebuild_derived, warehouse, name, derive)
        for name, derive in feedback_and_rating_derivations(data_dir, run).items()
    }
    results = run_loads(spark, loads)
    if all(result.succeeded for result in results):
        results += run_loads(spark, rebuilds)
    else:
        results += [Outcome(name, False, None) for name in rebuilds]
    return load_results_to_df(spark, results)


def backlog_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    menu: Menu = MENU,
    drop_all_defects: bool = False,
    skip_trauma_model: bool = False,
) -> DataFrame:
    """Refresh the snapshots, defect register and trauma model, then build the backlog view.

    Each study includes a human-readable reason for its delay and, unless `skip_trauma_model` is
    set, its trauma probability.
    """
    warehouse = Warehouse(spark, target)
    backlog_snapshot(spark, data_dir, target=warehouse.folder, run=run)
    defects_df = defect_register_stream(
        spark, data_dir, target=warehouse.folder, menu=menu
    )
    trauma_rates_df = None
    if not skip_trauma_model:
        trauma_probability_model(spark, data_dir, target=warehouse.folder, run=run)
        trauma_rates_df = warehouse.whole(TRAUMA_LOOKUP).read()
    snapshots_df = warehouse.by_run("backlog_snapshot").read()
    return build_backlog_view(
        snapshots_df, trauma_rates_df, defects_df, drop_all_defects, menu
    )
