"""Tests for refresh plans and the CLI."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from scanledger.cli import build_parser, main
from scanledger.jobs import discover_jobs
from scanledger.marts.holds import hold_dashboard
from scanledger.plans.dashboards import backlog_dashboard, derived_views_refresh
from scanledger.plans.marts import exit_code, refresh_all_marts
from scanledger.reports.organisations import organisation_hold_rating
from scanledger.specs import load_spec_sql
from tests.support import brute_force
from tests.support.tables import at, to_multiset, run_sql


def block(target, table_name):
    """Make a table's load fail, by putting something else in its place."""
    Path(target, table_name, "something else").mkdir(parents=True)


@pytest.mark.parametrize("failed, code", [(0, 0), (1, 1), (6, 1), (7, 2), (10, 2)])
def test_exit_code_distinguishes_partial_failure_from_outage(failed, code):
    assert exit_code([False] * failed + [True] * (10 - failed)) == code


def test_failed_mart_does_not_block_other_marts(spark, datasets, warehouse, tmp_path):
    block(warehouse.folder, "workload_summary")
    arguments = f"""
        refresh_all_marts --data {datasets["sample"]} --target {warehouse.folder}
        --as-of 2026-07-01T12:00+03:00 --days primary_conclusions=1 --output {tmp_path}/outcomes
    """
    assert main(arguments.split(), spark) == 1
    outcomes_df = spark.read.parquet(f"{tmp_path}/outcomes")
    assert to_multiset(outcomes_df.filter("NOT succeeded")) == to_multiset(
        [("workload_summary", False, None)]
    )
    assert outcomes_df.filter("row_count > 0").count() == 11
    partitions = warehouse.dated("primary_conclusions", "doc_date").partitions()
    assert partitions == {"2026-06-30", "2026-07-01"}


def test_missing_sources_return_outage_exit_code(spark, tmp_path):
    assert main(["refresh_all_marts", "--data", f"{tmp_path}/nowhere"], spark) == 2


def test_rejects_refresh_window_for_unknown_mart(spark, datasets):
    with pytest.raises(ValueError, match="workload has no window"):
        refresh_all_marts(spark, datasets["empty"], days={"workload": 3})


def test_derived_tables_are_built_from_stored_tables(spark, datasets, warehouse):
    outcomes = derived_views_refresh(
        spark, datasets["sample"], target=warehouse.folder
    ).collect()
    assert all(outcome.succeeded for outcome in outcomes)

    rating_df = warehouse.whole("organisation_hold_rating").read()
    assert to_multiset(rating_df) == to_multiset(
        organisation_hold_rating(spark, datasets["sample"])
    )
    feedback_df = warehouse.whole("weekly_feedback").read()
    assert to_multiset(feedback_df) == to_multiset(
        run_sql(datasets["sample"], load_spec_sql("appeal_feedback"))[1]
    )
    held_studies_df = warehouse.whole("held_studies").read()
    assert to_multiset(held_studies_df) == to_multiset(
        hold_dashboard(spark, datasets["sample"])
    )


def test_dashboard_matches_snapshot_excluding_trauma_labels(spark, datasets):
    data_dir = datasets["sample"]
    labels = {entry[0]: entry[1:3] for entry in brute_force.defect_register(data_dir)}
    backlog = [
        row[0] for row in run_sql(data_dir, load_spec_sql("backlog_snapshot"))[1]
    ]
    dashboard_df = backlog_dashboard(spark, data_dir)
    assert to_multiset(
        dashboard_df.select("accession_number", "defect_group", "version_rank")
    ) == to_multiset(
        (study, labels.get(study, [None])[0], 1)
        for study in backlog
        if labels.get(study) != (4, 1)
    )
    assert (
        dashboard_df.filter("trauma_probability_pct BETWEEN 0.1 AND 100").count()
        > len(backlog) / 2
    )


def test_job_parameters_map_to_cli_options():
    def parse_options(command_line):
        options = vars(
            build_parser().parse_args([*command_line.split(), "--data", "tables"])
        )
        return {name: options[name] for name in options.keys() - {"job", "data"}}

    assert parse_options(
        "equipment_summary --period 2026-01-01 2026-01-31 --utc-offset 5.5"
    ) == {
        "period": [date(2026, 1, 1), date(2026, 1, 31)],
        "utc_offset": timedelta(hours=5.5),
    }
    assert parse_options("equipment_load_marts --overrides A=CT,B=XR") == {
        "overrides": {"A": "CT", "B": "XR"}
    }
    assert parse_options('backlog_by_reason --exempt 5 --menu {"Lost":["here"]}') == {
        "exempt": [5],
        "menu": {"Lost": ["here"]},
    }
    assert parse_options(
        "upload_watch_stream --follow --every 30 --since 2026-06-01"
    ) == {
        "follow": True,
        "every": timedelta(seconds=30),
        "since": at("2026-06-01"),
    }


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    usage = build_parser().format_help()
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
