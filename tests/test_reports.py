"""Tests for the tables, exports and logs written by reports and registers. Inputs are synthetic."""

import logging
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from scanledger.monitoring.freshness import source_health
from scanledger.registers.crm_registers import appeals_register
from scanledger.registers.daily_flow import daily_flow, flow_upsert_plan
from scanledger.registers.reshoots import reshoot_registry
from scanledger.registers.tickets import support_tickets
from scanledger.reports.commentary import generate_commentary, doctor_commentary
from scanledger.reports.equipment import (
    INPATIENT_DEVICE_KEYS,
    OUTPATIENT_DEVICE_KEYS,
    equipment_hours_matrix,
)
from scanledger.reports.equipment_export import equipment_report_export
from scanledger.reports.reading_time import reading_time_sample_report
from scanledger.reports.scorecards import (
    ROSTER_RUN,
    SOURCES,
    doctor_scorecard_text,
    compute_doctor_scorecards,
)
from scanledger.run import Run
from scanledger.sources.tables import read_tables
from scanledger.specs import load_spec_sql
from tests.support.awkward import generate_edge_case_tables
from tests.support.examples import make_exam
from tests.support.tables import (
    at,
    to_multiset,
    exported,
    landed,
    run_sql,
    workbook,
    write_tables,
)


@pytest.fixture
def roster(deliver):
    """Write four roster rows for one doctor (2,000 work units, 170 planned hours), varying hours worked."""
    base_row = {
        "record_type": "roster",
        "medical_employee_id": 1,
        "sick": 0,
        "monthly_hours": 170.0,
    }
    return deliver(
        staff=[
            {
                **base_row,
                "fio": "Made Up",
                "recipient_id": recipient_id,
                "done_hours": hours,
            }
            for recipient_id, hours in enumerate([85.0, 136.0, 170.0, 0.0], start=1)
        ],
        conclusions=[
            {
                "accession_number": "A",
                "assessment_result_type_code": 1,
                "assignment_result_emp_id": 1,
                "assignment_result_doc_created_date": at("2026-06-10"),
                "diagnostic_code": "1",
            }
        ],
        tariffs=[
            {
                "diagnostic_code": "1",
                "coefficient": Decimal(2000),
                "valid_from": date.min,
            }
        ],
    )


def make_validation_grid(file_id, scraped_at, *days):
    """Build a scraped grid file in which only the validations table is populated."""
    validations = [["Date"], *([f"{day:02d}.06.2026", str(file_id)] for day in days)]
    return landed(
        file_id,
        "grids",
        {"board": "main", "tables": [[]] * 5 + [validations]},
        scraped_at,
    )


def test_sample_report_export_is_sorted_and_reconciles_with_details(
    spark, datasets, target
):
    reading_time_sample_report(spark, datasets["awkward"], target=target, size=15)
    summary = exported(target, "reading_time_sample_report")[""]
    assert [int(row["sort_position"]) for row in summary] == list(
        range(1, len(summary) + 1)
    )

    partitions = exported(target, "reading_time_sample_report_details").values()
    assert all(
        len({row["diagnostic_code"] for row in rows}) == 1 for rows in partitions
    )
    assert max(map(len, partitions)) == 15
    assert Counter(
        row["diagnostic_code"] for rows in partitions for row in rows
    ) == Counter(
        row["diagnostic_code"] for row in summary for _ in range(int(row["n_studies"]))
    )


def test_matrix_is_exported_once_per_measure(spark, deliver, target):
    device = {"ae_title": "D", "conduct_mo_name": "Clinic"}
    timestamps = [
        at(f"2026-02-03 {time_of_day}") for time_of_day in ("05:05", "05:55", "08:01")
    ]
    data_dir = deliver(
        exams=[{**device, "conduct_date": timestamp} for timestamp in timestamps]
    )
    equipment_hours_matrix(spark, data_dir, target=target)
    cells = {
        partition: (row["d02"], row["d03"])
        for partition, (row,) in exported(target, "equipment_hours_matrix").items()
    }
    assert cells == {"group=slots": ("", "2"), "group=span": ("", "4")}


def test_each_export_partition_is_sorted(spark, datasets, target):
    equipment_hours_matrix(spark, datasets["awkward"], target=target)
    for rows in exported(target, "equipment_hours_matrix").values():
        sort_keys = [(row["ae_title"], row["month_start"]) for row in rows]
        assert sort_keys == sorted(sort_keys) and len(sort_keys) > 50


def test_scorecards_are_exported_to_outbox(spark, roster, target):
    doctor_scorecard_text(spark, roster, target=target)
    rows_by_recipient = {
        row["recipient_id"]: row for row in exported(target, "scorecard_outbox")[""]
    }
    assert list(rows_by_recipient["1"].values())[2:] == (
        ["22.06.2026", "2 000,00", "3 801,00", "4 000,00", "105,24%", "52,62%"]
    )
    assert rows_by_recipient["4"]["projected_text"] == "—"


def test_commentary_uses_band_templates_without_model(spark, roster):
    rows = doctor_commentary(spark, roster).orderBy("recipient_id").collect()
    assert [row.band for row in rows] == [
        "on_track",
        "within_reach",
        "behind",
        "unknown",
    ]
    assert {row.comment_source for row in rows} == {"fixed_wording"}
    assert "1 301,00 more work units" in rows[1].comment
    assert "Hours worked: 136,00 of 170,00 (80,00%)" in rows[1].message
    assert rows[1].message.endswith(
        f"At the current pace: 2 500,00 (65,77%)\n\n{rows[1].comment}"
    )


def test_prompts_exclude_names_and_model_failures_are_logged(spark, roster, caplog):
    def echo_prompts(prompts):
        if any("incomplete" in prompt for prompt in prompts):
            raise TimeoutError
        return [f" {prompt}\n" for prompt in prompts]

    comments_df = doctor_commentary(spark, roster, model=echo_prompts, batch_size=1)
    rows = comments_df.orderBy("recipient_id").collect()
    assert [row.comment_source for row in rows] == ["model"] * 3 + ["fixed_wording"]
    assert "4 000,00" in rows[0].comment and "Made Up" not in rows[0].comment
    assert "failed on 1 prompts, for example with TimeoutError()" in caplog.text


def test_prompts_are_sent_to_model_in_batches(spark, roster):
    def echo_batch_size(prompts):
        return [str(len(prompts))] * len(prompts)

    scorecards_df = compute_doctor_scorecards(
        *read_tables(spark, roster, *SOURCES), ROSTER_RUN
    )
    comments_df = generate_commentary(
        scorecards_df, ROSTER_RUN, echo_batch_size, batch_size=3, parallel_calls=1
    )
    assert to_multiset(comments_df.select("comment")) == to_multiset(zip("3331"))


def test_equipment_export_round_trip_preserves_values_and_order(spark, deliver, target):
    names = [None, "", ' "a", b\r\n\\ ', "\n", "#x", "Я\N{GRINNING FACE}"]
    tables = generate_edge_case_tables(seed=4)
    edge_case_exams = [
        make_exam("A", "2026-06-01", ae_title=name, conduct_mu_name=name)
        for name in names
    ]
    data_dir = deliver(**tables | {"exams": tables["exams"] + edge_case_exams})
    expected = []
    for kind, device_keys in (
        ("equipment", OUTPATIENT_DEVICE_KEYS),
        ("inpatient", INPATIENT_DEVICE_KEYS),
    ):
        for grain, period_column, order_by in (
            ("daily", "work_day", "3, 1, 2"),
            ("weekly", "week_start", "1, 2, 3"),
        ):
            report = f"{kind}_hours_{grain}"
            columns = ", ".join(
                [period_column, *device_keys, "hour_slots", "hour_span"]
            )
            sql = f"SELECT {columns} FROM ({load_spec_sql(report)}) ORDER BY {order_by}, 4, 5"
            expected += [
                (report, n, *row)
                for n, row in enumerate(run_sql(data_dir, sql)[1], start=1)
            ]
    assert to_multiset(
        equipment_report_export(spark, data_dir, target=target)
    ) == to_multiset(expected)
    ae_titles = [
        row["ae_title"] for row in exported(target, "equipment_hours_daily_summary")[""]
    ]
    assert ae_titles == sorted(set(ae_titles)) and len(ae_titles) > len(names)


def test_appeals_register_logs_bad_input_and_retains_rows_on_empty_source(
    spark, datasets, deliver, target, caplog
):
    item = {
        "id": 1,
        "stageId": "Methods",
        "ufDirection": "Reading",
        "ufReceived": "2026-02-03",
    }
    pages = [
        landed(1, "appeals", {"result": {"items": [item]}}),
        landed(2, "appeals", '{"resu'),
    ]
    (appeal,) = appeals_register(
        spark, deliver(landed_files=pages), target=target
    ).collect()
    assert (appeal.received_on, appeal.note) == ("03.02.2026", "Not filled")
    assert (
        "skipped 1 unreadable pages" in caplog.text
        and "note is 100% empty" in caplog.text
    )
    assert len(exported(target, "appeals_register")[""]) == 1
    assert appeals_register(spark, datasets["empty"], target=target).collect() == [
        appeal
    ]


def test_ticket_upsert_preserves_unmatched_tickets_and_newer_versions(
    spark, tmp_path, target
):
    def upsert_tickets(file_id, **summaries):
        page = [
            {
                "key": key,
                "summary": summary,
                "createdAt": "2026-01-01T00:30:00.000+0300",
            }
            for key, summary in summaries.items()
        ]
        files = [landed(file_id, "tickets", page)]
        data_dir = write_tables(tmp_path / str(file_id), landed_files=files)
        return dict(
            row[:2] for row in support_tickets(spark, data_dir, target=target).collect()
        )

    upsert_tickets(2, a="second", b="second")
    assert upsert_tickets(3, b=None) == {"a": "second", "b": None}
    assert upsert_tickets(1, a="first", c="first") == {
        "a": "second",
        "b": None,
        "c": "first",
    }


def test_daily_flow_preserves_older_dates_and_dry_run_writes_nothing(
    spark, deliver, warehouse, caplog
):
    data_dir = deliver(landed_files=[make_validation_grid(1, "2026-06-26", 20, 25)])
    daily_flow(spark, data_dir, target=warehouse.folder, dry_run=True)
    assert not Path(warehouse.folder).exists()
    assert "1 boards lack the correction for 2026-06-30" in caplog.text

    daily_flow(spark, data_dir, target=warehouse.folder, run=Run(at("2026-06-26")))
    deliver(landed_files=[make_validation_grid(2, "2026-07-01", 20, 25, 30)])
    daily_flow(spark, data_dir, target=warehouse.folder)
    rows = warehouse.dated("daily_flow", "report_date", "month").read().collect()
    assert {row.report_date.day: row.validated for row in rows} == {20: 1, 25: 2, 30: 2}


def test_sheet_row_numbers_persist_after_old_scrapes_are_removed(
    spark, tmp_path, target
):
    def plan_upsert(scrape):
        data_dir = write_tables(
            tmp_path / str(scrape["file_id"]), landed_files=[scrape]
        )
        rows = flow_upsert_plan(spark, data_dir, target=target).collect()
        return {row.report_date.day: (row.change_kind, row.sheet_row) for row in rows}

    assert plan_upsert(make_validation_grid(1, "2026-06-27", 27, 25)) == {
        25: ("append", 0),
        27: ("append", 1),
    }
    assert plan_upsert(make_validation_grid(2, "2026-06-28", 26, 27)) == {
        26: ("append", 2),
        27: ("replace", 1),
    }


def test_registry_load_is_idempotent_and_logs_counts(spark, deliver, target, caplog):
    caplog.set_level(logging.INFO, "scanledger")
    upload = landed(
        1, "uploads", workbook(["Study", "12345", "a 12345"]), name="list.xlsx"
    )
    data_dir = deliver(landed_files=[upload])
    for expected_log in (
        "1 added, 0 already known, 1 invalid",
        "0 added, 1 already known, 1 invalid",
    ):
        registry_df = reshoot_registry(spark, data_dir, target=target, cutoffs=())
        assert (
            to_multiset(registry_df) == to_multiset([("A12345", 1, 1)])
            and expected_log in caplog.text
        )


def test_registry_newest_only_loads_latest_workbook(spark, deliver):
    file_names = {1: "old.xlsx", 2: "new.xlsx", 3: "newer.pdf"}
    files = [
        landed(n, "uploads", workbook([f"1234{n}"]), name=name)
        for n, name in file_names.items()
    ]
    registry_df = reshoot_registry(
        spark, deliver(landed_files=files), cutoffs=(), newest_only=True
    )
    assert to_multiset(registry_df) == to_multiset([("A12342", 1, 2)])


def test_health_history_retains_every_check_without_duplicates(
    spark, deliver, warehouse
):
    data_dir = deliver(
        exams=[{"accession_number": "A", "conduct_date": at("2026-06-01 08:00")}],
        conclusions=[{"accession_number": "A"}],
    )
    status_by_run_time = {
        at("2026-06-01 09:00"): "fit",
        at("2026-06-30 09:00"): "unfit",
    }
    for run_time in [*status_by_run_time, max(status_by_run_time)]:
        source_health(spark, data_dir, target=warehouse.folder, run=Run(run_time))
    history_df = (
        warehouse.by_run("source_health")
        .read()
        .select("load_datetime", "overall_status")
    )
    assert to_multiset(history_df) == to_multiset(list(status_by_run_time.items()) * 5)
