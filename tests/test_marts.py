"""Tests for the marts: hand-computed examples and behaviour across incremental runs."""

from datetime import date
from decimal import Decimal

import pytest

from scanledger.marts.ai_flow import ai_study_flow
from scanledger.marts.ai_reports import ai_defects
from scanledger.marts.ai_usage import ai_model_usage, ai_usage
from scanledger.marts.ai_validation import ai_doctor_disagreement
from scanledger.marts.backlog import (
    backlog_by_reason,
    backlog_snapshot,
    build_backlog_view,
)
from scanledger.marts.centre import centre_daily_counts, primary_conclusions
from scanledger.marts.holds import hold_dashboard
from scanledger.marts.inpatient import inpatient_fact
from scanledger.marts.turnaround import overdue_studies
from scanledger.marts.workload import priced_studies, workload_summary
from scanledger.run import Run
from scanledger.sinks.loads import append_snapshot
from scanledger.specs import load_spec_sql
from tests.support import brute_force
from tests.support.examples import (
    make_ai_report,
    make_conclusion,
    make_exam,
    make_json_lines_file,
    task,
    verdict,
    make_viewer_event,
)
from tests.support.tables import at, to_multiset, make_df, run_sql


def test_pricing_uses_tariff_valid_on_local_signing_date(spark, deliver):
    def make_tariff(coefficient, valid_from, valid_to):
        service = {"diagnostic_code": "34", "service_type": "CT", "anatomical_areas": 1}
        return {
            **service,
            "coefficient": Decimal(coefficient),
            "valid_from": valid_from,
            "valid_to": valid_to,
        }

    change_date = date(2026, 6, 1)
    data = deliver(
        tariffs=[
            make_tariff("11.58", date(2020, 1, 1), change_date),
            make_tariff("14.59", change_date, None),
        ],
        ai_reports=[
            make_ai_report("normal"),
            make_ai_report("mixed"),
            make_ai_report("mixed", norma=0),
        ],
        conclusions=[
            make_conclusion("old", "2026-05-31 20:59:59", diagnostic_code="34"),
            make_conclusion("mixed", "2026-05-31 21:00", diagnostic_code="34"),
            make_conclusion("normal", "2026-06-02", diagnostic_code="34"),
            make_conclusion("unpriced", "2026-06-02", diagnostic_code="999"),
        ],
    )
    prices = {
        row[0]: str(row.coefficient) for row in priced_studies(spark, data).collect()
    }
    assert prices == {
        "old": "11.58",
        "mixed": "14.59",
        "normal": "0.30",
        "unpriced": "1.00",
    }


def test_turnaround_band_boundaries_and_reset_after_hold(spark, deliver):
    conduct_times = {
        "a second to spare": at("2026-06-19 12:00:01"),
        "a day": at("2026-06-19 12:00"),
        "two days": at("2026-06-18 12:00"),
        "unknown": None,
        "held": at("2026-06-01"),
    }
    data = deliver(
        conclusions=[
            make_conclusion(
                name, "2026-06-20 12:00", conduct_date=time, diagnostic_name=name
            )
            for name, time in conduct_times.items()
        ],
        study_tasks=[
            {"accession_number": "held", "feed": "hold", "ended_at": at("2026-06-20")}
        ],
    )
    bands_df = workload_summary(spark, data).select("diagnostic_name", "time_interval")
    assert dict(bands_df.collect()) == {
        "a second to spare": "under_24h",
        "a day": "under_48h",
        "two days": "48h_plus",
        "unknown": "48h_plus",
        "held": "under_24h",
    }


def test_ai_defects_applies_per_model_delay_threshold(spark, deliver):
    cases = [(1150, 179), (1150, 180), (7, 389), (7, 390)]
    reports = [
        make_ai_report(delay, model=model, delay=delay) for model, delay in cases
    ]
    data = deliver(ai_reports=reports)
    assert to_multiset(
        ai_defects(spark, data).select("max_delay_seconds")
    ) == to_multiset([(180,), (390,)])


@pytest.mark.parametrize("first_ever, days", [(False, [5, 25]), (True, [5])])
def test_workload_preserves_days_outside_window(
    spark, deliver, warehouse, first_ever, days
):
    data = deliver(
        conclusions=[
            make_conclusion("A", "2026-06-05"),
            make_conclusion("A", "2026-06-25"),
        ]
    )
    options = {"target": warehouse.folder, "days": 3, "first_ever": first_ever}
    for now in ("2026-06-06", "2026-06-26", "2026-06-26"):
        workload_summary(spark, data, run=Run(at(now)), **options)
    stored_df = warehouse.dated("workload_summary", "doc_date").read()
    assert to_multiset(
        stored_df.select("doc_date", "cnt", "load_datetime")
    ) == to_multiset(
        (date(2026, 6, day), 1, at(f"2026-06-{day + 1:02d}")) for day in days
    )


def test_late_arriving_conclusion_recomputes_only_affected_day(spark, deliver, target):
    def make_row(study, conduct_day, signed_at):
        return make_conclusion(
            study, signed_at, conduct_date=at(f"2026-03-{conduct_day}")
        )

    data = deliver(
        conclusions=[make_row("A", 10, "2026-03-12"), make_row("B", 11, "2026-03-12")]
    )
    centre_daily_counts(spark, data, target=target, run=Run(at("2026-03-13")))
    deliver(
        conclusions=[make_row("A", 10, "2026-06-30"), make_row("C", 10, "2026-06-30")]
    )
    counts_df = centre_daily_counts(spark, data, target=target).select(
        "conduct_day", "cnt"
    )
    assert to_multiset(counts_df) == to_multiset(
        [(date(2026, 3, 10), 2), (date(2026, 3, 11), 1)]
    )


def test_empty_source_leaves_overdue_studies_unchanged(
    spark, deliver, datasets, target
):
    data = deliver(
        conclusions=[make_conclusion("A", "2026-06-30", conduct_date=at("2026-06-25"))]
    )
    assert overdue_studies(spark, data, target=target).count() == 1
    overdue_df = overdue_studies(spark, datasets["empty"], target=target)
    assert to_multiset(
        overdue_df.select("hours_overdue", "event_id", "cnt_deferred")
    ) == to_multiset([(120, None, 0)])


def test_ai_usage_counts_actions_before_and_after_reading_and_applies_corrections(
    spark, deliver, warehouse, caplog
):
    def make_ai_event(time_of_day, action):
        event = {
            "study_iuid": "uid of A",
            "modality": "CT",
            "procedure_name": f"AI_{action}",
        }
        return {**event, "opened_at": at(f"2026-06-30 {time_of_day}")}

    opened_at = at("2026-06-30 10:00")
    reading = make_conclusion(
        "A", "2026-06-30 11:00", assignment_describe_start_date=opened_at
    )
    data = deliver(
        conclusions=[reading, make_conclusion("B", "2026-06-30", study_uid="")],
        viewer_log=[
            make_ai_event("09:54:59", "AUTO_LOAD"),
            make_ai_event("11:00", "VIEW_ENLARGE"),
        ],
    )
    (usage,) = ai_usage(spark, data, target=warehouse.folder).collect()
    assert (usage.ai_interaction, usage.ai_before_conclusion) == ("active", False)
    assert "dropped 1 studies without a uid" in caplog.text

    deliver(viewer_log=[make_ai_event("09:55", "AUTO_LOAD")])
    ai_usage(spark, data, target=warehouse.folder)
    (stored,) = warehouse.dated("ai_usage", "doc_date").read().collect()
    assert (stored.cnt_auto_load, stored.outside_auto_load, stored.cnt_enlarge) == (
        1,
        1,
        1,
    )
    assert (stored.mins_to_first_ai, stored.has_action_outside) == (-5, True)
    assert (stored.period_from, stored.period_to) == (
        date(2026, 6, 28),
        date(2026, 6, 30),
    )


def test_schema_evolution_adds_new_columns_to_older_snapshots(
    spark, deliver, warehouse
):
    table = warehouse.by_run("backlog_snapshot")
    for study, run_time in (("expired", "2026-06-27"), ("kept", "2026-06-30")):
        append_snapshot(
            table,
            make_df(spark, "accession_number string", [(study,)]),
            Run(at(run_time)),
        )
    exam = {"accession_number": "new", "ae_title": "D", "assignment_status": "awaiting"}
    data = deliver(
        exams=[{**exam, "conduct_date": at("2026-06-30"), "patient_age": 40}]
    )
    backlog_snapshot(spark, data, target=warehouse.folder)
    assert to_multiset(
        table.read().select("accession_number", "on_hold", "patient_age")
    ) == to_multiset([("kept", None, None), ("new", False, 40)])


@pytest.mark.parametrize("drop_all_defects", [False, True])
def test_backlog_view_excludes_dismissed_studies(spark, drop_all_defects):
    feature_schema = "conduct_mu_name string, device_type string, research_name string"
    snapshots_df = make_df(
        spark,
        f"accession_number string, load_datetime timestamp_ntz, {feature_schema}",
        [
            ("plain", at("2026-06-29"), "unit", "XR", "knee"),
            ("stuck", at("2026-06-30"), "unit", "XR", None),
            ("trauma", at("2026-07-01"), "unit", "XR", "knee"),
        ],
    )
    rates_df = make_df(
        spark, f"{feature_schema}, trauma_pct double", [("unit", "XR", "knee", 12.25)]
    )
    labels = [("stuck", 4, 2), ("trauma", 4, 1)]
    defects_df = make_df(
        spark, "accession_number string, group_no int, category_no int", labels
    )
    view_df = build_backlog_view(
        snapshots_df, rates_df, defects_df, drop_all_defects
    ).select(
        "accession_number", "defect_group", "version_rank", "trauma_probability_pct"
    )
    if drop_all_defects:
        assert to_multiset(view_df) == to_multiset([("plain", None, 1, 12.2)])
    else:
        assert to_multiset(view_df) == to_multiset(
            [("plain", None, 2, 12.2), ("stuck", 4, 1, 0.0)]
        )
        without_rates_df = build_backlog_view(snapshots_df, None, defects_df)
        assert "trauma_probability_pct" not in without_rates_df.columns
        assert to_multiset(
            without_rates_df.select("reason", "category")
        ) == to_multiset([(None, None), ("Other", "other")])


@pytest.mark.parametrize("job", [workload_summary, primary_conclusions, inpatient_fact])
def test_empty_batch_clears_window_unless_keep_if_empty(
    spark, deliver, datasets, target, job
):
    record = {"studyuid": "u", "run_dt": "2026-06-30 00:00:00"}
    data = deliver(
        conclusions=[make_conclusion("A", "2026-06-30")],
        landed_files=[make_json_lines_file(1, "inpatient_studies", record)],
    )
    job(spark, data, target=target)
    assert job(spark, datasets["empty"], target=target, keep_if_empty=True).count() == 1
    assert job(spark, datasets["empty"], target=target).count() == 0


def test_model_usage_with_local_days_preserves_events_across_runs(
    spark, deliver, target
):
    events = [
        make_viewer_event("A", time, series_iuid="1.7.1")
        for time in ("2026-06-26 22:00", "2026-06-27")
    ]
    data = deliver(conclusions=[make_conclusion("A", "2026-06-27")], viewer_log=events)
    for now in ("2026-06-29", "2026-06-30"):
        counts_df = ai_model_usage(
            spark, data, target=target, run=Run(at(now)), local_days=True
        )
        assert to_multiset(
            counts_df.select("event_date", "event_count")
        ) == to_multiset([(date(2026, 6, 27), 2)])


def test_doctor_disagreement_accepts_custom_verdict_rule(spark, deliver):
    def mentions_fracture(verdict, impression):
        return impression.contains("fracture")

    data = deliver(
        conclusions=[make_conclusion("A", "2026-06-30")],
        ai_reports=[make_ai_report("A")],
        doctor_verdicts=[
            verdict(1, "A", "2026-06-30", "normal", impression="An old fracture.")
        ],
    )
    (row,) = ai_doctor_disagreement(spark, data, rule=mentions_fracture).collect()
    assert (row.finding_seen_by, row.verdict_source) == (
        "doctor_only",
        "mentions_fracture",
    )


def test_study_flow_runs_full_load_then_incremental_load(spark, deliver, target):
    data = deliver(exams=[make_exam("A", "2026-06-26"), make_exam("B", "2026-06-27")])
    ai_study_flow(spark, data, target=target)
    deliver(
        exams=[
            make_exam("late", "2026-06-26"),
            make_exam("C", "2026-06-27"),
            make_exam("A", "2026-06-28"),
        ]
    )
    flow_df = ai_study_flow(spark, data, target=target).select("conduct_day", "studies")
    assert to_multiset(flow_df) == to_multiset(
        [(date(2026, 6, 26), 1), (date(2026, 6, 27), 2)]
    )


def test_backlog_respects_site_config(spark, deliver, warehouse):
    awaiting_fields = {"assignment_status": "awaiting", "research_id": 5}
    data = deliver(
        exams=[
            make_exam("1000", "2025-06-01", **awaiting_fields),
            make_exam("2000", **awaiting_fields),
        ],
        study_tasks=[task("2000", "trauma", "2026-06-30", ae_title="D")],
        # Synthetic dialog for this test.
        chat_messages=[
            {
                "message_id": n,
                "chat_id": 1,
                "sent_at": at("2026-06-30"),
                "message_text": text,
            }
            for n, text in enumerate(["1000", "1", "2", "1"])
        ],
    )
    site_config = {
        "menu": {"Lost": ["in transit"]},
        "start": date(2025, 1, 1),
        "exempt": [5],
    }
    backlog_by_reason(
        spark, data, target=warehouse.folder, trauma_probability=True, **site_config
    )
    reasons_df = warehouse.whole("backlog_reasons").read()
    assert to_multiset(
        reasons_df.select(
            "accession_number", "reason", "category", "trauma_probability_pct"
        )
    ) == (to_multiset([("1000", "Lost", "in transit", 0.0)]))


def test_hold_dashboard_matches_reference_sql_and_workbooks(spark, dataset):
    reshot_studies = {
        n
        for _, cells in brute_force.read_landed_workbooks(dataset)
        for n in brute_force.extract_study_numbers(cells)
    }
    expected = []
    for study, *row in run_sql(dataset, load_spec_sql("held_studies"))[1]:
        state = "ended" if row[3] else "reshot" if study in reshot_studies else "open"
        expected.append((study, *row[:3], study in reshot_studies, state, *row[4:]))
    assert to_multiset(hold_dashboard(spark, dataset)) == to_multiset(expected)
