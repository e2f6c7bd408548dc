"""Compare jobs that have no SQL spec with sequential Python references on every dataset."""

from collections import Counter
from datetime import timedelta

from scanledger.marts.defect_audit import defect_audit
from scanledger.registers.comments import comment_csv_clean
from scanledger.registers.defects import MENU, defect_labels, defect_reasons
from scanledger.registers.reshoots import reshoot_registry, workbook_cells
from scanledger.reports.organisations import organisation_hold_rating
from scanledger.sources.tables import SIGNED_AT
from scanledger.specs import load_spec_sql
from scanledger.streaming.chats import defect_register_stream
from scanledger.streaming.landed import upload_watch_stream
from tests.support import brute_force
from tests.support.tables import at, to_multiset, exported, read_records, run_sql

JUNE_START = at("2026-06-01")


def test_defect_labels_match_sequential_replay(spark, dataset):
    assert to_multiset(defect_labels(spark, dataset)) == to_multiset(
        brute_force.labels(dataset)
    )


def test_defect_register_stream_keeps_latest_labels(spark, dataset):
    assert to_multiset(defect_register_stream(spark, dataset)) == to_multiset(
        brute_force.defect_register(dataset)
    )


def test_defect_reasons_map_to_menu_entries(spark, dataset):
    expected = []
    for entry in brute_force.defect_register(dataset):
        reason = list(MENU)[entry[1] - 1]
        expected.append((*entry, reason, MENU[reason][entry[2] - 1]))
    assert to_multiset(defect_reasons(spark, dataset)) == to_multiset(expected)


def test_cleaned_comments_round_trip_through_csv(spark, dataset, target):
    expected = list(brute_force.read_comment_records(dataset))
    assert to_multiset(comment_csv_clean(spark, dataset, target=target)) == to_multiset(
        expected
    )
    exported_rows = exported(target, "comment_csv_clean", ";")[""]
    assert to_multiset(row.values() for row in exported_rows) == to_multiset(
        map(str, row) for row in expected
    )


def test_workbook_cells_match_reference(spark, dataset):
    expected = [
        (file["file_id"], *cell)
        for file, cells in brute_force.read_landed_workbooks(dataset)
        for cell in cells or []
    ]
    assert to_multiset(workbook_cells(spark, dataset)) == to_multiset(expected)


def test_registry_keeps_first_workbook_per_study_number(spark, dataset):
    registry = {}
    for file, cells in brute_force.read_landed_workbooks(dataset):
        for number in brute_force.extract_study_numbers(cells):
            registry.setdefault(
                number, (number, 1 + (file["landed_at"] >= JUNE_START), file["file_id"])
            )
    assert to_multiset(reshoot_registry(spark, dataset)) == to_multiset(
        registry.values()
    )


def test_upload_stream_adds_only_new_study_numbers(spark, dataset):
    seen, expected = set(), []
    for file, cells in brute_force.read_landed_workbooks(dataset):
        if file["landed_at"] >= JUNE_START:
            numbers = brute_force.extract_study_numbers(cells)
            expected.append(
                (file["file_id"], cells is not None, len(numbers), len(numbers - seen))
            )
            seen |= numbers
    assert to_multiset(upload_watch_stream(spark, dataset)) == to_multiset(expected)


def test_organisations_are_ranked_by_hold_rate(spark, dataset):
    tasks = read_records(dataset, "study_tasks")
    held = {task["accession_number"] for task in tasks if task["feed"] == "hold"}
    uploads = [
        brute_force.extract_study_numbers(cells)
        for _, cells in brute_force.read_landed_workbooks(dataset)
    ]
    reshot = held & set().union(*uploads)
    first_exams = {}
    for exam in read_records(dataset, "exams"):
        study, time_and_org = exam["accession_number"], (
            exam["conduct_date"],
            exam["conduct_mo_name"],
        )
        if study and None not in time_and_org:
            first_exams[study] = min(time_and_org, first_exams.get(study, time_and_org))

    def count_by_group(studies):
        local_exams = (
            (first_exams[study][0] + timedelta(hours=3), first_exams[study][1])
            for study in studies
        )
        return Counter((time.date().replace(day=1), name) for time, name in local_exams)

    totals = count_by_group(first_exams)
    holds = count_by_group(held & set(first_exams))
    reshoots = count_by_group(reshot & set(first_exams))
    hold_rates = {group: holds[group] / totals[group] for group in totals}
    expected = []
    for group, rate in hold_rates.items():
        n_lower_rates = sum(
            other[0] == group[0] and hold_rates[other] < rate for other in hold_rates
        )
        expected.append(
            (
                *group,
                totals[group],
                holds[group],
                reshoots[group],
                rate,
                n_lower_rates + 1,
            )
        )
    assert to_multiset(organisation_hold_rating(spark, dataset)) == to_multiset(
        expected
    )


def test_defect_audit_resolves_outcome_per_labelled_study(spark, dataset, warehouse):
    def read_keyed_rows(table):
        return [(row["accession_number"], row) for row in read_records(dataset, table)]

    labels_by_study = {}
    for message_id, _, raw_number, *answers, time in brute_force.labels(dataset):
        study = brute_force.parse_study_number(raw_number) or raw_number
        labels_by_study.setdefault(study, []).append((time, message_id, *answers))
    signing_times = [
        (study, row[SIGNED_AT]) for study, row in read_keyed_rows("conclusions")
    ]
    first_signed_at = dict(
        sorted((pair for pair in signing_times if all(pair)), reverse=True)
    )
    columns, states = run_sql(dataset, load_spec_sql("study_task_state"))
    action_index = columns.index("queue_action")
    cells = [
        cell
        for _, file_cells in brute_force.read_landed_workbooks(dataset)
        for cell in file_cells or []
    ]
    outcome_by_study = {
        **dict.fromkeys(dict(read_keyed_rows("exams")), "open"),
        **{
            state[0]: "withdrawn"
            for state in states
            if state[action_index] == "DEL_ASSIGNMENT"
        },
        **dict.fromkeys(brute_force.extract_study_numbers(cells), "reshot"),
    }
    expected = []
    for study, labels in labels_by_study.items():
        first_labelled_at = min(labels)[0]
        outcome = outcome_by_study.get(study, "unknown")
        if study in first_signed_at:
            outcome = (
                "signed"
                if first_signed_at[study] > first_labelled_at
                else "already_signed"
            )
        end_time = {
            "signed": first_signed_at.get(study),
            "open": at("2026-07-01 09:00"),
        }.get(outcome)
        hours = end_time and max(
            (end_time - first_labelled_at) // timedelta(hours=1), 0
        )
        answers = max(labels)[2:]
        expected.append(
            (
                study,
                len(labels),
                first_labelled_at,
                *answers,
                first_signed_at.get(study),
                outcome,
                hours,
            )
        )

    assert to_multiset(
        defect_audit(spark, dataset, target=warehouse.folder)
    ) == to_multiset(expected)
    for name, is_current in (("current_defects", True), ("completed_defects", False)):
        assert to_multiset(
            warehouse.whole(name).read().drop("load_datetime")
        ) == to_multiset(
            row for row in expected if (row[-2] in ("open", "unknown")) == is_current
        )
