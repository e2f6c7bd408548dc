"""Each mart computes its date window once, however many key filters and joins reuse it."""

import pytest

from scanledger.marts.ai_usage import ai_usage
from scanledger.marts.backlog import backlog_snapshot
from scanledger.marts.benefits import ACTIVE_BENEFIT, ACTIVE_PATIENT, benefit_cohort
from scanledger.marts.centre import centre_daily_counts
from scanledger.marts.turnaround import overdue_studies
from scanledger.marts.workload import workload_summary
from scanledger.run import DEFAULT_RUN
from scanledger.specs import load_spec_sql
from tests.support.costs import measured
from tests.support.examples import changes, day, make_exam, make_reading, task
from tests.support.tables import at, to_multiset, run_sql, write_tables

# Each table is a single row group, so every scan reads this many rows plus a few recent ones.
HISTORY_SIZE = 20_000


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write synthetic recent rows with duplicates and missing keys, plus history no mart needs."""
    studies = ["A", "A", "B", "", None]
    open_assignment = {"assignment_status": "new", "assignment_id": 1, "research_id": 1}
    benefit = {
        "start_date": day("2026-01-01"),
        "benefit_short_name": "Veteran",
        "benefit_code": min(DEFAULT_RUN.site_codes.benefits),
        "patient_status_id": ACTIVE_PATIENT,
        "status_llo_id": ACTIVE_BENEFIT,
    }
    recent = {
        "conclusions": [
            make_reading(
                study,
                "2026-06-30 10:00",
                60,
                conduct_date=at("2026-06-27"),
                study_uid=study,
            )
            for study in studies
        ],
        "exams": [
            make_exam(study, "2026-06-27", patient_id=patient_id, **open_assignment)
            for study in studies
            for patient_id in (None, 1, 2)
        ],
        "study_tasks": [task(study, "trauma", "2026-06-28") for study in studies[2:]],
        "status_changes": changes(
            "event", "10:00 RUNNING", "10:00 RUNNING", "10:01 DEFERRED"
        ),
        "benefits": [
            {**benefit, "patient_id": patient_id} for patient_id in (None, 1, 1, 2)
        ],
    }
    history = {
        "conclusions": make_reading("old", "2020-01-01", 60),
        "exams": make_exam("old", "2020-01-01"),
        "study_tasks": task("old", "hold", "2020-01-01", assignment_id=9),
        "status_changes": {**recent["status_changes"][0], "patient_id": 9},
        "benefits": {**benefit, "patient_id": 9},
    }
    tables = {
        name: rows + [history[name]] * HISTORY_SIZE for name, rows in recent.items()
    }
    return write_tables(tmp_path_factory.mktemp("history"), **tables)


@pytest.mark.parametrize(
    "job, scans",
    [
        (workload_summary, 4),
        (centre_daily_counts, 3),
        (benefit_cohort, 4),
        (overdue_studies, 3),
        (ai_usage, 1),
        (backlog_snapshot, 8),
    ],
)
def test_key_filters_do_not_rescan_history(cluster, data, tmp_path, job, scans):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    with measured(cluster, tmp_path) as metrics:
        rows = to_multiset(job(cluster, data))
    assert rows and rows == to_multiset(run_sql(data, load_spec_sql(job.__name__))[1])
    assert metrics["read"] // HISTORY_SIZE <= scans
