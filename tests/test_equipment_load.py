"""Test that equipment load is aggregated exactly at all three grains in one pass over exams."""

from scanledger.marts.equipment_load import equipment_load_marts
from scanledger.specs import load_spec_sql
from tests.support.costs import measured
from tests.support.examples import make_exam
from tests.support.tables import to_multiset, run_sql


def expected(data_dir):
    return to_multiset(run_sql(data_dir, load_spec_sql("equipment_load_marts"))[1])


def test_counts_handle_duplicates_and_nulls_across_year_boundary(spark, deliver):
    # Synthetic exams: the week of 29 December spans two months and two years.
    days = [
        "2025-12-28",
        "2025-12-28 21:00",
        "2025-12-31",
        "2026-01-01",
        "2026-01-05",
        None,
    ]
    exams = [
        make_exam(study, day, patient_id=patient, ae_title=title, conduct_mo_name=site)
        for study, patient, step in [
            ("A", 1, 1),
            ("A", 2, 2),
            ("1", 1, 3),
            ("B", None, 1),
        ]
        for day in days[::step]
        for title, site in [("D", "Clinic"), ("D", None), ("", ""), (None, "Clinic")]
    ]
    exams += [
        make_exam("C", "2026-03-01"),
        make_exam("", patient_id=3),
        make_exam(None, patient_id=3),
    ]
    data_dir = deliver(exams=exams * 2)
    assert to_multiset(equipment_load_marts(spark, data_dir)) == expected(data_dir)


def test_exams_are_shuffled_once_for_all_grains_without_device_skew(
    cluster, deliver, tmp_path
):
    # Synthetic exams for a single device and month; a third share the same patient ID.
    exams = [
        make_exam(f"S{n}", f"2026-06-{n % 5 + 1:02}", patient_id=n if n % 3 else 0)
        for n in range(6000)
    ]
    data_dir = deliver(exams=exams)
    cluster.conf.set("spark.sql.shuffle.partitions", 16)
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with measured(cluster, tmp_path) as metrics:
        rows = to_multiset(equipment_load_marts(cluster, data_dir))
    assert rows == expected(data_dir)
    assert metrics["shuffled"] < 2 * len(exams)
    assert metrics["largest"] < len(exams) / 4
