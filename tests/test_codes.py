"""Test that the marts apply site-specific code lists. All rows are synthetic."""

from decimal import Decimal

import pytest

from scanledger.cli import main
from scanledger.codes import SiteCodes
from scanledger.marts.benefits import exam_benefits
from scanledger.marts.oncology import oncology_referrals
from scanledger.marts.workload import priced_studies
from scanledger.run import DEFAULT_RUN, Run
from tests.support.examples import make_ai_report, make_conclusion, day, make_exam
from tests.support.tables import to_multiset


def make_run_with_site_codes(**code_lists):
    return Run(as_of=DEFAULT_RUN.as_of, site_codes=SiteCodes(**code_lists))


def test_from_json_overrides_only_specified_lists():
    assert SiteCodes.from_json('{"benefits": ["1"]}') == SiteCodes(benefits=("1",))


@pytest.mark.parametrize(
    "text",
    ["[]", '{"benefit": []}', '{"benefits": "940"}', '{"fast_models": ["7"]}', "{"],
)
def test_from_json_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        SiteCodes.from_json(text)


def test_cli_sets_fast_models(spark, deliver, tmp_path):
    reports = [
        make_ai_report("A", model=7, delay=200),
        make_ai_report("B", model=1099, delay=200),
    ]
    (tmp_path / "site.json").write_text('{"fast_models": [7]}')
    options = f"--data {deliver(ai_reports=reports)} --site-codes {tmp_path}/site.json"
    assert main(f"ai_defects {options} --output {tmp_path}/late".split(), spark) == 0
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/late").select("study_uid")
    ) == to_multiset([("uid of A",)])


def test_screening_codes_get_lower_price_coefficient(spark, deliver):
    codes = {"A": "33", "B": "50"}
    data_dir = deliver(
        conclusions=[
            make_conclusion(study, "2026-06-30", diagnostic_code=codes[study])
            for study in codes
        ],
        ai_reports=[make_ai_report(study) for study in codes],
    )
    priced_df = priced_studies(
        spark, data_dir, run=make_run_with_site_codes(screenings=("50",))
    )
    expected = [("A", Decimal("1.00")), ("B", Decimal("0.30"))]
    assert to_multiset(
        priced_df.select("accession_number", "coefficient")
    ) == to_multiset(expected)


@pytest.mark.parametrize("tracked, expected", [(("955",), "Own"), ((), None)])
def test_only_tracked_benefits_are_matched(spark, deliver, tracked, expected):
    benefit_record = {
        "patient_id": 1,
        "start_date": day("2026-01-01"),
        "benefit_short_name": "Own",
        "benefit_code": "955",
        "patient_status_id": "11",
        "status_llo_id": "4",
    }
    data_dir = deliver(exams=[make_exam("A", patient_id=1)], benefits=[benefit_record])
    assert (
        exam_benefits(spark, data_dir, run=make_run_with_site_codes(benefits=tracked))
        .first()
        .benefit
        == expected
    )


def test_oncology_referrals_use_configured_centres_and_start_date(spark, deliver):
    exams = [
        make_exam("A", "2023-05-05", assignment_mu_name="North"),
        make_exam("B", assignment_mu_name=SiteCodes().oncology_centres[0]),
    ]
    run = make_run_with_site_codes(oncology_centres=("North",))
    mart_df = oncology_referrals(
        spark, deliver(exams=exams), run=run, start=day("2023-01-01")
    )
    assert to_multiset(mart_df.select("assignment_mu_name", "cnt")) == to_multiset(
        [("North", 1)]
    )


def test_cli_sets_ai_monitoring_start_date(spark, deliver, tmp_path):
    reports = [
        make_ai_report(day, delay=999, ready=day)
        for day in ("2024-12-31", "2025-01-01")
    ]
    options = f"--data {deliver(ai_reports=reports)} --ai-monitored-since 2025-01-01"
    assert main(f"ai_defects {options} --output {tmp_path}/late".split(), spark) == 0
    assert [row[0] for row in spark.read.parquet(f"{tmp_path}/late").collect()] == [
        "uid of 2025-01-01"
    ]


def test_cli_sets_and_validates_critical_sources(spark, deliver, tmp_path):
    data_dir = deliver(exams=[make_exam("A", "2026-07-01")])
    command = f"source_health --data {data_dir} --as-of 2026-07-01T09:00"
    assert (
        main(f"{command} --critical exams --output {tmp_path}/health".split(), spark)
        == 0
    )
    critical_df = spark.read.parquet(f"{tmp_path}/health").filter("critical")
    assert to_multiset(
        critical_df.select("table_name", "overall_status")
    ) == to_multiset([("exams", "fit")])
    with pytest.raises(ValueError, match="scans is none of the sources"):
        main(f"{command} --critical scans".split(), spark)
