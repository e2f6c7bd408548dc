"""Test that sketches meet their error bounds and models beat naive baselines on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from scanledger.models.forecast import daily_volume_forecast
from scanledger.models.odds import fit_odds
from scanledger.models.risk import overdue_risk_model, trauma_probability_model
from scanledger.monitoring.quality import review_buckets, viewer_hot_studies_approx
from scanledger.reports.estimates import (
    distinct_studies_approx,
    reading_time_quantiles_approx,
)
from tests.support.awkward import RandomDataGenerator
from tests.support.brute_force import area_under_curve
from tests.support.examples import make_exam
from tests.support.tables import (
    at,
    to_multiset,
    make_df,
    read_records,
    run_sql,
    write_tables,
)

JUNE_START = at("2026-05-31 21:00")

STUDY_OUTCOMES_SQL = """
    SELECT accession_number, min(e.conduct_date) AS conducted,
        arg_min_null(e.device_type, e.conduct_date),
        count(t.feed) > 0,
        (min(c.assignment_result_doc_created_date) < conducted + INTERVAL 24 HOUR) IS NOT TRUE
    FROM exams e
    LEFT JOIN conclusions c USING (accession_number)
    LEFT JOIN (FROM study_tasks WHERE feed = 'trauma') t USING (accession_number)
    WHERE accession_number <> '' AND e.conduct_date IS NOT NULL
    GROUP BY accession_number
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request, samples, datasets):
    return datasets.get(request.param, str(samples / "sf0.1"))


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    _, readings = run_sql(
        data,
        """
        SELECT diagnostic_code, min(assignment_describe_start_date) AS opened,
            min(assignment_result_doc_created_date) AS signed
        FROM conclusions
        WHERE assignment_status = 'done' AND accession_number <> ''
            AND assignment_describe_start_date IS NOT NULL
            AND assignment_result_doc_created_date IS NOT NULL
        GROUP BY diagnostic_code, accession_number HAVING opened <= signed
        """,
    )
    durations = defaultdict(list)
    for code, opened_at, signed_at in readings:
        durations[code].append(int((signed_at - opened_at).total_seconds()))

    rows = reading_time_quantiles_approx(spark, data).collect()
    assert {row[0]: row[1] for row in rows} == {
        code: len(values) for code, values in durations.items()
    }
    for code, n, *estimates in rows:
        sorted_durations = sorted(durations[code])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, data):
    _, exact_counts = run_sql(
        data,
        """
        SELECT device_type, month, count(*), count(DISTINCT nullif(accession_number, '')),
            count(DISTINCT patient_id)
        FROM (
            SELECT *, assignment_result_doc_created_date + INTERVAL 3 HOUR AS signed,
                date_trunc('month', signed)::DATE AS month
            FROM conclusions WHERE signed IS NOT NULL
        )
        GROUP BY device_type, ROLLUP (month)
        """,
    )
    estimates = {
        row[:3]: row[3:] for row in distinct_studies_approx(spark, data).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact_counts
    }


def test_heavy_hitter_studies_are_detected(spark, data):
    sql = "SELECT study_iuid, count(*) FROM viewer_log WHERE study_iuid <> '' GROUP BY ALL"
    counts = dict(run_sql(data, sql)[1])
    total = sum(counts.values())
    rows = viewer_hot_studies_approx(spark, data).collect()
    assert {uid for uid, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for uid, estimate, total_events in rows:
        assert counts[uid] >= 0.001 * total >= abs(estimate - counts[uid])
        assert total_events == total


def test_buckets_are_uniform_and_depend_only_on_accession_number(
    spark, samples, deliver
):
    exams = read_records(samples / "sf0.1", "exams")
    buckets = dict(review_buckets(spark, str(samples / "sf0.1")).collect())
    groups = defaultdict(set)
    for exam in exams:
        if study := exam["accession_number"]:
            groups["all"].add(study)
            groups[exam["device_type"]].add(study)
    assert set(buckets) == groups["all"] and set(buckets.values()) == set(range(100))
    for studies in groups.values():
        sizes, mean = Counter(buckets[study] for study in studies), len(studies) / 100
        assert all(
            abs(sizes[bucket] - mean) <= 6 * math.sqrt(mean) + 3
            for bucket in range(100)
        )
    subset_buckets = dict(review_buckets(spark, deliver(exams=exams[::-500])).collect())
    assert subset_buckets and subset_buckets.items() <= buckets.items()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "model, label, learns_from, scores_until",
    [
        (trauma_probability_model, 3, "1900-01-01", "2100-01-01"),
        (overdue_risk_model, 4, "2025-12-31 21:00", "2026-06-29 21:00"),
    ],
    ids=["trauma", "overdue"],
)
def test_risk_models_beat_modality_rate_baseline(
    spark, samples, scale, model, label, learns_from, scores_until
):
    _, studies = run_sql(samples / scale, STUDY_OUTCOMES_SQL)
    train = [study for study in studies if at(learns_from) <= study[1] < JUNE_START]
    holdout = [study for study in studies if JUNE_START <= study[1] < at(scores_until)]
    totals = Counter(study[2] for study in train)
    positives = Counter(study[2] for study in train if study[label])
    rates = {modality: positives[modality] / totals[modality] for modality in totals}
    baseline = [
        (study[label], rates.get(study[2], positives.total() / len(train)))
        for study in holdout
    ]

    predictions = model(spark, str(samples / scale)).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (study[0], study[label]) for study in holdout
    )
    assert area_under_curve([row[1:] for row in predictions]) > area_under_curve(
        baseline
    )
    assert sum(row[2] for row in predictions) == pytest.approx(
        sum(row[1] for row in predictions), rel=0.3
    )


@pytest.mark.parametrize("model", [trauma_probability_model, overdue_risk_model])
def test_risk_scores_have_no_target_leakage(spark, samples, deliver, model):
    def compute_scores(data_dir):
        return {study: score for study, _, score in model(spark, data_dir).collect()}

    def read_unscored_rows(table):
        rows = read_records(samples / "sf0.01", table)
        return [row for row in rows if row["accession_number"] not in original_scores]

    original_scores = compute_scores(str(samples / "sf0.01"))
    masked_data_dir = deliver(
        exams=read_records(samples / "sf0.01", "exams")[::-1],
        conclusions=read_unscored_rows("conclusions"),
        study_tasks=read_unscored_rows("study_tasks"),
    )
    assert compute_scores(masked_data_dir) == original_scores


def test_trauma_lookup_has_one_percentage_per_feature_combination(
    spark, datasets, warehouse
):
    predictions_df = trauma_probability_model(
        spark, datasets["awkward"], target=warehouse.folder
    )
    lookup_rows = warehouse.whole("trauma_probability").read().collect()
    assert len(lookup_rows) == len({row[:3] for row in lookup_rows})
    assert {100 * row[2] for row in predictions_df.collect()} <= {
        row.trauma_pct for row in lookup_rows
    }


@pytest.mark.parametrize(
    "labels", [[], [True] * 9, [False] * 9], ids=["none", "all", "never"]
)
def test_fit_odds_handles_empty_or_single_class_training_data(spark, labels):
    schema = "kind string, site string, hit boolean"
    train_df = make_df(spark, schema, [("CT", "a", label) for label in labels])
    test_df = make_df(
        spark, schema, [("CT", "a", None), (None, None, None), ("new", "new", None)]
    )
    predictions_df = fit_odds(train_df, "hit", "kind", ["site"]).predict(
        test_df, "risk"
    )
    assert predictions_df.filter((col("risk") > 0) & (col("risk") < 1)).count() == 3


def test_fit_odds_learns_predictive_feature_and_ignores_noise(spark):
    rng = RandomDataGenerator(9)
    rates = {"low": 0.1, "high": 0.6, None: 0.3}
    sites = rng.choices(list(rates), k=6000)
    rows = [
        ("CT", site, rng.randrange(40), rng.random() < rates[site]) for site in sites
    ]
    train_df = make_df(spark, "kind string, site string, noise long, hit boolean", rows)
    predictions_df = fit_odds(train_df, "hit", "kind", ["site", "noise"]).predict(
        train_df, "risk"
    )
    fitted_rates = predictions_df.select("site", "risk").distinct().collect()
    assert len(fitted_rates) == 3 and dict(fitted_rates) == pytest.approx(
        rates, abs=0.03
    )


def test_forecast_beats_trailing_mean_without_lookahead(spark, samples, tmp_path):
    _, counts = run_sql(
        samples / "sf0.1",
        """
        SELECT device_type, (conduct_date + INTERVAL 3 HOUR)::DATE, count(DISTINCT accession_number)
        FROM exams WHERE accession_number <> '' GROUP BY ALL
        """,
    )
    volumes = Counter({row[:2]: row[2] for row in counts})
    trailing_days = [date(2026, 6, 16) - timedelta(days=lag) for lag in range(28)]

    rows = daily_volume_forecast(spark, str(samples / "sf0.1")).collect()
    assert len(rows) == 56 and all(
        row.actual_studies == volumes[row[:2]] for row in rows
    )
    baseline_error = sum(
        abs(sum(volumes[row[0], day] for day in trailing_days) / 28 - row[2])
        for row in rows
    )
    assert sum(abs(row[3] - row[2]) for row in rows) < baseline_error / 2

    exams = read_records(samples / "sf0.1", "exams")
    train_exams = [
        exam
        for exam in exams
        if (exam["conduct_date"] or JUNE_START) < at("2026-06-16 21:00")
    ]
    train_only_forecast_df = daily_volume_forecast(
        spark, write_tables(tmp_path, exams=train_exams)
    )
    assert to_multiset(train_only_forecast_df) == to_multiset(
        (*row[:2], 0, row[3]) for row in rows
    )


def test_old_history_affects_forecast(spark, deliver):
    data_dir = deliver(
        exams=[make_exam(str(n), f"2026-06-{10 + n % 7}") for n in range(70)]
    )
    original_forecast = to_multiset(daily_volume_forecast(spark, data_dir))
    deliver(exams=[make_exam(f"old {n}", "2026-01-15") for n in range(70)])
    assert to_multiset(daily_volume_forecast(spark, data_dir)) != original_forecast


def test_forecast_without_history_is_zero(spark, datasets):
    forecast_df = daily_volume_forecast(spark, datasets["empty"])
    assert to_multiset(
        forecast_df.select("actual_studies", "forecast_studies")
    ) == to_multiset([(0, 0.0)] * 56)
