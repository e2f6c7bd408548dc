"""Tests that each job with a SQL spec returns the same rows as that spec on every dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scanledger.jobs import discover_jobs
from scanledger.specs import find_spec_files, load_spec_sql
from tests.support.tables import to_multiset, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in find_spec_files()}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases concurrently, since one job on tiny tables leaves most cores idle."""

    def run_job(name, data):
        result_df = JOBS[name](spark, datasets[data])
        return result_df.columns, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_sql_spec(results, datasets, name, data):
    expected_columns, expected_rows = run_sql(datasets[data], load_spec_sql(name))
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert rows == to_multiset(expected_rows)
    assert rows or data == "empty"
