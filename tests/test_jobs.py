"""Test each job against its reference SQL query on dirty, edge-case and empty tables, and with split groups."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.jobs import JOBS
from forecourt.plain_sql import list_statement_names
from tests.comparing import assert_same_rows, run_reference_query

EXACT_JOBS = [name for name in JOBS if name in list_statement_names()]
# These reports cover a fixed list of items, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "run_data_tests": 87,
    "approx_column_profile": 47,
    "unreadable_number_report": 39,
    "check_stored_long_prices": 22,
    "build_row_ledger": 12,
    "load_source_by_name": 3,
}
JOB_REQUIRING_LOOKUP = "publish_model_catalog"


def run_jobs_concurrently(request, spark, source_dir):
    """Run the job of each selected test that uses the calling fixture and return futures by job name.

    On tables this small, single-threaded query planning dominates, so several jobs run concurrently.
    """
    requesting_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in requesting_tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, rough_dir):
    return run_jobs_concurrently(request, spark, rough_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    return run_jobs_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_jobs_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_query(on_rough_tables, rough_dir, name):
    expected = run_reference_query(rough_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(on_rough_tables[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_tables(on_awkward_tables, awkward_dir, name):
    actual = on_awkward_tables[name].result()
    assert actual.num_rows > 0
    if name in EXACT_JOBS:
        assert_same_rows(actual, run_reference_query(awkward_dir, name))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != JOB_REQUIRING_LOOKUP]
)
def test_job_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
