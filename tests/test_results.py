"""Compare each deterministic job with its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesflow.jobs import all_jobs, read_reference_sql
from tests.brute_force import EXPECTED, Tables
from tests.support import (
    RESULT_COLUMNS,
    assert_declared_columns,
    assert_same_rows,
    run_sql,
)

JOBS = all_jobs()
# These jobs have no single correct result; other test modules verify their guarantees.
NONDETERMINISTIC_JOBS = {
    "approx_distinct_buyers",
    "approx_frequent_listings",
    "approx_order_value_quantiles",
    "billing_live_fetch",
    "buyer_segments",
    "cancellation_risk",
    "catalog_health",
    "orders_live_fetch",
    "seller_demand_forecast",
}
DETERMINISTIC_JOBS = sorted(JOBS.keys() - NONDETERMINISTIC_JOBS)
# Jobs that modify the session catalog cannot run concurrently.
CATALOG_JOBS = {
    "catalog_objects",
    "catalog_schema_describe",
    "loaded_tables_browse",
    "table_page_export",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently because they mostly wait on inputs this small."""
    tests = (item for item in request.session.items if "running" in item.fixturenames)
    job_names = sorted({test.callspec.params["name"] for test in tests} - CATALOG_JOBS)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_job_returns_expected_rows(spark, data_dir, running, name):
    result_df = (
        running[name].result() if name in running else JOBS[name](spark, data_dir)
    )
    reference_sql = read_reference_sql(JOBS[name])
    expected = (
        run_sql(reference_sql, data_dir)
        if reference_sql
        else EXPECTED[name](Tables(data_dir))
    )
    assert_declared_columns(result_df, name)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", sorted(NONDETERMINISTIC_JOBS & RESULT_COLUMNS.keys()))
def test_nondeterministic_job_returns_declared_columns(spark, empty_dir, name):
    assert_declared_columns(JOBS[name](spark, empty_dir), name)
