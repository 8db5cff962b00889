"""Test that jobs with a reference SQL query match it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordercast.cli import discover_jobs
from ordercast.plans import (
    behaviour_sql,
    evaluation_sql,
    exploration_sql,
    features_sql,
    ingestion_sql,
    live_sql,
    modelling_sql,
)
from ordercast.session import session_settings
from tests.support import LARGE_DATA_CONF, assert_matches_sql

SQL_MODULES = (
    behaviour_sql,
    evaluation_sql,
    exploration_sql,
    features_sql,
    ingestion_sql,
    live_sql,
    modelling_sql,
)

# Each reference query is a constant named after its job, in upper case.
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in discover_jobs()
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(spark, request):
    """Run the selected jobs in a thread pool and return the data directory and job futures.

    The edge-case dataset also exercises the code paths used for large tables.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = sorted({test.callspec.params["name"] for test in tests})
    spark_conf = LARGE_DATA_CONF if request.param == "awkward_dir" else {}

    def run_job(name: str):
        return discover_jobs()[name](spark, data_dir).toArrow()

    with session_settings(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_matches_sql(futures[name].result(), data_dir, STATEMENTS[name])
