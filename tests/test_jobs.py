"""Validate every built-in job against its reference SQL or a brute-force computation.

Each job runs on the sample tables, on edge cases, on the empty tables of a new corpus, and on the
edge cases again with lookup tables and models treated as too large to broadcast.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from termloom.queries import text
from tests.brute_force import QUERY_VALIDATORS
from tests.helpers import simulate_large_data, assert_same_rows, run_sql
from tests.stated import REFERENCE_SQL

DATA_DIR_FIXTURES = {
    "sample": "sample_dir",
    "awkward": "awkward_dir",
    "empty": "empty_dir",
    "beyond_broadcast": "awkward_dir",
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def case(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, case):
    return request.getfixturevalue(DATA_DIR_FIXTURES[case])


@pytest.fixture(scope="module")
def running(request, spark, case, data_dir):
    """Run the selected jobs concurrently, since a single job on small data leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [params["job"] for params in selected_params if params["case"] == case]
    size_context = (
        simulate_large_data(spark) if case == "beyond_broadcast" else nullcontext()
    )
    with size_context, ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [*QUERY_VALIDATORS, *REFERENCE_SQL], ids=lambda job: job.__name__
)
def test_job_matches_reference(case, data_dir, running, job):
    actual = running[job].result()
    if job in REFERENCE_SQL:
        assert_same_rows(actual, run_sql(data_dir, REFERENCE_SQL[job]))
    elif case != "empty":
        QUERY_VALIDATORS[job](actual.to_pandas(), data_dir)
    else:
        expected = [("all", "", 0, 0, 0)] if job is text.approx_distinct_terms else []
        assert [tuple(row.values()) for row in actual.to_pylist()] == expected
