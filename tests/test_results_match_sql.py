"""Tests comparing every job expressible in SQL with its reference query on four input scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings, write_tables

# Scenario name -> (input directory fixture, Spark config overrides).
INPUT_SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "as_if_huge": ("other_awkward_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def other_awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one job on such small tables leaves most cores idle."""

    def run_comparison(job, input_dir, conf_overrides):
        session = spark.newSession()
        with settings(session, conf_overrides):
            assert_matches_sql(
                job(session, input_dir), REFERENCE_SQL_BY_JOB[job], input_dir
            )

    futures = {}
    with ThreadPoolExecutor(max_workers=5) as pool:
        for case in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            fixture_name, conf_overrides = INPUT_SCENARIOS[case["kind"]]
            futures[case["kind"], case["job"]] = pool.submit(
                run_comparison,
                case["job"],
                request.getfixturevalue(fixture_name),
                conf_overrides,
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("kind", INPUT_SCENARIOS)
def test_job_matches_reference_sql(comparisons, kind, job):
    comparisons[kind, job].result()
