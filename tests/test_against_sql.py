"""Tests that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortlens.jobs import sql
from cohortlens.jobs.catalog import JOBS
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (columns, rows) future per selected case. Small jobs mostly wait on Spark, so they run concurrently."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(results, request, name, tables):
    columns, rows = results.pop((name, tables)).result()
    assert_same_rows(
        rows, run_reference_sql(request.getfixturevalue(tables), name, columns)
    )
