"""Check that every job with reference SQL matches it on both sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from coppice.jobs import available_jobs
from tests.helpers import assert_same_rows, query_duckdb, records, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in available_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small job leaves cores idle."""

    def run_job(name: str, tables: str) -> list[dict]:
        return records(JOBS_WITH_SQL[name](spark, folders[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = query_duckdb(folders[tables], get_reference_sql(JOBS_WITH_SQL[name]))
    assert expected
    assert_same_rows(results[name, tables].result(), expected)
