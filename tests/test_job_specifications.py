"""Compare jobs with exact results against their DuckDB reference SQL in four input scenarios."""

import pytest

from tests.support import (
    assert_matches_reference_sql,
    running,
    get_selected_jobs,
    get_reference_sql,
)
from vicinal.jobs.catalog import JOBS

JOBS_WITH_REFERENCE_SQL = [job for job in JOBS if get_reference_sql(job)]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_tables):
    with running(spark, sample_tables, get_selected_jobs(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_tables):
    with running(spark, odd_tables, get_selected_jobs(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def without_broadcasts(request, cramped, odd_tables):
    with running(cramped, odd_tables, get_selected_jobs(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    with running(spark, empty_tables, get_selected_jobs(request)) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_sample_tables(job, on_sample, sample_tables):
    actual = on_sample[job].result()
    assert actual.num_rows > 0
    assert_matches_reference_sql(actual, job, sample_tables)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_edge_case_rows(job, on_odd_rows, odd_tables):
    actual = on_odd_rows[job].result()
    assert actual.num_rows > 0
    assert_matches_reference_sql(actual, job, odd_tables)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_large_input_code_paths(job, without_broadcasts, odd_tables):
    assert_matches_reference_sql(without_broadcasts[job].result(), job, odd_tables)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(job, on_empty_tables, empty_tables):
    actual = on_empty_tables[job].result()
    if job in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(actual, job, empty_tables)
    else:
        assert actual.num_rows == 0
