"""Test that every job matches its reference SQL, if it has any, and handles empty input tables.

Small jobs spend most of their time on query planning, so the jobs in each test class run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millwright.cli import discover_jobs
from millwright.schemas import TABLE_SCHEMAS
from tests.compare import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.tables import CLUSTER_LIKE_CONF, append_input_tables, settings

JOBS = discover_jobs()
REFERENCE_SQL_BY_JOB = {
    name: get_reference_sql(job) for name, job in JOBS.items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_input_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="class")
def results(spark, request):
    """Submit the test class's selected jobs with its input tables and Spark config, and yield futures by job name."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with settings(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in selected_job_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnTheSample:
    tables, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
    def test_matches_reference_sql(self, results, sample_dir, name):
        assert_same_rows(
            results[name].result(),
            run_duckdb_query(sample_dir, REFERENCE_SQL_BY_JOB[name]),
        )


class TestOnAwkwardRowsSplitOverTasks:
    tables, settings = "awkward_dir", CLUSTER_LIKE_CONF

    @pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
    def test_matches_reference_sql(self, results, awkward_dir, name):
        expected = run_duckdb_query(awkward_dir, REFERENCE_SQL_BY_JOB[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", JOBS)
    def test_handles_empty_input(self, results, empty_dir, name):
        if name in REFERENCE_SQL_BY_JOB:
            assert_same_rows(
                results[name].result(),
                run_duckdb_query(empty_dir, REFERENCE_SQL_BY_JOB[name]),
            )
        else:
            assert results[name].result().num_rows == 0
