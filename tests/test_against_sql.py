"""Compare the output of each job that has reference SQL with that query's result in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    get_sample_dir,
    settings,
)
from tickloom import streaming
from tickloom.jobs import discover_jobs, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
EMPTY_INPUT_ROW_COUNTS = {"warehouse_integrity_audit": 7, "approx_feed_distincts": 1}


def run_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Run the jobs needed by the selected tests and return futures of (rows, plan) by job name.

    The jobs are small, so running them concurrently is faster.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    # Run streaming jobs serially: PySpark cannot start a session's first two streams concurrently.
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        return {
            name: (streaming_pool if name in streaming.__all__ else batch_pool).submit(
                run_job, name
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark):
    return run_selected_jobs(request, spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_odd_as_if_large(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def assert_equals_sql(name, job_futures, data_dir):
    rows, plan = job_futures[name].result()
    assert_same_rows(rows, run_sql(data_dir, get_reference_sql(JOBS[name])))
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(on_sample, name):
    assert_equals_sql(name, on_sample, get_sample_dir("sf0.01"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_case_data(on_odd_as_if_large, odd_dir, name):
    assert_equals_sql(name, on_odd_as_if_large, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(on_empty, name):
    rows, _ = on_empty[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("other", [[], [("b", 1.0)], [("a", 1.00001)], [("a", None)]])
def test_assert_same_rows_detects_mismatches(spark, other):
    schema = "name string, value double"
    with pytest.raises(AssertionError):
        assert_same_rows(
            create_df(spark, schema, [("a", 1.0)]), create_arrow_table(schema, other)
        )
