"""Test that every query with reference SQL returns the same rows and schema as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lotatlas.duckdb_sql import has_sql_statement
from lotatlas.registry import all_queries
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_executed_plan,
    settings,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_statement(name)]


def run_checks_concurrently(request, check):
    """Run `check` on the query of each selected test that uses the calling fixture; return futures by query name.

    On small tables, Spark scheduling overhead dominates the runtime, so running queries concurrently is much faster.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(check, name) for name in names}


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    def check_query(name):
        result_df = QUERIES[name](spark, sample_dir)
        assert_matches_sql(result_df, sample_dir, name)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_executed_plan(result_df),
        )

    return run_checks_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    def check_query(name):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)

    with settings(spark, LARGE_DATA_CONF):
        return run_checks_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    def check_query(name):
        result_df = QUERIES[name](spark, empty_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, empty_dir, name)
        else:
            assert len(result_df.collect()) == (
                13 if name == "replay_weekly_detail_runs" else 0
            )

    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, name):
    on_empty[name].result()
