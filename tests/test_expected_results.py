"""Tests that compare each query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starloom.queries.catalog import all_queries
from tests.extreme_tables import generate_edge_case_rows
from tests.support import assert_matches_sql, write_tables

QUERIES = all_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
QUERIES_WITH_SKEW_HANDLING = [
    "dim_order_change_log",
    "dim_order_compaction",
    "dim_order_integrity_check",
    "dim_order_load",
    "dim_order_repair",
    "late_header_tracking",
    "lines_with_headers",
    "order_fact_build",
    "order_load_reconciliation",
    "returns_fact_build",
    "source_delete_detect",
    "strict_line_validation",
    "surrogate_key_assign",
]
EMPTY_INPUT_ROW_COUNTS = {
    "source_tables_extract": 6,
    "database_staging_export": 19,
    "dashboard_dataset_refresh": 21,
}


def run_concurrently(request, check):
    """Run `check` for each selected test using this fixture, in threads as it mostly blocks."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in query_names}


@pytest.fixture(scope="module")
def extreme_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="module", params=["dirty_tables", "extreme_tables"])
def comparisons(request, spark):
    folder = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), folder, EXPECTED_SQL[name])

    return run_concurrently(request, compare)


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, folder).collect()
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SKEW_HANDLING)
def test_skew_handling_preserves_results(spark, dirty_tables, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, dirty_tables), dirty_tables, EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(results_without_input, name):
    assert len(results_without_input[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
