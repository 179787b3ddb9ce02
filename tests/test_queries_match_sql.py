"""Compare each deterministic query with its DuckDB reference SQL on typical, edge-case and degenerate datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickcast.plans.catalog import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, barren_dir):
    """Run the selected comparisons concurrently, since Spark overhead dominates on tables this small."""
    data_dirs = {"ordinary": small_dir, "odd": odd_dir, "barren": barren_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            SQL_STATEMENTS[name],
            data_dirs[tables],
            tolerance=1e-7,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["ordinary", "odd", "barren"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
