"""Compare each named query with its reference SQL on realistic, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from fleetlake.cli.queries import discover_queries
from tests.awkward import SCHEMAS
from tests.support import assert_rows

QUERIES = discover_queries()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future of `(columns, rows)` per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name, tables_dir):
        result_df = QUERIES[name](spark, tables_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def run_sql(sql, tables_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_query_matches_reference_sql(request, results, name, tables):
    columns, rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(
        SQL[name], request.getfixturevalue(tables)
    )
    assert columns == expected_columns
    assert_rows(rows, expected_rows, tolerance=1e-9)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL[name]])
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result()[1] == []
