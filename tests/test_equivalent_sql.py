"""Check that each query with equivalent DuckDB SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlens.equivalent_sql import load_equivalent_sql, has_equivalent_sql
from spendlens.queries import discover_queries
from tests.support import assert_same_rows, connect_duckdb

QUERIES = discover_queries()
WITH_SQL = [name for name in QUERIES if has_equivalent_sql(name)]

# Results must not depend on these settings, so the edge-case dataset runs with non-default values.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["typical_data", "awkward_data", "empty_data"])
def runs(request, spark):
    """Run the selected queries in a thread pool and yield the data directory and their futures."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_data":
        for key, value in NON_DEFAULT_SETTINGS.items():
            session.conf.set(key, value)

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_queries = [case["name"] for case in cases if case["runs"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_duckdb(runs, name):
    data_dir, futures = runs
    columns, rows = futures[name].result()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_equivalent_sql(name))
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall(), tolerance=1e-12)
