"""Helpers for building small test inputs and comparing results."""

import math
import os
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from spendlens.equivalent_sql import load_equivalent_sql
from spendlens.operators.cleaning import build_silver
from spendlens.schema import BRONZE_SCHEMA, CLEAN_COLUMNS, RECORD_SCHEMA

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)

LINES = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "raw_line": pa.string(),
    }
)
BUDGETS = pa.schema(
    {
        "entry_id": pa.int64(),
        "campaign_id": pa.string(),
        "month": pa.date32(),
        "amount": pa.float64(),
    }
)
TABLES = {
    "ad_days": to_arrow_schema(BRONZE_SCHEMA.toNullable()),
    "ad_pull": to_arrow_schema(RECORD_SCHEMA.toNullable()),
    "ad_csv_lines": LINES,
    "ad_json_lines": LINES,
    "campaign_budgets": BUDGETS,
}


def data_folder(name):
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def day(number):
    """Return the date for a 1-based day of the year in 2025."""
    return date(2024, 12, 31) + timedelta(days=number)


def later(hours):
    return NOON + timedelta(hours=hours)


def record(ad_id="a", **values):
    """Build a default bronze record with optional column overrides."""
    return {
        "ad_id": ad_id,
        "ad_set_id": "s1",
        "campaign_id": "c1",
        "campaign_name": "Spring",
        "ad_set_name": "gardeners",
        "ad_name": "still",
        "objective": "PURCHASES",
        "status": "ACTIVE",
        "spend": 100.0,
        "impressions": 10_000,
        "clicks": 200,
        "conversions": 10,
        "reach": 8_000,
        "video_views": 0,
        "date": day(1),
        "ingested_at": NOON,
    } | values


def non_performing_record(ad_id="a", **values):
    """Build a record that the default rule flags as non-performing."""
    return record(ad_id, **{"clicks": 1, "conversions": 0} | values)


def export_lines(raw_lines, file_name="export", received_at=NOON, first_id=0):
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": received_at,
            "raw_line": line,
        }
        for line_id, line in enumerate(raw_lines, first_id)
    ]


def _frame(spark, rows, table_name):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), TABLES[table_name]))


def bronze_frame(spark, records):
    return _frame(spark, records, "ad_days")


def silver_frame(spark, records):
    return build_silver(bronze_frame(spark, records))


def pull_frame(spark, records):
    return _frame(spark, records, "ad_pull")


def budgets_frame(spark, entries):
    """Build a budget ledger DataFrame from (campaign_id, month, amount) entries."""
    rows = [dict(zip(BUDGETS.names, (n, *entry))) for n, entry in enumerate(entries)]
    return _frame(spark, rows, "campaign_budgets")


def lines_frame(spark, lines):
    return _frame(spark, lines, "ad_csv_lines")


def write_deliveries(data_dir, **tables):
    """Write the source tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def silver_records(data_dir, *columns):
    """Compute the silver rows in DuckDB and return them as dictionaries."""
    with connect_duckdb(data_dir) as connection:
        silver = connection.sql(load_equivalent_sql("silver_build"))
        return silver.select(*(columns or CLEAN_COLUMNS)).to_arrow_table().to_pylist()


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def _normalize_rows(rows):
    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    )
    return sorted(utc_rows, key=_sort_key)


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that two collections have the same rows and Python types, ignoring row order."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def values(df, *columns):
    """Collect the given DataFrame columns as tuples, without sorting the rows."""
    return [tuple(row) for row in df.select(*columns).collect()]


def data_files(directory):
    return {str(path) for path in Path(directory).rglob("part-*")}


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def data_movements(spark, kinds=("Scan", "Exchange", "Execute Insert")):
    """Yield a list that is filled on exit with the block's scan, shuffle and write plan nodes.

    Each node has `name`, `text` and `metrics`. Pass name prefixes as `kinds` to capture other nodes.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList(status_store.executionsCount() - 1, 1)
            .head()
            .executionId()
        )

    def get_plan_nodes(execution_id):
        entries = as_java(status_store.executionMetrics(execution_id)).entrySet()
        metric_values = {entry.getKey(): entry.getValue() for entry in entries}
        return [
            SimpleNamespace(
                name=node.name(),
                text=node.desc(),
                metrics={
                    m.name(): metric_values.get(m.accumulatorId())
                    for m in as_java(node.metrics())
                },
            )
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith(kinds)
        ]

    spark.range(1).count()
    captured_nodes = []
    baseline_id = get_last_execution_id()
    yield captured_nodes
    execution_ids = [
        n
        for n in range(baseline_id + 1, get_last_execution_id() + 1)
        if status_store.execution(n).isDefined()
    ]
    captured_nodes += [
        node for execution_id in execution_ids for node in get_plan_nodes(execution_id)
    ]


def total(nodes, prefix, metric):
    """Sum a counter metric over the plan nodes whose name starts with `prefix`."""
    metric_values = (
        node.metrics[metric] or "0" for node in nodes if node.name.startswith(prefix)
    )
    return sum(int(value.replace(",", "")) for value in metric_values)


def largest_task_bytes(nodes):
    """Return the highest per-task peak memory across the plan nodes, in bytes."""
    # Each metric string lists the total first and the per-task maximum last.
    metric_values = (node.metrics["peak memory"] or "0 B" for node in nodes)
    task_peaks = (
        re.findall(r"([\d.]+) ([BKMG])", value)[-1] for value in metric_values
    )
    return max(float(size) * 1024 ** "BKMG".index(unit) for size, unit in task_peaks)
