import json

import pytest

from spendlens import cli
from spendlens.operators.reports import CAMPAIGN_SUMMARY, KPI_SUMMARY
from spendlens.plans.stages import BRONZE, SILVER
from spendlens.queries import discover_queries
from spendlens.streaming.writers import WASTE_ALERTS
from tests.support import (
    NOON,
    assert_same_rows,
    bronze_frame,
    later,
    record,
    values,
    non_performing_record,
    write_deliveries,
)


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(name, *options):
        warehouse_args = ["--root", warehouse.root, "--database", warehouse.database]
        cli.main(
            [
                name,
                *map(str, options),
                *([] if name in ("generate", "query") else warehouse_args),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_on_demo_data(run, warehouse, tmp_path):
    run("generate", "--output", tmp_path / "history", "--rows", 20)
    run("generate", "--output", tmp_path / "pull", "--rows", 25)
    counts = json.loads(run("refresh", "--input", tmp_path / "history", "--by-date"))
    assert counts["bronze_rows"] == counts["silver_rows"] == 20
    run("merge", "--input", tmp_path / "pull")
    assert (
        sum(row.total_ads for row in warehouse.read(CAMPAIGN_SUMMARY).collect()) == 25
    )
    assert warehouse.read(KPI_SUMMARY).first().total_ads == 25
    run("backfill", "--input", tmp_path / "pull")
    assert warehouse.read(SILVER).count() == 25


def test_bronze_preserves_historical_ingested_at_and_timestamps_new_rows(
    run, warehouse, tmp_path
):
    write_deliveries(tmp_path, ad_days=[record("old")], ad_pull=[record("new")])
    inputs = [tmp_path / "ad_days.parquet", tmp_path / "ad_pull.parquet"]
    run("bronze", "--input", *inputs, "--run-time", later(24).isoformat())
    bronze_rows = values(warehouse.read(BRONZE), "ad_id", "ingested_at")
    assert_same_rows(bronze_rows, [("old", NOON), ("new", later(24))])


def test_each_stage_runs_individually(run, warehouse, tmp_path):
    # The last two lines are deliberately malformed so that they are rejected.
    lines = [
        '{"ad_id":"a","spend":20,"impressions":900}',
        "cut off",
        '{"ad_id":"b","spend":"$5"}',
    ]
    (tmp_path / "export.json").write_text("\n".join(lines))
    counts = json.loads(run("bronze", "--input", tmp_path, "--input-format", "json"))
    assert counts["rejected_lines"] == 2
    assert json.loads(run("recover")) == {"recovered_lines": 1}
    assert json.loads(run("silver", "--spend-above", 10))["flagged_rows"] == 1
    run("gold", "--run-time", "1970-01-01T00:01:00")
    summary = warehouse.read(KPI_SUMMARY).first()
    assert (summary.total_wasted_spend, summary.updated_at.timestamp()) == (20.0, 60)


def test_stream_processes_new_data_on_each_run(spark, run, warehouse, tmp_path):
    for row, expected_state in (
        (non_performing_record(), "open"),
        (record(ingested_at=later(1)), "withdrawn"),
    ):
        bronze_frame(spark, [row]).write.mode("append").parquet(str(tmp_path))
        run("stream", "alerts", "--input", tmp_path)
        assert values(warehouse.read(WASTE_ALERTS), "alert_state") == [
            (expected_state,)
        ]


def test_query_command_prints_or_writes_results(spark, run, awkward_data, tmp_path):
    assert "flagged_rows" in run("query", "run_counts", "--data", awkward_data)
    run("query", "latest_days", "--data", awkward_data, "--output", tmp_path / "days")
    assert spark.read.parquet(str(tmp_path / "days")).count() == 5


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
