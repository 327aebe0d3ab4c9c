"""Scalability and data skew tests based on query plans and partition sizes."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spendlens.analytics import queries as analytics
from spendlens.models.creative_lift import fit_creative_lifts
from spendlens.operators import glances, reports
from spendlens.operators import queries as views
from spendlens.operators.cleaning import build_silver
from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals
from spendlens.operators.versions import compact, mark_current
from spendlens.plans import stages
from spendlens.quality import queries as quality
from spendlens.sources import deliveries, exports
from spendlens.sources.repairs import STANDARD_REPAIRS
from spendlens.sources.synthetic import synthetic_ads
from tests.support import NOON, assert_same_rows, data_movements, day, settings, total

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def whole_plans(monkeypatch):
    """Disable checkpointing in the preview queries so their plans show the full lineage."""
    monkeypatch.setattr(glances, "checkpoint", lambda df: df)


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def largest_task_share(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


def test_silver_drops_duplicates_before_its_only_shuffle(spark, typical_data, plan):
    plan_nodes = operators(plan(build_silver(deliveries.landed(spark, typical_data))))
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_compaction_joins_counts_without_extra_shuffle(spark, typical_data, plan):
    plan_nodes = operators(plan(compact(deliveries.landed(spark, typical_data))))
    assert plan_nodes.count("Exchange") == 2 and "BroadcastExchange" not in plan_nodes


def test_metric_queries_prune_label_columns(spark, typical_data, plan):
    trend_df = reports.daily_trend(deliveries.silver(spark, typical_data))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan(trend_df))
    assert read_schema.count(":string") == 1


@pytest.mark.usefixtures("whole_plans")
def test_latest_days_pushes_down_date_filter_and_prunes_label_columns(
    spark, typical_data, plan
):
    plan_text = plan(views.latest_days(spark, typical_data))
    assert re.search(r"PushedFilters: .*In\(date", plan_text)
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan_text)
    assert read_schema.count(":string") == 1


def test_change_feed_pushes_down_date_filter(spark, typical_data, plan):
    plan_text = plan(views.silver_change_feed(spark, typical_data))
    assert re.search(r"PushedFilters: .*In\(date", plan_text)


@pytest.mark.parametrize(
    "query", [views.top_non_performing, views.latest_days, views.kpi_preview]
)
@pytest.mark.usefixtures("whole_plans")
def test_preview_queries_avoid_global_sort(spark, typical_data, plan, query):
    plan_text = plan(query(spark, typical_data))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "query", [analytics.top_wasters_per_campaign, quality.audit_sample]
)
def test_top_n_per_campaign_applies_limit_before_shuffle(
    spark, typical_data, plan, query
):
    assert re.search(
        r"Arguments: \[campaign_id.*Partial", plan(query(spark, typical_data))
    )


@pytest.mark.parametrize("parse", exports.PARSERS.values(), ids=exports.PARSERS)
@pytest.mark.parametrize(
    "repairs", [exports.NO_REPAIRS, STANDARD_REPAIRS], ids=["strict", "mild"]
)
def test_parser_codegen_fits_jit_method_size_limit(
    spark, typical_data, capsys, parse, repairs
):
    parsed_df = parse(deliveries.read_csv_lines(spark, typical_data), repairs)
    exports.accepted_records(parsed_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) <= 8000


def test_reports_are_written_without_global_sort_or_extra_scan(
    spark, awkward_data, warehouse
):
    stages.publish_silver(warehouse, deliveries.landed(spark, awkward_data), NOON)
    with data_movements(spark) as plan_nodes:
        stages.publish_reports(warehouse, NOON)
    assert not any("rangepartitioning" in node.text for node in plan_nodes)
    assert sum(node.name.startswith("Scan parquet") for node in plan_nodes) == len(
        reports.REPORTS
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (quality.resent_export_files, deliveries.export_lines),
        (quality.label_spellings, deliveries.landed),
    ],
)
def test_self_join_checks_scan_input_once(spark, typical_data, query, source):
    with data_movements(spark) as plan_nodes:
        query(spark, typical_data).collect()
    row_count = source(spark, typical_data).count()
    assert total(plan_nodes, "Scan parquet", "number of output rows") == row_count


def test_lift_model_shuffles_by_campaign_once_and_matches_without_broadcast(
    spark, typical_data
):
    silver = deliveries.silver(
        spark, typical_data, "campaign_id", "ad_name"
    ).checkpoint()
    with data_movements(spark) as plan_nodes:
        lifts = fit_creative_lifts(silver, iterations=3).collect()
    campaign_nodes = [
        n for n in plan_nodes if re.search(r"ing\(campaign_id#\d+, \d", n.text)
    ]
    assert total(campaign_nodes, "Exchange", "shuffle records written") == sum(
        row.campaigns for row in lifts
    )
    no_broadcast_df = fit_creative_lifts(silver, iterations=3, broadcast_limit=0)
    assert_same_rows(no_broadcast_df.collect(), lifts, tolerance=1e-12)


def test_mark_current_keeps_hot_key_spread_across_partitions(spark):
    is_hot = F.col("impressions") % 2 == 0
    bronze = (
        synthetic_ads(spark, 6000)
        .repartition(32)
        .withColumns(
            {
                "ad_id": F.when(is_hot, "hot").otherwise(F.col("ad_id")),
                "date": F.lit(day(1)),
            }
        )
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert largest_task_share(mark_current(bronze)) < 0.25


def test_joining_group_totals_splits_skewed_partition(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, F.col("id"))
    df = spark.range(0, 60_000, 1, 16).withColumn("key", skewed_key)
    totals_df = df.groupBy("key").agg(F.count("*").alias("rows"))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_COALESCE_SETTINGS | skew_join_settings):
        assert largest_task_share(join_on(df, totals_df, ["key"])) < 0.25


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_match_reference_without_partition_skew(spark, group):
    rng = random.Random(2)
    teams = [None] * 8 + ["a", "b"]
    rows = [(rng.choice(teams), rng.randint(-3, 3), n) for n in range(3000)]
    expected = []
    for team in set(teams) if group else ["everyone"]:
        group_rows = [row for row in rows if not group or row[0] == team]
        group_rows.sort(key=lambda row: (-row[1], row[2]))
        sums = list(accumulate((score for _, score, _ in group_rows), initial=0))
        expected += [
            (*row, prefix_sum, sums[-1]) for row, prefix_sum in zip(group_rows, sums)
        ]

    df = spark.createDataFrame(rows, "team string, score int, id int")
    with settings(spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        totals_df = running_totals(df, [F.desc("score"), "id"], ["score"], group)
        assert_same_rows(totals_df.collect(), expected)
        assert largest_task_share(totals_df) < 0.25
