"""Tests that task sizes and shuffle volumes stay bounded regardless of session configuration."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.equivalent_sql import load_equivalent_sql
from spendlens.operators import changes, layout
from spendlens.operators.cleaning import build_silver
from spendlens.operators.joins import prefilter_by_keys
from spendlens.operators.versions import compact, current_versions
from spendlens.plans import incremental, retention, stages, star_schema
from spendlens.queries import discover_queries
from spendlens.session import MAX_SCAN_BYTES, SCAN_SIZE_SETTING, limit_scan_size
from spendlens.sources import deliveries
from spendlens.sources.partitioned import PartitionedTable
from spendlens.streaming import writers
from spendlens.streaming.replay import deliver_batch
from spendlens.streaming.state import BATCH_ID, AdDayState
from tests.support import (
    NOON,
    TABLES,
    assert_same_rows,
    bronze_frame,
    data_files,
    data_movements,
    day,
    connect_duckdb,
    largest_task_bytes,
    later,
    pull_frame,
    record,
    settings,
    total,
    values,
    non_performing_record,
    write_deliveries,
)

ADS, DAYS = 25, 40
ROWS = ADS * DAYS

# Session settings under which Spark would pack 32 of the daily files into one input partition.
LARGE_TASKS = {
    SCAN_SIZE_SETTING: "128m",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

SORTING_QUERIES = [
    "refresh_restart",
    "window_retention",
    "reports_backfill",
    "campaign_summary_incremental",
    "silver_upsert",
    "ad_attribute_history",
    "full_refresh",
    "gold_campaign_summary",
    "gold_kpi_summary",
    "gold_non_performing_ads",
    "snapshot_overwrite",
    "approx_active_ads",
    "approx_kpi_quantiles",
    "date_backfill",
    "segment_cube",
    "bronze_compaction",
    "creative_recommendations",
]


@pytest.fixture(scope="module")
def daily_files(tmp_path_factory):
    """Write one history file per day and a pull that restates one ad-day; return the folder."""
    folder = tmp_path_factory.mktemp("daily")
    Path(folder, "ad_days.parquet").mkdir()
    for day_number in range(1, DAYS + 1):
        rows = [record(f"ad {n}", date=day(day_number)) for n in range(ADS)]
        daily_table = pa.Table.from_pylist(rows, TABLES["ad_days"])
        pq.write_table(
            daily_table, folder / "ad_days.parquet" / f"{day_number}.parquet"
        )
    pull = pa.Table.from_pylist(
        [record("ad 0", date=day(DAYS), spend=7.0)], TABLES["ad_pull"]
    )
    pq.write_table(pull, folder / "ad_pull.parquet")
    return str(folder)


def count_shuffled_rows(plan_nodes):
    return total(plan_nodes, "Exchange", "shuffle records written")


@pytest.mark.parametrize("size", ["128m", "1GB", "134217728b", "20000000"])
def test_scan_size_above_limit_is_capped(spark, size):
    with settings(spark, {SCAN_SIZE_SETTING: size}):
        limit_scan_size(spark)
        assert spark.conf.get(SCAN_SIZE_SETTING) == str(MAX_SCAN_BYTES)


@pytest.mark.parametrize("size", ["16m", "512k", "1000"])
def test_scan_size_within_limit_is_unchanged(spark, size):
    with settings(spark, {SCAN_SIZE_SETTING: size}):
        limit_scan_size(spark)
        assert spark.conf.get(SCAN_SIZE_SETTING) == size


def test_silver_is_clustered_by_ad_and_file_count_scales_with_rows(
    spark, warehouse, daily_files, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", ROWS // 4)
    counts = stages.publish_silver(
        warehouse, deliveries.landed(spark, daily_files), NOON
    )
    files = [
        pq.ParquetFile(path) for path in data_files(warehouse.folder(stages.SILVER))
    ]
    ads = [file.read(["ad_id"])["ad_id"].to_pylist() for file in files]
    assert counts["bronze_rows"] == ROWS and len(files) == 4
    assert sum(len(set(ids)) for ids in ads) == ADS and all(
        ids == sorted(ids) for ids in ads
    )
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


@pytest.mark.parametrize("by_date", [False, True])
def test_hot_key_is_deduplicated_before_repartitioning(spark, monkeypatch, by_date):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 50)
    rows = [record("hot", spend=float(n), date=None) for n in range(300)] + [
        record("calm")
    ]
    bronze = bronze_frame(spark, rows)
    repartitioned = layout.repartition_by_ad_day(bronze, by_date)
    assert repartitioned.rows_read == len(rows)
    assert_same_rows(
        repartitioned.records.collect(), current_versions(bronze).collect()
    )


def test_snapshot_merge_shuffles_only_affected_days(spark, warehouse, daily_files):
    undated_df = bronze_frame(spark, [record("undated", date=None)])
    stages.publish_silver(
        warehouse, deliveries.landed(spark, daily_files).union(undated_df), NOON
    )
    silver = warehouse.read(stages.SILVER)
    pull = pull_frame(
        spark, [record("ad 0", spend=0.0), record("ad 1", spend=7.0), record("new")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with data_movements(spark) as plan_nodes:
            merged_rows = changes.apply_pull_to_affected_days(
                silver, pull, later(1)
            ).collect()
    assert 0 < count_shuffled_rows(plan_nodes) < 2 * ADS
    assert_same_rows(merged_rows, changes.apply_pull(silver, pull, later(1)).collect())


def test_dimension_joins_shuffle_facts_once(spark, warehouse, daily_files):
    stages.publish_silver(warehouse, deliveries.landed(spark, daily_files), NOON)
    star_schema.publish_star_schema(warehouse)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with data_movements(spark) as plan_nodes:
            assert len(star_schema.read_star_schema(warehouse).collect()) == ROWS
    assert ROWS <= count_shuffled_rows(plan_nodes) < 1.5 * ROWS


def test_prefilter_drops_most_unmatched_rows_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 1000")
    retained = set(
        values(prefilter_by_keys(df, keys_df, ["key"], count=1000, limit=250), "key")
    )
    assert set(values(keys_df, "key")) <= retained and len(retained) < 1500


def test_large_batch_looks_up_only_matching_state_rows(spark, warehouse):
    existing = [
        record(f"ad {n}", date=date) for n in range(50) for date in (day(1), None)
    ]
    existing = bronze_frame(spark, existing).withColumn(BATCH_ID, F.lit(0).cast("long"))
    table = PartitionedTable(warehouse, "state").declare(existing.schema)
    state = AdDayState(table, broadcast_limit=2)
    state.add(existing)
    new_day_rows = [record(f"ad {n}", date=day(2)) for n in range(200)]
    batch_df = bronze_frame(
        spark, [*new_day_rows, record("ad 3"), record("ad 4", date=None)]
    )
    history_df = state.with_history(batch_df, 1).filter(F.col(BATCH_ID) == 0)
    assert_same_rows(
        values(history_df, "ad_id", "date"), [("ad 3", day(1)), ("ad 4", None)]
    )


def test_silver_stream_shuffles_batch_once(spark, warehouse, daily_files):
    bronze = deliveries.landed(spark, daily_files)
    with data_movements(spark) as plan_nodes:
        deliver_batch(
            writers.silver_writer,
            warehouse,
            bronze.coalesce(1),
            f"{warehouse.root}/_landing",
        )
    assert ROWS <= count_shuffled_rows(plan_nodes) < 1.5 * ROWS
    assert warehouse.read(writers.LIVE_SILVER).count() == ROWS


def test_partitioned_silver_shuffles_once_and_has_one_file_per_day(
    spark, warehouse, daily_files
):
    with data_movements(spark) as plan_nodes:
        stages.publish_silver(
            warehouse, deliveries.landed(spark, daily_files), NOON, by_date=True
        )
    assert ROWS <= count_shuffled_rows(plan_nodes) < 1.5 * ROWS
    assert len(data_files(warehouse.folder(stages.SILVER))) == DAYS


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_history_is_scanned_in_small_partitions(spark, daily_files, name):
    session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    for setting, value in LARGE_TASKS.items():
        session.conf.set(setting, value)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        discover_queries()[name](session, daily_files).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_infos = filter(
        None, (tracker.getStageInfo(sid) for job in jobs for sid in job.stageIds)
    )
    # Spark's file open cost is 4 MB, so four files fill an input partition.
    assert max(stage.numTasks for stage in stage_infos) >= DAYS // 4


def test_records_are_range_partitioned_by_ad_id(spark, daily_files, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", ROWS // 4)
    df = layout.repartition_by_ad_day(deliveries.landed(spark, daily_files)).records
    partition_ids = [
        pid for _, pid in sorted(values(df, "ad_id", F.spark_partition_id()))
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) == 4


def test_counting_records_does_not_shuffle_one_row_per_ad(spark):
    df = spark.range(20_000, numPartitions=2).select(
        F.col("id").cast("string").alias("ad_id")
    )
    with data_movements(spark) as plan_nodes:
        assert (
            layout.repartition_by_ad_day(df.withColumn("date", F.lit(day(1)))).rows_read
            == 20_000
        )
    assert 0 < count_shuffled_rows(plan_nodes) < 2_100


def test_expired_records_are_archived_without_a_shuffle(spark, warehouse, daily_files):
    stages.publish_bronze(warehouse, deliveries.landed(spark, daily_files), NOON)
    stages.publish_silver(warehouse, warehouse.read(stages.BRONZE), NOON)
    with data_movements(spark) as plan_nodes:
        retention.apply_retention(warehouse, day(DAYS), NOON, window_days=0)
    assert 0 < count_shuffled_rows(plan_nodes) < ROWS / 2
    assert warehouse.read(retention.ARCHIVE).count() == ROWS - ADS


def count_restatement_shuffled_rows(job, spark, warehouse):
    """Count the rows that `job` shuffles for a pull that restates all `ROWS` existing ad-days."""
    df = pull_frame(
        spark, [record(f"ad {n // 10}", date=day(n % 10)) for n in range(ROWS)]
    )
    stages.publish_silver(warehouse, df, NOON, by_date=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with data_movements(spark) as plan_nodes:
            job(warehouse, df.withColumn("spend", F.lit(7.0)), later(1))
    assert values(warehouse.read(stages.SILVER), "spend") == [(7.0,)] * ROWS
    return count_shuffled_rows(plan_nodes)


def test_backfill_with_reports_shuffles_incoming_rows_once(spark, warehouse):
    job = incremental.backfill_days_and_reports
    assert ROWS <= count_restatement_shuffled_rows(job, spark, warehouse) < 1.5 * ROWS


def test_merge_with_reports_shuffles_existing_and_incoming_rows_once(spark, warehouse):
    job = incremental.merge_pull_and_reports
    assert (
        2 * ROWS <= count_restatement_shuffled_rows(job, spark, warehouse) < 2.5 * ROWS
    )


@pytest.mark.parametrize(
    "task_rows", [2, layout.MAX_TASK_ROWS], ids=["huge ad", "ordinary"]
)
def test_merge_by_date_preserves_existing_flags_and_prefers_incoming_versions(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", task_rows)
    existing = [
        record(ad, campaign_id=ad, date=None) for ad in ("kept", "lowered", "refunded")
    ]
    silver = build_silver(bronze_frame(spark, existing), NOON).withColumns(
        {"is_non_performing": F.lit(True), "cpc": F.lit(None).cast("double")}
    )
    incoming = [
        record("lowered", date=None, spend=7.0, ingested_at=None, campaign_id=None),
        record(
            "lowered", date=None, spend=5.0, ingested_at=None, campaign_id="superseded"
        ),
        record("refunded", date=None, spend=0.0, campaign_id="invalid"),
        record("refunded", date=None, ingested_at=None, campaign_id="superseded"),
    ]
    pull = bronze_frame(spark, incoming)
    merged = changes.merge_by_date(silver, pull, later(1))
    assert_same_rows(
        merged.rows.collect(), changes.apply_pull(silver, pull, later(1)).collect()
    )
    affected_campaigns = values(merged.touched_groups, "campaign_id")
    assert_same_rows(affected_campaigns, [("lowered",), ("refunded",), (None,)])


def test_merge_shuffles_existing_and_incoming_rows_once(spark, warehouse):
    job = incremental.merge_pull
    assert (
        2 * ROWS <= count_restatement_shuffled_rows(job, spark, warehouse) < 2.5 * ROWS
    )


def test_snapshot_overwrite_scales_partitions_with_pull_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 25)
    pull = [record(f"ad {n}") for n in range(100)]
    folder = write_deliveries(tmp_path, ad_days=[record()], ad_pull=pull)
    snapshot_df = discover_queries()["snapshot_overwrite"](spark, folder)
    assert snapshot_df.count() == 100 and len(snapshot_df.inputFiles()) == 4


def test_backfill_shuffles_incoming_rows_once(spark, warehouse):
    job = incremental.backfill_days
    assert ROWS <= count_restatement_shuffled_rows(job, spark, warehouse) < 1.5 * ROWS


def test_compaction_counts_and_deduplicates_versions_in_one_shuffle(spark, daily_files):
    with data_movements(spark) as plan_nodes:
        compacted_df = discover_queries()["bronze_compaction"](spark, daily_files)
    assert ROWS <= count_shuffled_rows(plan_nodes) < 1.5 * ROWS
    assert_same_rows(
        compacted_df.collect(), compact(deliveries.landed(spark, daily_files)).collect()
    )


@pytest.mark.parametrize(
    "task_rows", [50, layout.MAX_TASK_ROWS], ids=["huge ad", "ordinary"]
)
def test_compaction_counts_all_versions_of_hot_key(spark, monkeypatch, task_rows):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", task_rows)
    rows = [record("hot", spend=float(n), date=None) for n in range(300)] + [
        record("calm")
    ]
    compacted_df = layout.compact_by_ad(bronze_frame(spark, rows))
    expected = [("hot", 299.0, 300), ("calm", 100.0, 1)]
    assert_same_rows(values(compacted_df, "ad_id", "spend", "versions"), expected)


def assert_a_large_row_group_is_not_sorted_whole(
    query_name, spark, folder, monkeypatch
):
    """Assert that only small input partitions are presorted and results match in both cases."""
    history = [
        record(
            f"ad {n % 40}", date=day(n % 3), spend=float(n), clicks=n % 2, conversions=0
        )
        for n in range(200)
    ]
    folder = write_deliveries(
        folder, ad_days=history, ad_pull=[record("ad 0", spend=7.0)]
    )

    def run_query(max_task_rows):
        monkeypatch.setattr(layout, "MAX_TASK_ROWS", max_task_rows)
        with data_movements(spark, kinds="Sort") as sort_nodes:
            result_df = discover_queries()[query_name](spark, folder)
        # Only the post-shuffle sort references ingested_at.
        is_presorted = any(
            "ad_id" in s.text and "ingested_at" not in s.text for s in sort_nodes
        )
        return result_df.collect(), is_presorted

    (expected, small_is_presorted), (actual, large_is_presorted) = run_query(
        200
    ), run_query(25)
    assert small_is_presorted and not large_is_presorted
    assert expected
    assert_same_rows(actual, expected)


def test_full_refresh_does_not_presort_large_row_group(spark, tmp_path, monkeypatch):
    assert_a_large_row_group_is_not_sorted_whole(
        "full_refresh", spark, tmp_path, monkeypatch
    )


def test_campaign_summary_does_not_presort_large_row_group(
    spark, tmp_path, monkeypatch
):
    query_name = "gold_campaign_summary"
    assert_a_large_row_group_is_not_sorted_whole(
        query_name, spark, tmp_path, monkeypatch
    )


def test_kpi_summary_does_not_presort_large_row_group(spark, tmp_path, monkeypatch):
    assert_a_large_row_group_is_not_sorted_whole(
        "gold_kpi_summary", spark, tmp_path, monkeypatch
    )


def test_non_performing_ads_does_not_presort_large_row_group(
    spark, tmp_path, monkeypatch
):
    query_name = "gold_non_performing_ads"
    assert_a_large_row_group_is_not_sorted_whole(
        query_name, spark, tmp_path, monkeypatch
    )


@pytest.mark.parametrize("by_date", [False, True])
def test_hot_key_in_large_input_partition_keeps_current_versions(
    spark, monkeypatch, by_date
):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 50)
    spends = {None: [1.0, float("nan")], day(1): [None, -3.0], day(2): [None]}
    rows = [
        record("hot", date=d, spend=spend, status=None)
        for d in spends
        for spend in spends[d]
    ]
    batch_ids_df = spark.range(3, 63).toDF(BATCH_ID)
    bronze = bronze_frame(spark, rows).crossJoin(batch_ids_df).coalesce(1)
    repartitioned = layout.repartition_by_ad_day(bronze, by_date, then_by=BATCH_ID)
    expected = [(date, versions[-1], 3) for date, versions in spends.items()]
    assert repartitioned.rows_read == 300
    assert_same_rows(values(repartitioned.records, "date", "spend", BATCH_ID), expected)


def assert_a_huge_ad_is_not_sorted_whole(query_name, spark, folder, monkeypatch):
    """Assert no task sorts all restatements or duplicates of an ad-day, even from one row group."""
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 250)
    num_versions, label = 2_000, "x" * 40_000
    restated = [
        non_performing_record("hot", spend=float(n), ad_name=label)
        for n in range(num_versions)
    ]
    duplicates = [non_performing_record("hot", date=None, ad_name=label)] * num_versions
    other_ads = [
        non_performing_record(f"ad {n % 40}", spend=float(n)) for n in range(80)
    ]
    folder = write_deliveries(folder, ad_days=restated + duplicates + other_ads)
    with data_movements(spark, kinds="Sort") as sort_nodes:
        actual = discover_queries()[query_name](spark, folder).collect()
    assert 0 < largest_task_bytes(sort_nodes) < num_versions * len(label)
    with connect_duckdb(folder) as connection:
        assert_same_rows(
            actual, connection.sql(load_equivalent_sql(query_name)).fetchall()
        )


def test_campaign_summary_does_not_sort_hot_key_in_one_task(
    spark, tmp_path, monkeypatch
):
    assert_a_huge_ad_is_not_sorted_whole(
        "gold_campaign_summary", spark, tmp_path, monkeypatch
    )


def test_kpi_summary_does_not_sort_hot_key_in_one_task(spark, tmp_path, monkeypatch):
    assert_a_huge_ad_is_not_sorted_whole(
        "gold_kpi_summary", spark, tmp_path, monkeypatch
    )


def test_non_performing_ads_does_not_sort_hot_key_in_one_task(
    spark, tmp_path, monkeypatch
):
    assert_a_huge_ad_is_not_sorted_whole(
        "gold_non_performing_ads", spark, tmp_path, monkeypatch
    )
