import os
import shutil

import pytest

from spendlens.operators.changes import build_change_feed, find_omitted_rows
from spendlens.operators.cleaning import build_silver
from spendlens.operators.reports import (
    CAMPAIGN_SUMMARY,
    DAILY_TREND,
    NON_PERFORMING_ADS,
    REPORTS,
    build_report,
)
from spendlens.plans import incremental, retention, stages
from spendlens.plans.stages import SILVER
from spendlens.sources.partitioned import PartitionedTable
from tests.support import (
    NOON,
    assert_same_rows,
    bronze_frame,
    data_files,
    data_movements,
    day,
    later,
    pull_frame,
    record,
    total,
    values,
    non_performing_record,
)

MERGED_AT = later(6)

STORED = [
    record("old day", date=day(1), campaign_id="quiet"),
    record("not pulled", date=day(2)),
    record("restated", date=day(2)),
    record("repeated", date=day(2)),
    record("moved", date=None, campaign_id="left empty"),
    record("refunded", date=day(3), campaign_id="refunded"),
]
PULL = [
    non_performing_record("restated", date=day(2), spend=70.0),
    record("restated", date=day(2), spend=5.0),
    record("repeated", date=day(2), video_views=None),
    record("moved", date=None),
    record("refunded", date=day(3), spend=0.0),
    record("added", date=day(4), campaign_id="new"),
    record("never valid", date=day(4), impressions=0),
]
EXPECTED_SILVER = [
    ("old day", 100.0, NOON),
    ("not pulled", 100.0, NOON),
    ("restated", 70.0, MERGED_AT),
    ("repeated", 100.0, MERGED_AT),
    ("moved", 100.0, MERGED_AT),
    ("added", 100.0, MERGED_AT),
]
EXPECTED_REPORT = [
    ("quiet", 100.0, NOON),
    ("c1", 370.0, MERGED_AT),
    ("new", 100.0, MERGED_AT),
]


@pytest.fixture
def stored(spark, warehouse):
    stages.publish_silver(warehouse, pull_frame(spark, STORED), NOON, by_date=True)
    return warehouse


@pytest.fixture
def pull(spark):
    return pull_frame(spark, PULL)


def silver_rows(warehouse):
    return values(warehouse.read(SILVER), "ad_id", "spend", "transformed_at")


def report_rows(warehouse):
    return values(
        warehouse.read(CAMPAIGN_SUMMARY), "campaign_id", "total_spend", "updated_at"
    )


def assert_reports_match_silver(warehouse):
    for name in REPORTS:
        merged_df = warehouse.read(name)
        rebuilt_df = build_report(name, warehouse.read(SILVER))
        assert_same_rows(
            merged_df.drop("updated_at").collect(),
            rebuilt_df.drop("updated_at").collect(),
        )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (incremental.merge_pull, EXPECTED_SILVER),
        (
            incremental.backfill_days,
            [row for row in EXPECTED_SILVER if row[0] != "not pulled"],
        ),
    ],
    ids=["merge", "backfill"],
)
def test_applying_pull_is_idempotent_and_preserves_other_partitions(
    stored, pull, job, expected
):
    unaffected_files = data_files(f"{stored.folder(SILVER)}/date={day(1)}")
    for _ in range(2):
        assert set(job(stored, pull, MERGED_AT)) == {None, day(2), day(3), day(4)}
        assert_same_rows(silver_rows(stored), expected)
    assert unaffected_files and unaffected_files <= data_files(stored.folder(SILVER))


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_only_affected_campaigns_are_refreshed(stored, pull, broadcast_limit):
    stages.publish_reports(stored, NOON, [CAMPAIGN_SUMMARY])
    for _ in range(2):
        incremental.merge_pull_and_reports(
            stored,
            pull,
            MERGED_AT,
            names=[CAMPAIGN_SUMMARY],
            broadcast_limit=broadcast_limit,
        )
        assert_same_rows(report_rows(stored), EXPECTED_REPORT)
    assert_same_rows(silver_rows(stored), EXPECTED_SILVER)


def test_merged_reports_match_rebuild_and_keep_timestamps_of_unaffected_days(
    stored, pull
):
    stages.publish_reports(stored, NOON)
    incremental.merge_pull_and_reports(stored, pull, MERGED_AT)
    assert_reports_match_silver(stored)
    assert_same_rows(
        values(stored.read(DAILY_TREND), "date", "updated_at"),
        [(day(1), NOON), (day(2), MERGED_AT), (day(4), MERGED_AT), (None, MERGED_AT)],
    )


def test_merge_does_not_scan_or_rewrite_unaffected_partitions(spark, warehouse, pull):
    old_rows = [non_performing_record(f"old {n}", date=day(1)) for n in range(2_000)]
    stages.publish_silver(
        warehouse, pull_frame(spark, STORED + old_rows), NOON, by_date=True
    )
    stages.publish_reports(warehouse, NOON)
    unaffected_files = data_files(
        f"{warehouse.folder(NON_PERFORMING_ADS)}/date={day(1)}"
    )
    with data_movements(spark) as plan_metrics:
        incremental.merge_pull_and_reports(warehouse, pull, MERGED_AT)
    assert 0 < total(plan_metrics, "Scan parquet", "number of output rows") < 500
    assert unaffected_files and unaffected_files <= data_files(
        warehouse.folder(NON_PERFORMING_ADS)
    )
    assert_reports_match_silver(warehouse)


@pytest.mark.parametrize(
    "job",
    [
        incremental.merge_pull,
        incremental.backfill_days,
        incremental.merge_pull_and_reports,
    ],
)
def test_later_refund_supersedes_earlier_version_in_same_pull(spark, stored, job):
    versions = [
        record("old day", spend=80.0),
        record("old day", spend=0.0, ingested_at=later(1)),
    ]
    job(stored, bronze_frame(spark, versions), MERGED_AT)
    assert {row[0] for row in silver_rows(stored)} == {
        row["ad_id"] for row in STORED[1:]
    }


def interrupt_after_staging(job, warehouse, pull, monkeypatch):
    """Fail a job after it stages its changes but before it updates any published table."""
    original_stage = PartitionedTable.stage

    def stage_and_crash(*args, **kwargs):
        original_stage(*args, **kwargs)
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "stage", stage_and_crash)
        job(warehouse, pull, MERGED_AT)


def test_retention_completes_reports_of_interrupted_merge(
    spark, stored, pull, monkeypatch
):
    stages.publish_bronze(stored, pull_frame(spark, STORED), NOON)
    stages.publish_reports(stored, NOON)
    interrupt_after_staging(
        incremental.merge_pull_and_reports, stored, pull, monkeypatch
    )
    assert retention.apply_retention(stored, day(5), MERGED_AT) == {"expired_days": 0}
    assert_same_rows(silver_rows(stored), EXPECTED_SILVER)
    assert_reports_match_silver(stored)


@pytest.mark.parametrize(
    "job", [incremental.merge_pull, incremental.merge_pull_and_reports]
)
def test_next_pull_completes_interrupted_merge_including_emptied_partition(
    spark, stored, pull, monkeypatch, job
):
    stages.publish_reports(stored, NOON)
    interrupt_after_staging(job, stored, pull, monkeypatch)
    job(stored, pull_frame(spark, [record("next", date=day(9))]), MERGED_AT)
    assert_same_rows(
        silver_rows(stored), [*EXPECTED_SILVER, ("next", 100.0, MERGED_AT)]
    )
    if job is incremental.merge_pull_and_reports:
        assert_reports_match_silver(stored)


def test_backfill_updates_reports_without_scanning_unaffected_partitions(
    spark, warehouse, pull
):
    old_rows = [
        non_performing_record(f"old {n}", date=day(1), campaign_id="quiet")
        for n in range(2_000)
    ]
    omitted_row = non_performing_record(
        "omitted", date=day(2), campaign_id="not in the pull"
    )
    initial_df = pull_frame(spark, [*STORED, *old_rows, omitted_row])
    stages.publish_silver(warehouse, initial_df, NOON, by_date=True)
    stages.publish_reports(warehouse, NOON)
    with data_movements(spark) as plan_metrics:
        incremental.backfill_days_and_reports(warehouse, pull, MERGED_AT)
    assert 0 < total(plan_metrics, "Scan parquet", "number of output rows") < 500
    assert_reports_match_silver(warehouse)
    expected = [
        ("quiet", 200_100.0, NOON),
        ("c1", 270.0, MERGED_AT),
        ("new", 100.0, MERGED_AT),
    ]
    assert_same_rows(report_rows(warehouse), expected)


def test_merge_completes_interrupted_backfill(spark, stored, pull, monkeypatch):
    stages.publish_reports(stored, NOON)
    interrupt_after_staging(
        incremental.backfill_days_and_reports, stored, pull, monkeypatch
    )
    next_pull = pull_frame(spark, [record("next", date=day(9))])
    incremental.merge_pull_and_reports(stored, next_pull, MERGED_AT)
    expected = [row for row in EXPECTED_SILVER if row[0] != "not pulled"]
    assert_same_rows(silver_rows(stored), [*expected, ("next", 100.0, MERGED_AT)])
    assert_reports_match_silver(stored)


def test_pull_with_null_ad_id_fails_without_modifying_silver(spark, stored):
    files_before = data_files(stored.folder(SILVER))
    with pytest.raises(Exception, match="a record has no ad_id"):
        incremental.merge_pull(
            stored, pull_frame(spark, [*PULL, record(None)]), MERGED_AT
        )
    assert data_files(stored.folder(SILVER)) == files_before


def test_merge_interrupted_between_writes_can_be_rerun(stored, pull, monkeypatch):
    def crash(*_):
        raise OSError("storage is gone")

    stages.publish_reports(stored, NOON)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", crash)
        incremental.merge_pull_and_reports(stored, pull, MERGED_AT)
    incremental.merge_pull_and_reports(stored, pull, MERGED_AT)
    assert_same_rows(report_rows(stored), EXPECTED_REPORT)
    assert_same_rows(silver_rows(stored), EXPECTED_SILVER)


def interrupt_during_partition_swap(warehouse, pull, monkeypatch):
    """Fail a merge after a date partition is deleted but before its replacement is in place."""

    def delete_partition_and_crash(*_):
        shutil.rmtree(f"{warehouse.folder(SILVER)}/date={day(2)}")
        raise OSError("lost in the middle of the swap")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="middle of the swap"
    ):
        patch.setattr(PartitionedTable, "replace", delete_partition_and_crash)
        incremental.merge_pull(warehouse, pull, MERGED_AT)


def test_merge_interrupted_during_partition_swap_loses_no_rows(
    stored, pull, monkeypatch
):
    interrupt_during_partition_swap(stored, pull, monkeypatch)
    incremental.merge_pull(stored, pull, MERGED_AT)
    assert_same_rows(silver_rows(stored), EXPECTED_SILVER)


def test_merge_interrupted_during_cleanup_can_be_rerun(stored, pull):
    os.makedirs(stored.folder(f"{SILVER}_pending"))
    incremental.merge_pull(stored, pull, MERGED_AT)
    assert_same_rows(silver_rows(stored), EXPECTED_SILVER)


def test_rebuild_supersedes_interrupted_merge(spark, stored, pull, monkeypatch):
    interrupt_during_partition_swap(stored, pull, monkeypatch)
    stages.publish_silver(
        stored, pull_frame(spark, [record("rebuilt")]), NOON, by_date=True
    )
    incremental.merge_pull(stored, pull_frame(spark, [record("next")]), MERGED_AT)
    assert_same_rows(
        silver_rows(stored), [("rebuilt", 100.0, NOON), ("next", 100.0, MERGED_AT)]
    )


def test_change_feed_contains_only_changed_rows(spark, pull):
    assert_same_rows(
        build_change_feed(build_silver(pull_frame(spark, STORED)), pull).collect(),
        [
            (
                "restated",
                day(2),
                "update",
                "spend,clicks,conversions",
                100.0,
                70.0,
                False,
                True,
            ),
            ("moved", None, "update", "campaign_id", 100.0, 100.0, False, False),
            ("refunded", day(3), "delete", None, 100.0, None, False, None),
            ("added", day(4), "insert", None, None, 100.0, None, False),
        ],
    )


def test_omitted_rows_distinguish_missing_day_from_missing_ad(spark, pull):
    silver_df = build_silver(
        pull_frame(spark, [*STORED[1:], record("added", date=None)])
    )
    assert_same_rows(
        values(find_omitted_rows(silver_df, pull), "ad_id", "date", "whole_ad_missing"),
        [("not pulled", day(2), True), ("added", None, False)],
    )
