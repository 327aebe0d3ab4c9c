import shutil

import pytest

from spendlens.operators.reports import DAILY_TREND, KPI_SUMMARY
from spendlens.plans import stages
from spendlens.plans.refresh import refresh
from spendlens.plans.retention import ARCHIVE, apply_retention
from spendlens.plans.stages import BRONZE, SILVER
from spendlens.plans.star_schema import (
    FACTS,
    DuplicateDimensionEntry,
    publish_star_schema,
    read_star_schema,
)
from spendlens.schema import BRONZE_COLUMNS
from spendlens.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    assert_same_rows,
    bronze_frame,
    data_files,
    day,
    later,
    record,
    values,
    non_performing_record,
)

LANDED = [
    non_performing_record("repeated", date=day(1)),
    non_performing_record("repeated", date=day(1)),
    record("invalid", date=day(1), spend=None),
    record("on the edge", date=day(2)),
    record("undated", date=None),
]


def run_retention(warehouse, run_day):
    return apply_retention(warehouse, day(run_day), later(1), window_days=10)


def assert_retention_split(warehouse, archived_rows, retained_rows):
    for table_name, rows in ((ARCHIVE, archived_rows), (BRONZE, retained_rows)):
        expected = [tuple(row[column] for column in BRONZE_COLUMNS) for row in rows]
        assert_same_rows(values(warehouse.read(table_name), *BRONZE_COLUMNS), expected)
    dates = [(row["date"],) for row in retained_rows]
    for table_name in (SILVER, DAILY_TREND):
        assert_same_rows(values(warehouse.read(table_name), "date"), dates)
    assert warehouse.read(KPI_SUMMARY).first().total_ads == len(retained_rows)


@pytest.mark.parametrize("by_date", [False, True])
def test_retention_is_idempotent_and_later_runs_append_to_archive(
    spark, warehouse, by_date
):
    refresh(warehouse, bronze_frame(spark, LANDED), NOON, by_date=by_date)
    assert run_retention(warehouse, 12) == {"expired_days": 1}
    assert_retention_split(warehouse, LANDED[:3], LANDED[3:])
    files_before = data_files(warehouse.root)
    assert run_retention(warehouse, 12) == {"expired_days": 0}
    assert data_files(warehouse.root) == files_before

    late_record = record("late", date=day(1), ingested_at=later(900))
    warehouse.append(BRONZE, bronze_frame(spark, [late_record]))
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    run_retention(warehouse, 13)
    assert_retention_split(warehouse, [*LANDED[:4], late_record], LANDED[4:])


@pytest.mark.parametrize("lost", [DAILY_TREND, SILVER, BRONZE])
def test_retention_recovers_from_interrupted_swap_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch, lost
):
    refresh(warehouse, bronze_frame(spark, LANDED), NOON)
    original_publish = Warehouse.publish

    def fail_during_swap(self, name, rows, **metrics):
        if name != lost:
            return original_publish(self, name, rows, **metrics)
        shutil.rmtree(self.folder(name))
        raise OSError("lost in the middle of the swap")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="middle of the swap"
    ):
        patch.setattr(Warehouse, "publish", fail_during_swap)
        run_retention(warehouse, 12)
    run_retention(warehouse, 12)
    assert_retention_split(warehouse, LANDED[:3], LANDED[3:])


def load(warehouse, rows):
    stages.publish_silver(warehouse, bronze_frame(warehouse.spark, rows), NOON)
    publish_star_schema(warehouse)
    return dict(values(read_star_schema(warehouse), "campaign_name", "campaign_key"))


def test_surrogate_keys_are_stable_when_members_reappear_after_restart(
    spark, warehouse
):
    rows = [
        record(str(n), campaign_name=name)
        for n, name in enumerate([None, "", "b", "b", "B"])
    ]
    initial_keys = load(warehouse, rows)
    assert sorted(initial_keys.values()) == [1, 2, 3, 4]
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    assert load(warehouse, [rows[0], record("new", campaign_name="a")]) == {
        None: 1,
        "a": 5,
    }
    assert load(warehouse, rows) == initial_keys
    assert (warehouse.read("dim_campaign").count(), warehouse.read(FACTS).count()) == (
        5,
        5,
    )
    assert [
        name for name, dtype in warehouse.read(FACTS).dtypes if dtype == "string"
    ] == ["status"]


def test_duplicate_dimension_member_fails_load_before_facts_are_overwritten(warehouse):
    load(warehouse, [record()])
    warehouse.append("dim_ad", warehouse.read("dim_ad"))
    with pytest.raises(
        DuplicateDimensionEntry, match="dim_ad has 3 rows, 2 keys and 2 members"
    ):
        load(warehouse, [record(), record("b")])
    assert warehouse.read(FACTS).count() == 1
