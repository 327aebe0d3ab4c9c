"""Merge a new pull into silver, build its change feed and find the rows it omits.

A pull overrides silver for the ad-days it contains. A valid version is upserted; an invalid one,
such as a refund, deletes the row. Ad-days missing from the pull are left unchanged.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators import cleaning
from spendlens.operators.joins import join_on
from spendlens.operators.layout import repartition_by_ad_day
from spendlens.operators.partitions import (
    in_partitions,
    outside_partitions,
    partition_values,
)
from spendlens.operators.reports import CAMPAIGN_GROUP
from spendlens.operators.versions import current_versions, is_current_version
from spendlens.schema import AD_DAY_KEY, FLAG, RECORD_COLUMNS, SILVER_COLUMNS

_COMPARED_COLUMNS = [name for name in RECORD_COLUMNS if name not in AD_DAY_KEY]
_DERIVED_COLUMNS = [name for name in SILVER_COLUMNS if name not in RECORD_COLUMNS]


class MergeResult(NamedTuple):
    """Merged silver rows, and the old and new campaign groups of the pull's ad-days."""

    rows: DataFrame
    touched_groups: DataFrame


def _distinct_ad_days(pull: DataFrame) -> DataFrame:
    return pull.select(*AD_DAY_KEY).distinct()


def apply_pull(
    silver: DataFrame,
    pull: DataFrame,
    merge_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> DataFrame:
    """Merge the pull into silver, using `merge_time` as the audit timestamp of upserted rows."""
    unchanged = join_on(silver, _distinct_ad_days(pull), AD_DAY_KEY, "left_anti")
    return unchanged.unionByName(cleaning.build_silver(pull, merge_time, rule))


def apply_pull_to_affected_days(
    silver: DataFrame,
    pull: DataFrame,
    merge_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> DataFrame:
    """Run `apply_pull` on a full snapshot without shuffling dates that are not in the pull."""
    affected_dates = partition_values(pull)
    merged = apply_pull(
        silver.filter(in_partitions(affected_dates)), pull, merge_time, rule
    )
    return silver.filter(outside_partitions(affected_dates)).unionByName(merged)


def merge_by_date(
    silver: DataFrame,
    pull: DataFrame,
    merge_time: datetime,
    rule: WasteRule = DEFAULT_RULE,
) -> MergeResult:
    """Merge like `apply_pull`, but in a single shuffle that also clusters the rows by date.

    `pull` has the bronze schema. An existing silver row is treated as the oldest version of its
    ad-day, and keeps its KPIs, flag and audit timestamp if it is the only version.
    """
    existing = silver.select(
        *RECORD_COLUMNS, F.struct(*_DERIVED_COLUMNS).alias("_stored")
    )
    # Wrapped in a struct, even a null `ingested_at` ranks above an existing row's null struct.
    incoming = pull.withColumn("ingested_at", F.struct("ingested_at"))
    versions = repartition_by_ad_day(incoming, by_date=True, beside=existing).records
    versions = versions.withColumn("_is_current", is_current_version(versions.columns))
    is_existing = F.col("_stored").isNotNull()
    is_current = F.col("_is_current")

    derived_columns = {
        n: F.when(is_existing, F.col("_stored")[n]).otherwise(F.col(n))
        for n in _DERIVED_COLUMNS
    }
    merged = cleaning.clean(versions.filter(is_current), rule)
    merged = cleaning.add_audit_timestamp(
        merged, "transformed_at", merge_time
    ).withColumns(derived_columns)
    is_touched = F.when(is_existing, ~is_current).otherwise(
        is_current & cleaning.is_valid()
    )
    touched_groups = versions.filter(is_touched).select(*CAMPAIGN_GROUP).distinct()
    return MergeResult(merged.select(*SILVER_COLUMNS), touched_groups)


def find_omitted_rows(silver: DataFrame, pull: DataFrame) -> DataFrame:
    """Return silver rows missing from the pull, marking those whose ad is missing entirely."""
    pulled_ads = pull.groupBy("ad_id").agg(F.lit(False).alias("whole_ad_missing"))
    omitted = join_on(silver, _distinct_ad_days(pull), AD_DAY_KEY, "left_anti")
    return omitted.join(pulled_ads, "ad_id", "left").fillna(True, ["whole_ad_missing"])


def build_change_feed(
    silver: DataFrame, pull: DataFrame, rule: WasteRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per ad-day the pull inserts, updates or deletes, with old and new flags."""
    record = F.struct(*_COMPARED_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    existing = silver.select(
        *AD_DAY_KEY, record.alias("old"), F.col(FLAG).alias("old_flag")
    )
    incoming = (
        cleaning.fill_counters(current_versions(pull))
        .select(*AD_DAY_KEY, F.when(cleaning.is_valid(), record).alias("new"))
        .withColumn(
            "new_flag", F.when(new.isNotNull(), cleaning.would_be_flagged(new, rule))
        )
    )
    changed = join_on(incoming, existing, AD_DAY_KEY, "left").filter(
        ~old.eqNullSafe(new)
    )

    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    ]
    return changed.select(
        *AD_DAY_KEY,
        change_type.alias("change_type"),
        F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        old["spend"].alias("old_spend"),
        new["spend"].alias("new_spend"),
        "old_flag",
        "new_flag",
    )
