"""Built-in data quality queries over a deliveries directory."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.versions import current_values
from spendlens.quality import (
    audit,
    consistency,
    profile,
    reconciliation,
    spellings,
    timeliness,
)
from spendlens.quality.drift import schema_drift
from spendlens.sources import deliveries, exports


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, distinct and out-of-range values per bronze column to validate a load."""
    return profile.column_profile(deliveries.landed(spark, data_dir))


def funnel_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with implausible counters, such as more clicks than impressions."""
    silver = deliveries.silver(spark, data_dir, "reach", "video_views", "campaign_id")
    return consistency.funnel_violations(silver)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple names or parents, which split them across report rows."""
    versions = current_values(
        deliveries.landed(spark, data_dir), consistency.DETERMINANT_KEYS
    )
    return consistency.hierarchy_conflicts(versions)


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants of names, objectives and statuses to their most frequent spelling."""
    return spellings.find_spelling_variants(deliveries.landed(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ad-days that differ between the export files and the ingested records."""
    exported = exports.accepted_records(deliveries.read_parsed_exports(spark, data_dir))
    return reconciliation.find_mismatches(exported, deliveries.landed(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed in JSON exports, and when each first appeared."""
    return schema_drift(deliveries.read_json_lines(spark, data_dir))


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files resent under another name, each paired with its original."""
    return reconciliation.find_duplicate_files(deliveries.export_lines(spark, data_dir))


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume with the previous seven loads to detect failed or duplicate loads."""
    return timeliness.load_volume(deliveries.landed(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ad's missing reporting dates so they can be backfilled."""
    return timeliness.reporting_gaps(deliveries.landed(spark, data_dir))


def restatement_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restatements and flag changes by ingestion lag to size the lookback window."""
    return timeliness.restatement_by_lag(deliveries.landed(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five flagged and five unflagged ad-days per campaign for manual review."""
    return audit.audit_sample(deliveries.silver(spark, data_dir, "campaign_id"))
