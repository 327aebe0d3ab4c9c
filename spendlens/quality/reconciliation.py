"""Reconciliation and duplicate file detection across deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import join_on
from spendlens.operators.versions import current_versions
from spendlens.schema import AD_DAY_KEY, LABELS, RECORD_COLUMNS
from spendlens.session import checkpoint
from spendlens.sources.exports import EXPORT_FILE_KEY

_COMPARED_COLUMNS = [name for name in RECORD_COLUMNS if name not in AD_DAY_KEY]


def find_mismatches(exported: DataFrame, ingested: DataFrame) -> DataFrame:
    """Find ad-days that differ between two bronze datasets, limited to the ads in `exported`.

    Current versions are compared on every column. Null numbers are treated as 0 and null strings
    as empty, since CSV cannot distinguish them. `finding` is `not_landed`, `not_exported` or
    `differs`. For `differs`, `differing_columns` lists the mismatched columns and `export_is_newer`
    indicates whether the export was ingested later.
    """
    latest_exported = checkpoint(current_versions(exported))
    latest_ingested = current_versions(
        ingested.join(latest_exported.select("ad_id").distinct(), "ad_id", "semi")
    )

    def is_mismatch(name: str) -> Column:
        default = F.lit("" if name in LABELS else 0)
        return F.coalesce(f"export.{name}", default) != F.coalesce(
            f"landing.{name}", default
        )

    finding = (
        F.when(F.isnull("landing.ad_id"), "not_landed")
        .when(F.isnull("export.ad_id"), "not_exported")
        .otherwise("differs")
    )
    differing_columns = F.concat_ws(
        ",", *(F.when(is_mismatch(name), name) for name in _COMPARED_COLUMNS)
    )
    join_condition = [
        F.col(f"export.{key}").eqNullSafe(F.col(f"landing.{key}")) for key in AD_DAY_KEY
    ]
    return (
        latest_exported.alias("export")
        .join(latest_ingested.alias("landing"), join_condition, "full")
        .select(
            *(
                F.coalesce(f"export.{key}", f"landing.{key}").alias(key)
                for key in AD_DAY_KEY
            ),
            finding.alias("finding"),
            F.when(finding == "differs", differing_columns).alias("differing_columns"),
            F.col("export.spend").alias("exported_spend"),
            F.col("landing.spend").alias("landed_spend"),
            (F.col("export.ingested_at") > F.col("landing.ingested_at")).alias(
                "export_is_newer"
            ),
        )
        .filter(~F.col("differing_columns").eqNullSafe(""))
    )


def _line_hash_sum(salt: int) -> Column:
    return F.sum(F.xxhash64(F.lit(salt), "raw_line").cast("decimal(28,0)"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find export files with exactly the same lines as an earlier file, in any order.

    A duplicate arrives after its original, so it can overwrite restatements received in between.
    Files are fingerprinted by line count and two sums of line hashes, aggregated map-side so that
    no raw text is shuffled. Each duplicate is paired only with the earliest matching file.
    """
    fingerprint_columns = ["source_format", "line_count", "first_sum", "second_sum"]
    files = checkpoint(
        lines.groupBy(*EXPORT_FILE_KEY).agg(
            F.min("received_at").alias("received_at"),
            F.count("*").alias("line_count"),
            _line_hash_sum(1).alias("first_sum"),
            _line_hash_sum(2).alias("second_sum"),
        )
    )
    originals = files.groupBy(*fingerprint_columns).agg(
        F.min(F.struct("received_at", "file_name")).alias("original")
    )
    return (
        join_on(files, originals, fingerprint_columns)
        .filter(F.col("file_name") != F.col("original.file_name"))
        .select(
            *EXPORT_FILE_KEY,
            "received_at",
            "line_count",
            F.col("original.file_name").alias("original_file_name"),
            F.col("original.received_at").alias("original_received_at"),
        )
    )
