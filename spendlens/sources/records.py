"""Read typed records and enforce the declared schema."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spendlens.operators.cleaning import add_audit_timestamp
from spendlens.schema import BRONZE_SCHEMA, RECORD_SCHEMA
from spendlens.session import limit_scan_size


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _enforce_not_null(field: StructField) -> Column:
    if field.nullable:
        return F.col(field.name)
    null_error = F.raise_error(f"a record has no {field.name}")
    return F.coalesce(field.name, null_error).alias(field.name)


def conform(records: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Validate against `schema` and select its columns in order, leaving the values unchanged.

    A missing column or wrong type raises `SchemaMismatch` immediately. Files do not preserve
    NOT NULL constraints, so a null id fails the job that reads the row, without an extra scan.
    """
    actual_types = dict(records.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return records.select(*(_enforce_not_null(field) for field in schema))


def build_bronze(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Conform records to the bronze schema, adding `ingested_at` only if the column is missing."""
    if "ingested_at" not in records.columns:
        records = add_audit_timestamp(records, "ingested_at", run_time)
    return conform(records, BRONZE_SCHEMA)


def combine_into_bronze(batches: Iterable[DataFrame], run_time: datetime) -> DataFrame:
    """Union batches, such as the history and the latest extract, after `build_bronze` on each."""
    return reduce(
        DataFrame.union, (build_bronze(records, run_time) for records in batches)
    )


def read_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read records from files with an embedded schema. For text, use `spendlens.sources.exports`.

    Also caps the session's input partition size so tasks can sort in memory; see `limit_scan_size`.
    """
    limit_scan_size(spark)
    return spark.read.format(file_format).load(path)
