"""Readers for the deliveries directory, the input to every built-in query.

| Table              | Contents                                            |
| ------------------ | --------------------------------------------------- |
| `ad_days`          | all ingested records, with `ingested_at`            |
| `ad_pull`          | the latest daily pull, which restates recent days   |
| `ad_csv_lines`     | CSV exports, one row per line of text               |
| `ad_json_lines`    | JSON-lines exports, one row per line of text        |
| `campaign_budgets` | a ledger of monthly allocations, top-ups and cuts   |

Each is a Parquet file or directory named `<table>.parquet`.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.cleaning import build_narrow_silver
from spendlens.operators.layout import repartition_by_ad_day
from spendlens.sources import exports
from spendlens.sources.records import read_records

# Default audit timestamps for the built-in queries: the nightly run and the morning merge.
RUN_TIME = datetime(2025, 4, 2, 0, 30, tzinfo=UTC)
MERGE_TIME = datetime(2025, 4, 2, 6, 30, tzinfo=UTC)

# Default dates: the last reporting date, the last ingestion date and the date retention is applied.
REPORT_DATE = date(2025, 3, 31)
LAST_LOAD_DATE = date(2025, 4, 1)
RETENTION_DATE = date(2025, 4, 20)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested records, including every version."""
    return read_records(spark, f"{data_dir}/ad_days.parquet")


def read_landed_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested records, partitioned by ad for deduplication."""
    return repartition_by_ad_day(landed(spark, data_dir)).records


def pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest pull, which has no ingestion timestamp yet."""
    return read_records(spark, f"{data_dir}/ad_pull.parquet")


def read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the budget ledger entries."""
    return spark.read.parquet(f"{data_dir}/campaign_budgets.parquet")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV exports."""
    return spark.read.parquet(f"{data_dir}/ad_csv_lines.parquet")


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the JSON exports."""
    return spark.read.parquet(f"{data_dir}/ad_json_lines.parquet")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw CSV and JSON export lines, tagged with their `source_format`."""
    csv_lines = read_csv_lines(spark, data_dir).withColumn(
        "source_format", F.lit("csv")
    )
    json_lines = read_json_lines(spark, data_dir).withColumn(
        "source_format", F.lit("json")
    )
    return csv_lines.unionByName(json_lines)


def read_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and validate the CSV and JSON export lines."""
    parsed_csv = exports.parse_csv(read_csv_lines(spark, data_dir))
    return parsed_csv.unionByName(exports.parse_json(read_json_lines(spark, data_dir)))


def silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build silver rows from ingested records: key, core metrics, KPIs, flag and `columns`."""
    return build_narrow_silver(landed(spark, data_dir), *columns)


def silver_by_ad(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build `silver` partitioned by ad, so that grouping by ad needs no further shuffle.

    This requires an extra count of the ids, which pays off when `columns` includes labels.
    """
    return build_narrow_silver(read_landed_by_ad(spark, data_dir), *columns)
