"""Deterministic sampling for manual review, reproducible with any MD5 tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import join_on
from spendlens.schema import AD_DAY_KEY, FLAG

_STRATUM = ("campaign_id", FLAG)


def audit_sample(silver: DataFrame, per_stratum: int = 5, seed: int = 42) -> DataFrame:
    """Return a sample stratified by campaign and flag, taking the rows with the lowest hashes.

    Each row's hash is the MD5 of `seed|ad_id|date`. Its `weight` is the number of rows it
    represents, so the weights sum to the silver row count.
    """
    date_str = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit(""))
    sample_hash = F.md5(F.concat_ws("|", F.lit(str(seed)), "ad_id", date_str))
    window = Window.partitionBy(*_STRATUM).orderBy(
        "ticket", "ad_id", F.asc_nulls_last("date")
    )
    # Spark applies the limit in each task before the shuffle, so a large stratum causes no skew.
    sample = (
        silver.withColumn("ticket", sample_hash)
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= per_stratum)
    )
    weights = silver.groupBy(*_STRATUM).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_stratum))).alias("weight")
    )
    return join_on(sample, weights, _STRATUM).select(
        *AD_DAY_KEY, *_STRATUM, "spend", "ctr", "conversions", "weight"
    )
