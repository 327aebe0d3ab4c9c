"""Approximate aggregations that use sketches and sampling to trade a known error for speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import as_double, exact_sum, zero_if_null
from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.cleaning import drop_null_dates, build_narrow_silver
from spendlens.schema import FLAG, KPIS

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_ads(silver: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct active ads over the trailing 7 and 28 days, per objective and date.

    Builds HyperLogLog sketches once per day and merges them over each window, which avoids
    replicating each row 28 times. 14 bits give a standard error of 0.8 percent.
    """
    ad_hash = F.xxhash64("ad_id")
    daily_sketches = (
        drop_null_dates(silver)
        .groupBy("objective", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(ad_hash, sketch_bits).alias("ads"),
            F.hll_sketch_agg(F.when(F.col(FLAG), ad_hash), sketch_bits).alias(
                "flagged_ads"
            ),
        )
    )
    window = Window.partitionBy("objective").orderBy(F.unix_date("date"))

    def estimate_distinct(sketch_col: str, days: int) -> Column:
        merged = F.hll_union_agg(sketch_col).over(
            window.rangeBetween(1 - days, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged).alias(f"{sketch_col}_{days}d")

    return daily_sketches.select(
        "objective",
        "date",
        "row_count",
        estimate_distinct("ads", 7),
        estimate_distinct("ads", 28),
        estimate_distinct("flagged_ads", 28),
    )


def estimate_kpi_quantiles(silver: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate KPI quantiles per objective with a relative rank error of at most `1 / accuracy`."""
    summaries = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.count(kpi).alias("value_count"),
            F.percentile_approx(kpi, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        for kpi in KPIS
    ]
    return (
        silver.groupBy("objective")
        .agg(F.array(*summaries).alias("summaries"))
        .select("objective", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def estimate_totals_from_sample(
    bronze: DataFrame,
    sample_factor: int = 10,
    seed: int = 42,
    rule: WasteRule = DEFAULT_RULE,
) -> DataFrame:
    """Estimate overall totals and standard errors by sampling 1 in `sample_factor` ads.

    Ads are sampled by a hash of their id before any shuffle. This keeps all rows and versions of a
    sampled ad together and makes the sample independent of input partitioning.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "ad_id"), 11) / 2.0**53
    sample = (
        build_narrow_silver(bronze.filter(uniform_hash < 1 / sample_factor), rule=rule)
        .groupBy("ad_id")
        .agg(
            as_double(exact_sum("spend")).alias("total_spend"),
            as_double(kpis.flagged_spend()).alias("total_wasted_spend"),
            F.count("*").alias("total_ads"),
            kpis.flagged_count().alias("total_non_performing_ads"),
        )
    )

    def estimate_total(metric: str) -> Column:
        """Return the Horvitz-Thompson estimate and its standard error under Bernoulli sampling."""
        total, sum_sq = (
            zero_if_null(as_double(exact_sum(F.pow(metric, n), 2 * n))) for n in (1, 2)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            (total * sample_factor).alias("estimate"),
            F.sqrt(sum_sq * (sample_factor * (sample_factor - 1))).alias(
                "standard_error"
            ),
        )

    estimates = sample.agg(
        F.array(*map(estimate_total, sample.columns[1:])).alias("estimates")
    )
    return estimates.select(F.inline("estimates"))
