"""Click-through rate lift per creative, controlling for campaign effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import zero_if_null
from spendlens.functions.kpis import safe_divide
from spendlens.operators.cleaning import has_plausible_clicks
from spendlens.session import checkpoint

MAX_BROADCAST_CREATIVES = 100_000


def _fit_factors(pair_totals: DataFrame, key: str) -> DataFrame:
    """Fit a factor per `key` to match its clicks, holding the other dimension's `factor` fixed."""
    expected = F.sum(F.col("impressions") * F.col("factor"))
    return pair_totals.groupBy(key).agg(
        zero_if_null(safe_divide(F.sum("clicks"), expected)).alias("factor")
    )


def fit_creative_lifts(
    silver: DataFrame,
    iterations: int = 10,
    broadcast_limit: int = MAX_BROADCAST_CREATIVES,
) -> DataFrame:
    """Fit `clicks = impressions * campaign's base rate * creative's lift`.

    Lifts start at 1, then base rates and lifts are updated alternately (iterative proportional
    fitting). The iterations only need totals per (campaign, creative) pair, so silver is read
    once. With at most `broadcast_limit` creatives, which also bounds the rows per campaign, the
    totals are repartitioned by campaign once and the lifts are broadcast.
    """
    pair_totals = checkpoint(
        silver.dropna(subset=["campaign_id", "ad_name"])
        .filter(has_plausible_clicks())
        .groupBy("campaign_id", "ad_name")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    creatives = checkpoint(
        pair_totals.groupBy("ad_name").agg(
            F.count("*").alias("campaigns"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    use_broadcast = creatives.count() <= broadcast_limit
    if use_broadcast:
        # Unlike a checkpoint, a cache preserves partitioning information for the planner.
        num_partitions = int(
            silver.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pair_totals = pair_totals.repartition(num_partitions, "campaign_id").cache()
        pair_totals.count()

    lifts = creatives.select("ad_name", F.lit(1.0).alias("factor"))
    try:
        for _ in range(iterations):
            with_lifts = pair_totals.join(
                F.broadcast(lifts) if use_broadcast else lifts, "ad_name"
            )
            base_rates = _fit_factors(with_lifts, "campaign_id").hint("merge")
            lifts = checkpoint(
                _fit_factors(pair_totals.join(base_rates, "campaign_id"), "ad_name")
            )
    finally:
        pair_totals.unpersist()
    return creatives.join(lifts.withColumnRenamed("factor", "lift"), "ad_name")
