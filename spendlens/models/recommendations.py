"""Recommend creatives that an ad set has not tried and that performed well in similar ad sets.

A creative is compared only with others in the same ad set, which controls for campaign and
audience. The comparisons are pooled over two peer groups: ad sets with the same audience and, as a
fallback for any remaining slots, ad sets whose campaigns have the same objective.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.exact import as_double, exact_sum, zero_if_null, round_half_up
from spendlens.functions.kpis import safe_divide
from spendlens.functions.votes import most_frequent
from spendlens.operators.cleaning import has_plausible_clicks
from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals
from spendlens.session import checkpoint

# Columns that define peer groups, in priority order.
PEER_GROUP_COLUMNS = ("audience", "objective")

# Smoothing for small samples: pseudo-clicks added to both sides of a comparison, and the weight,
# in ad sets, of a creative's overall performance as the prior within a peer group.
PRIOR_CLICKS = 10
PRIOR_AD_SETS = 3

_DECIMAL_PLACES = 6
_PEER_GROUP_KEY = ("basis", "peer_group")


def _explode_peer_groups() -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(c).alias("basis"), F.col(c).alias("peer_group"))
                for c in PEER_GROUP_COLUMNS
            )
        )
    )


def _aggregate_creative_stats(silver: DataFrame) -> DataFrame:
    """Aggregate clicks and impressions per ad set and creative.

    Each ad is assigned its most frequent labels by day count, to handle inconsistent spellings.
    """
    labels = ("ad_name", *PEER_GROUP_COLUMNS)
    sum_exprs = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
    modal_labels = most_frequent(F.struct(*labels), "days")
    ads = (
        silver.filter(F.col("ad_set_id").isNotNull() & has_plausible_clicks())
        .withColumnRenamed("ad_set_name", "audience")
        .groupBy("ad_set_id", "ad_id", *labels)
        .agg(*sum_exprs, F.count("*").alias("days"))
        .groupBy("ad_set_id", "ad_id")
        .agg(*sum_exprs, *(modal_labels[label].alias(label) for label in labels))
    )
    return ads.groupBy("ad_set_id", "ad_name").agg(
        *sum_exprs,
        *(F.mode(column, True).alias(column) for column in PEER_GROUP_COLUMNS),
    )


def _rank_creatives(creative_stats: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Rank creatives with expected lift above 1 within each peer group; `place` is zero-based."""
    baseline_ctr = safe_divide(
        F.col("set_clicks") - F.col("clicks"),
        F.col("set_impressions") - F.col("impressions"),
    )
    lift = (F.col("clicks") + PRIOR_CLICKS) / (
        F.col("impressions") * baseline_ctr + PRIOR_CLICKS
    )
    comparisons = (
        join_on(creative_stats.drop(*PEER_GROUP_COLUMNS), ad_sets, ["ad_set_id"])
        .withColumn("lead", round_half_up(F.ln(lift), _DECIMAL_PLACES))
        .filter(F.col("lead").isNotNull() & (F.col("ad_name") != ""))
    )
    agg_exprs = [
        as_double(exact_sum("lead", _DECIMAL_PLACES)).alias("lead"),
        F.count("*").alias("n"),
    ]

    def smooth_log_lift(prior: Column) -> Column:
        return (F.col("lead") + prior * PRIOR_AD_SETS) / (F.col("n") + PRIOR_AD_SETS)

    overall_stats = comparisons.groupBy("ad_name").agg(*agg_exprs)
    peer_group_stats = (
        comparisons.select("ad_name", "lead", _explode_peer_groups())
        .filter(F.col("peer_group").isNotNull())
        .groupBy(*_PEER_GROUP_KEY, "ad_name")
        .agg(*agg_exprs)
    )
    priors = overall_stats.select("ad_name", smooth_log_lift(F.lit(0)).alias("prior"))
    scores = join_on(peer_group_stats, priors, ["ad_name"]).select(
        *_PEER_GROUP_KEY,
        "ad_name",
        F.col("n").alias("peer_ad_sets"),
        F.exp(smooth_log_lift(F.col("prior"))).alias("expected_lift"),
        F.lit(1).alias("creatives"),
    )
    ranked = running_totals(
        scores.filter(F.col("expected_lift") > 1),
        order=[F.desc("expected_lift"), "ad_name"],
        amounts=["creatives"],
        group=_PEER_GROUP_KEY,
    )
    return ranked.withColumnRenamed("creatives_before", "place")


def recommend_creatives(
    silver: DataFrame, tried: DataFrame, count: int = 3
) -> DataFrame:
    """Return up to `count` recommendations per ad set, excluding its `ad_name`s in `tried`.

    `expected_lift` is the creative's click-through rate relative to others in the same ad set,
    estimated from `peer_ad_sets` ad sets in the `peer_group`. To avoid a cross join with all
    creatives, an ad set that has tried n is joined only to the top n + `count` of each ranking,
    which must include its best untried creatives.
    """
    creative_stats = checkpoint(_aggregate_creative_stats(silver))
    tried = tried.select("ad_set_id", "ad_name").dropna().distinct()
    ad_sets = creative_stats.groupBy("ad_set_id").agg(
        F.sum("impressions").alias("set_impressions"),
        F.sum("clicks").alias("set_clicks"),
        *(F.mode(column, True).alias(column) for column in PEER_GROUP_COLUMNS),
    )
    tried_counts = tried.groupBy("ad_set_id").agg(F.count("*").alias("tried"))
    candidate_ranks = (
        join_on(ad_sets, tried_counts, ["ad_set_id"], "left")
        .select("ad_set_id", "tried", _explode_peer_groups())
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), zero_if_null("tried") + count - 1))
        )
    )
    candidates = join_on(
        candidate_ranks,
        _rank_creatives(creative_stats, ad_sets),
        [*_PEER_GROUP_KEY, "place"],
    )
    untried = join_on(candidates, tried, ["ad_set_id", "ad_name"], "left_anti")

    priority = F.array_position(F.lit(list(PEER_GROUP_COLUMNS)), F.col("basis")).alias(
        "closeness"
    )
    detail_cols = ("expected_lift", *_PEER_GROUP_KEY, "peer_ad_sets")
    rank_window = Window.partitionBy("ad_set_id").orderBy("case")
    return (
        untried.groupBy("ad_set_id", "ad_name")
        .agg(F.min(F.struct(priority, "place", *detail_cols)).alias("case"))
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= count)
        .select(
            "ad_set_id",
            "suggestion_rank",
            "ad_name",
            *(f"case.{name}" for name in detail_cols),
        )
    )
