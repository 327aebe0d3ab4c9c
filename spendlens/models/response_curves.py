"""Elasticity of impressions with respect to daily ad spend, a measure of diminishing returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.kpis import safe_divide


def estimate_spend_elasticity(silver: DataFrame) -> DataFrame:
    """Estimate each campaign's slope of ln(impressions) on ln(spend), with ad fixed effects.

    An elasticity below 1 means impressions grow less than proportionally with spend. The slope is
    the ads' pooled covariance divided by their pooled variance, so no regression solver is needed.
    It is null if every ad's spend is constant.
    """
    log_spend = F.ln("spend")
    log_impressions = F.ln("impressions")
    row_count = F.count("*")
    spend_varies = F.min("spend") < F.max("spend")
    ad_stats = silver.groupBy("campaign_id", "ad_id").agg(
        row_count.alias("rows"),
        F.when(spend_varies, F.covar_pop(log_spend, log_impressions) * row_count).alias(
            "products"
        ),
        F.when(spend_varies, F.var_pop(log_spend) * row_count).alias("squares"),
    )
    return ad_stats.groupBy("campaign_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("ads"),
        safe_divide(F.sum("products"), F.sum("squares")).alias("elasticity"),
    )
