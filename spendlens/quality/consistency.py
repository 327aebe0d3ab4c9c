"""Checks for inconsistencies that pass through cleaning into the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.exact import money_sum
from spendlens.functions.votes import most_frequent
from spendlens.operators.cleaning import OPTIONAL_COUNTERS
from spendlens.operators.joins import join_on

# Functional dependencies: each attribute should have a single value per determinant key.
DETERMINANT_KEYS = {
    "ad_set_id": "ad_id",
    "campaign_id": "ad_set_id",
    "ad_set_name": "ad_set_id",
    "campaign_name": "campaign_id",
    "objective": "campaign_id",
}

# No counter should exceed the preceding funnel step.
FUNNEL_UPPER_BOUNDS = {
    "clicks": "impressions",
    "conversions": "clicks",
    "reach": "impressions",
    "video_views": "impressions",
}


def _violated_rules() -> Column:
    rules = {"negative_counter": F.least(*OPTIONAL_COUNTERS) < 0} | {
        f"{counter}_above_{upper_bound}": F.col(counter) > F.col(upper_bound)
        for counter, upper_bound in FUNNEL_UPPER_BOUNDS.items()
    }
    return F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))


def funnel_violations(silver: DataFrame) -> DataFrame:
    """Summarize violations per campaign and rule: row count, ad count, spend and share of rows."""
    violations = (
        silver.withColumn("rule_name", F.explode(_violated_rules()))
        .filter(F.col("rule_name").isNotNull())
        .groupBy("campaign_id", "rule_name")
        .agg(
            F.count("*").alias("violating_rows"),
            F.count_distinct("ad_id").alias("ads"),
            money_sum("spend").alias("spend"),
        )
    )
    campaign_counts = silver.groupBy("campaign_id").agg(
        F.count("*").alias("campaign_rows")
    )
    return join_on(violations, campaign_counts, ["campaign_id"]).select(
        *violations.columns,
        (F.col("violating_rows") / F.col("campaign_rows")).alias("row_share"),
    )


def hierarchy_conflicts(versions: DataFrame) -> DataFrame:
    """Find ids with conflicting parents or attributes, and the most frequent value for each."""
    attribute_structs = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(key).alias("owner_id"),
            F.col(attribute).alias("value"),
        )
        for attribute, key in DETERMINANT_KEYS.items()
    ]
    hierarchy_columns = list(
        dict.fromkeys([*DETERMINANT_KEYS.values(), *DETERMINANT_KEYS])
    )
    value_counts = (
        versions.groupBy(*hierarchy_columns)
        .agg(F.count("*").alias("rows"))
        .select(F.inline(F.array(*attribute_structs)), "rows")
        .dropna()
        .groupBy("attribute", "owner_id", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    key_stats = value_counts.groupBy("attribute", "owner_id").agg(
        F.count("*").alias("distinct_values"),
        most_frequent("value", "rows").alias("top_value"),
        F.max("rows").alias("top_rows"),
        (F.sum("rows") - F.max("rows")).alias("other_rows"),
    )
    return key_stats.filter(F.col("distinct_values") > 1)
