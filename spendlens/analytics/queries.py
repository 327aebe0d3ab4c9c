"""Predefined analytics queries over a directory of data deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.analytics import (
    ads,
    budget,
    campaigns,
    cohorts,
    cost_changes,
    estimates,
    history,
    pacing,
    waste,
)
from spendlens.operators.reports import CAMPAIGN_GROUP
from spendlens.operators.versions import current_values
from spendlens.sources.deliveries import (
    REPORT_DATE,
    read_budgets,
    landed,
    read_landed_by_ad,
    silver,
    silver_by_ad,
)


def campaign_summary_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report row per campaign id, using its most frequent name and objective."""
    return campaigns.summarize_by_campaign_id(silver(spark, data_dir, *CAMPAIGN_GROUP))


def campaign_weighted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's KPIs from its totals, including video view rate and frequency."""
    columns = ("reach", "video_views", "ad_set_id", "campaign_id")
    return campaigns.compute_weighted_kpis(silver(spark, data_dir, *columns))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend, results and waste for drill-down from the grand total to individual ads."""
    return campaigns.hierarchy_rollup(
        silver(spark, data_dir, "ad_set_id", "campaign_id")
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for every combination of objective, audience and creative."""
    return campaigns.segment_cube(silver_by_ad(spark, data_dir, *campaigns.SEGMENTS))


def monthly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's spend and waste month over month."""
    return campaigns.monthly_spend_change(silver(spark, data_dir, "campaign_id"))


def campaign_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with 7-day rolling KPIs and running totals."""
    return campaigns.compute_rolling_kpis(silver(spark, data_dir, "campaign_id"))


def campaign_budget_pacing(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each campaign's daily pacing against its monthly budget."""
    silver_df = silver(spark, data_dir, "campaign_id")
    return pacing.compute_budget_pacing(
        silver_df, read_budgets(spark, data_dir), report_date
    )


def cost_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly cost-per-conversion changes into price, CTR and conversion rate effects."""
    return cost_changes.decompose_cost_changes(silver(spark, data_dir, "campaign_id"))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad retention, spend and waste for each launch cohort by age in weeks."""
    return cohorts.launch_cohorts(silver(spark, data_dir))


def ad_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ad's lifetime performance, with its latest campaign and status."""
    return ads.summarize_ad_lifetimes(silver(spark, data_dir, "campaign_id", "status"))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an ad's spend exceeded three times its trailing 14-day median."""
    return ads.spend_spikes(silver(spark, data_dir, "campaign_id"))


def creative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect creative fatigue from the decline in each ad's CTR since launch."""
    return ads.detect_creative_fatigue(silver(spark, data_dir))


def ad_set_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ad's CTR differs significantly from the rest of its ad set."""
    return ads.run_ctr_z_test(silver(spark, data_dir, "ad_set_id"))


def ad_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ads by cost per conversion within each objective."""
    return ads.rank_by_cost_per_conversion(silver(spark, data_dir, "objective"))


def waste_estimate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the campaign report's waste estimate with actual flagged spend."""
    return waste.estimate_gap(silver(spark, data_dir, *CAMPAIGN_GROUP))


def top_wasters_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ads by wasted spend in each campaign."""
    return waste.get_top_wasteful_ads(silver(spark, data_dir, "campaign_id"))


def waste_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ads with wasted spend and mark the smallest set that accounts for 80 percent of it."""
    return waste.compute_waste_pareto(silver(spark, data_dir))


def non_performing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ad's streaks of consecutive non-performing days and their spend."""
    return waste.find_flagged_streaks(silver(spark, data_dir))


def pause_rule_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate savings and losses from pausing ads after three consecutive non-performing days."""
    return waste.simulate_pause_rule(silver(spark, data_dir))


def pause_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate total savings and losses from pausing ads after one to seven non-performing days."""
    return waste.pause_rule_sweep(silver(spark, data_dir))


def flag_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged ads and waste under alternative thresholds for the non-performing rule."""
    return waste.sweep_thresholds(silver(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose moving each campaign's waste to its converting ads, capping increases at 50%."""
    return budget.reallocate_budget(silver(spark, data_dir, "campaign_id"))


def ad_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each ad's campaign, ad set, creative name and status."""
    versions = current_values(
        read_landed_by_ad(spark, data_dir), history.TRACKED_ATTRIBUTES
    )
    return history.build_attribute_history(versions)


def kpi_history_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall summary as of the end of each load day."""
    return history.build_kpi_history(landed(spark, data_dir))


def approx_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and flagged ads over trailing windows."""
    return estimates.estimate_active_ads(silver_by_ad(spark, data_dir, "objective"))


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate KPI quantiles per objective for use as ad performance benchmarks."""
    return estimates.estimate_kpi_quantiles(silver(spark, data_dir, "objective"))


def sampled_kpi_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and wasted spend from a 10 percent sample of ads."""
    return estimates.estimate_totals_from_sample(landed(spark, data_dir))
