"""The five daily ad KPIs, the non-performing rule and wasted spend metrics.

Rates are percentages with four decimal places and costs are dollars with two. Each KPI divides
before scaling; reversing the order would change results that fall on a rounding tie.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.exact import ColumnOrName, as_column, exact_sum, round_half_up
from spendlens.schema import FLAG

RATE_PLACES = 4
COST_PLACES = 2


@dataclass(frozen=True)
class WasteRule:
    """Thresholds for flagging non-performing ads. Both are exclusive."""

    ctr_below: float = 0.5
    spend_above: float = 50.0


DEFAULT_RULE = WasteRule()


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding; return null unless `denominator` is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def ctr(clicks: ColumnOrName, impressions: ColumnOrName) -> Column:
    """Return the click-through rate as a percentage of impressions."""
    return round_half_up(F.try_divide(clicks, impressions) * 100, RATE_PLACES)


def cpc(spend: ColumnOrName, clicks: ColumnOrName) -> Column:
    """Return the cost per click, or null if there are no clicks."""
    return round_half_up(safe_divide(spend, clicks), COST_PLACES)


def cpm(spend: ColumnOrName, impressions: ColumnOrName) -> Column:
    """Return the cost per thousand impressions."""
    return round_half_up(F.try_divide(spend, impressions) * 1000, COST_PLACES)


def conversion_rate(conversions: ColumnOrName, clicks: ColumnOrName) -> Column:
    """Return conversions as a percentage of clicks. Rows with no clicks get 0, lowering a mean."""
    return F.coalesce(
        round_half_up(safe_divide(conversions, clicks) * 100, RATE_PLACES), F.lit(0.0)
    )


def cost_per_conversion(spend: ColumnOrName, conversions: ColumnOrName) -> Column:
    """Return the cost per conversion, or null if there are no conversions."""
    return round_half_up(safe_divide(spend, conversions), COST_PLACES)


def is_non_performing(
    click_rate: ColumnOrName,
    conversions: ColumnOrName,
    spend: ColumnOrName,
    rule: WasteRule = DEFAULT_RULE,
) -> Column:
    """Flag rows with high spend, low CTR and no conversions under `rule`. Never returns null."""
    is_wasteful = (
        (as_column(spend) > rule.spend_above)
        & (as_column(conversions) == 0)
        & (as_column(click_rate) < rule.ctr_below)
    )
    return F.coalesce(is_wasteful, F.lit(False))


def wasted_spend_estimate(
    total_spend: ColumnOrName, flagged_rows: ColumnOrName, total_rows: ColumnOrName
) -> Column:
    """Prorate a group's spend by its share of flagged rows. This is not their actual spend."""
    return round_half_up(
        as_column(total_spend) * safe_divide(flagged_rows, total_rows), COST_PLACES
    )


def flagged_count() -> Column:
    """Aggregate: count flagged silver rows; return null for empty input."""
    return F.sum(F.col(FLAG).cast("long"))


def flagged_spend() -> Column:
    """Aggregate: sum the spend of flagged silver rows into an amount, 0 if none are flagged."""
    return exact_sum(F.when(F.col(FLAG), F.col("spend")).otherwise(0.0))
