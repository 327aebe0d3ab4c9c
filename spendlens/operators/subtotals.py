"""Additive aggregates over silver that can be rolled up or subtracted without precision loss.

All summary reports are derived from these subtotals. A job that persists them can therefore
refresh a report incrementally without scanning unchanged rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import kpis
from spendlens.functions.exact import sum_amounts, exact_sum
from spendlens.functions.kpis import COST_PLACES, RATE_PLACES

REPORTED_COUNTERS = ("impressions", "clicks", "conversions")
MEAN_PLACES = {
    "ctr": RATE_PLACES,
    "cpc": COST_PLACES,
    "cpm": COST_PLACES,
    "conversion_rate": RATE_PLACES,
}


def subtotals(silver_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate silver to one row per group, with these columns after the `keys`:

    - amounts: `spend`, `waste`, and `<kpi>_sum` for each KPI averaged in the reports;
    - row counts: `rows`, `flagged_rows`, and `<kpi>_rows` (rows where that KPI is not null);
    - the totals of the reported counters.
    """
    amounts, counts = _measures()
    return silver_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (amounts | counts).items())
    )


def roll_up(subtotals_df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate subtotals to the coarser grain of `keys`, appending `extra_aggs`."""
    return subtotals_df.groupBy(*keys).agg(
        *_rollup_aggregates(), *(expr.alias(name) for name, expr in extra_aggs.items())
    )


# Both helpers are cached because building the expressions takes hundreds of JVM calls.
@cache
def _measures() -> tuple[dict[str, Column], dict[str, Column]]:
    amounts = {"spend": exact_sum("spend"), "waste": kpis.flagged_spend()}
    amounts |= {
        f"{kpi}_sum": exact_sum(kpi, places) for kpi, places in MEAN_PLACES.items()
    }
    counts = {"rows": F.count("*"), "flagged_rows": kpis.flagged_count()}
    counts |= {f"{kpi}_rows": F.count(kpi) for kpi in MEAN_PLACES}
    return amounts, counts | {counter: F.sum(counter) for counter in REPORTED_COUNTERS}


@cache
def _rollup_aggregates() -> list[Column]:
    amounts, counts = _measures()
    return [sum_amounts(name).alias(name) for name in amounts] + [
        F.sum(name).alias(name) for name in counts
    ]
