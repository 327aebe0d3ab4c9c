"""Analytical SQL queries that read only the published reports."""

from pyspark.sql import DataFrame

from spendlens.operators.reports import DAILY_TREND, NON_PERFORMING_ADS
from spendlens.sources.warehouse import Warehouse

_DAILY_WASTE_SHARE_SQL = """
WITH waste AS (
  SELECT date, count(*) AS flagged_ads, {spend} AS spend, {paused_spend} AS paused_spend
  FROM IDENTIFIER(:flagged)
  GROUP BY date
), days AS (
  SELECT trend.date,
         trend.daily_spend,
         coalesce(waste.flagged_ads, 0) AS flagged_ads,
         coalesce(waste.spend, 0) AS wasted_spend,
         coalesce(waste.paused_spend, 0) AS paused_wasted_spend
  FROM IDENTIFIER(:trend) AS trend
  LEFT JOIN waste ON trend.date <=> waste.date
)
SELECT *, try_divide(wasted_spend, daily_spend) AS wasted_share FROM days
"""

# Exact sum of positive amounts, rounded to cents. Falls back to a plain sum beyond decimal range.
_MONEY_SUM_SQL = """
CASE WHEN sum({0}) < 9e18 THEN CAST(round(try_sum(try_cast({0} AS DECIMAL(37, 18))), 2) AS DOUBLE)
     ELSE sum({0}) END
"""


def daily_waste_share(warehouse: Warehouse) -> DataFrame:
    """Return daily wasted spend, the portion on paused ads, and waste as a share of daily spend."""
    statement = _DAILY_WASTE_SHARE_SQL.format(
        spend=_MONEY_SUM_SQL.format("spend"),
        paused_spend=_MONEY_SUM_SQL.format("if(status = 'PAUSED', spend, 0)"),
    )
    tables = {
        "trend": warehouse.own_sql_name(DAILY_TREND),
        "flagged": warehouse.own_sql_name(NON_PERFORMING_ADS),
    }
    return warehouse.spark.sql(statement, args=tables)
