"""Predict the probability that an active ad is flagged as non-performing the next day."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.operators.cleaning import drop_null_dates
from spendlens.schema import AD_DAY_KEY, FLAG
from spendlens.session import checkpoint

FEATURES = (
    "flagged_share",
    "conversion_level",
    "spends_enough",
    "clicks_few",
    "clicked_few",
)


def build_examples(
    silver: DataFrame,
    rule: WasteRule = DEFAULT_RULE,
    history_days: int = 7,
    margin_floor: float = -8.0,
) -> DataFrame:
    """Compute `FEATURES` for rows whose ad also ran the previous day, using only earlier rows.

    The features mirror the rule's three conditions. A flag requires all three, so their
    log-probabilities are additive, which suits a logistic model. The lookback window is the ad's
    previous `history_days` rows. Margins are clipped below at `margin_floor`: once a condition is
    far from being met, further distance does not make a flag less likely.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    lookback = ad_window.rowsBetween(-history_days, -1)
    previous_day = ad_window.rowsBetween(-1, -1)

    def compute_margin(value: Column, threshold: Column) -> Column:
        """Return a smooth log-probability for `value > threshold` that tends to 0 far above it."""
        return F.greatest(-F.log1p(F.pow(threshold / value, 4)), F.lit(margin_floor))

    def estimate_ctr(window: WindowSpec) -> Column:
        clicks = F.sum(F.greatest("clicks", F.lit(0))).over(window)
        return (clicks + 0.5) / (F.sum("impressions").over(window) + 50) * 100

    features = (
        F.avg(F.col(FLAG).cast("int")).over(lookback),
        F.log1p(F.avg(F.greatest("conversions", F.lit(0))).over(lookback)),
        compute_margin(
            F.exp(F.avg(F.ln("spend")).over(lookback)), F.lit(rule.spend_above)
        ),
        compute_margin(F.lit(rule.ctr_below), estimate_ctr(lookback)),
        compute_margin(F.lit(rule.ctr_below), estimate_ctr(previous_day)),
    )
    ad_days = drop_null_dates(silver).select(
        *AD_DAY_KEY,
        FLAG,
        F.datediff("date", F.lag("date").over(ad_window)).alias("days_since"),
        *(value.alias(name) for name, value in zip(FEATURES, features)),
    )
    return ad_days.filter(F.col("days_since") == 1).drop("days_since")


def fit(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    flagged, total = training.agg(F.count_if(FLAG), F.count("*")).first()
    if flagged in (0, total):
        # Fewer than two classes: use the base rate, with Laplace smoothing to avoid 0 and 1.
        return F.lit((flagged + 1) / (total + 2))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / math.sqrt(total), tol=1e-3
    )
    model = regression.fit(
        training.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col(FLAG).cast("double").alias("label"),
        )
    )
    # Round the coefficients to remove floating-point noise caused by summation order.
    terms = (
        F.col(name) * round(float(w), 6)
        for name, w in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))


def predict_flag_risk(
    silver: DataFrame, cutoff: date, rule: WasteRule = DEFAULT_RULE, **options
) -> DataFrame:
    """Train on examples before `cutoff` and predict `risk` for those on or after it.

    `options` are passed to `build_examples`.
    """
    examples = checkpoint(build_examples(silver, rule, **options))
    risk = fit(examples.filter(F.col("date") < cutoff))
    return examples.filter(F.col("date") >= cutoff).select(
        *AD_DAY_KEY, FLAG, risk.alias("risk")
    )
