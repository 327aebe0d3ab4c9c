import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions.exact import (
    sum_amounts,
    as_double,
    to_dollars,
    exact_sum,
    is_finite,
    subtract_amounts,
    money_sum,
    round_half_up,
    rounded_mean,
)
from tests.support import values

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

TIES = st.integers(-(10**11), 10**11).map(lambda n: (10 * n + 5) / 1000)
NEAR_TIES = st.builds(math.nextafter, TIES, st.sampled_from([-math.inf, math.inf]))
CENTS = st.integers(-(10**13), 10**13).map(lambda n: n / 100)
AMOUNTS = st.lists(
    st.one_of(TIES, NEAR_TIES, CENTS, st.floats(0.01, 1e12)), min_size=100, max_size=200
)


def amounts_frame(spark, amounts):
    return spark.createDataFrame(pa.table({"x": pa.array(amounts, pa.float64())}))


def kpi_mean(column, scale):
    return rounded_mean(exact_sum(column, scale), F.count(column), scale)


def half_up(number, scale):
    return float(number.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP))


@HYPOTHESIS_SETTINGS
@given(amounts=AMOUNTS)
def test_rounding_uses_shortest_decimal_representation(spark, amounts):
    rounded = values(
        amounts_frame(spark, amounts), *(round_half_up(F.col("x"), p) for p in (2, 4))
    )
    assert rounded == [
        tuple(half_up(Decimal(repr(x)), p) for p in (2, 4)) for x in amounts
    ]


def test_rounding_matches_spark_round_on_quotients(spark):
    quotient = (F.col("id") % 20_011 - 1000) / 100 / (F.col("id") % 53 + 1)
    is_mismatch = round_half_up(quotient, 2) != F.round(quotient, 2)
    assert spark.range(1_000_000).filter(is_mismatch).isEmpty()


def test_rounding_never_returns_negative_zero(spark):
    [(rounded,)] = values(amounts_frame(spark, [-0.001]), round_half_up(F.col("x"), 2))
    assert math.copysign(1, rounded) == 1


@HYPOTHESIS_SETTINGS
@given(amounts=AMOUNTS)
def test_sums_and_means_match_decimal_arithmetic(spark, amounts):
    result = (
        amounts_frame(spark, amounts)
        .repartition(3)
        .agg(money_sum("x"), kpi_mean("x", 4))
        .first()
    )
    with localcontext(prec=60):
        total = sum(Decimal(repr(x)) for x in amounts)
        assert tuple(result) == (half_up(total, 2), half_up(total / len(amounts), 4))


def test_fractional_cents_are_summed_before_rounding(spark):
    assert (
        amounts_frame(spark, [0.004, 0.001, 1.0]).agg(money_sum("x")).first()[0] == 1.01
    )


def test_sums_and_means_are_null_for_all_null_input(spark):
    aggregates = as_double(exact_sum("x")), kpi_mean("x", 2)
    assert values(amounts_frame(spark, [None]), *aggregates) == [(None, None)]


def test_sums_fall_back_to_double_on_decimal_overflow(spark):
    groups = {"small": [0.1, 0.2], "one huge": [1e19, 5.0], "many large": [8e18] * 20}
    rows = [(name, x) for name, amounts in groups.items() for x in amounts]
    df = spark.createDataFrame(rows, "name string, x double")
    sums_df = df.groupBy("name").agg(
        exact_sum("x").alias("sum"), kpi_mean("x", 2).alias("mean")
    )
    expected = [(0.3, 0.15), (1e19, 5e18), (1.6e20, 8e18)]
    assert sorted(values(sums_df, to_dollars("sum"), "mean")) == expected
    total = sum_amounts("sum")
    largest = F.max_by("sum", "mean")
    assert tuple(
        sums_df.agg(
            to_dollars(total), to_dollars(subtract_amounts(total, largest))
        ).first()
    ) == (1.7e20, 1e19)


def test_is_finite_rejects_nan_and_infinity(spark):
    df = amounts_frame(spark, [1e308, -0.0, math.nan, math.inf, -math.inf])
    assert values(df, is_finite("x")) == [
        (True,),
        (True,),
        (False,),
        (False,),
        (False,),
    ]
