"""Deterministic rounding, sums and means, independent of row order and partitioning.

A double is interpreted as its shortest decimal representation: 1.005 is treated as exact and rounds
to 1.01. Casting a double to a decimal goes through a string, which is slow, so these functions use
native arithmetic as a fast path and fall back to decimals for the remaining values.

Sums are returned as an *amount*: a struct of an `exact` decimal and an approximate `rough` double.
Decimals overflow near 10^19. So that a single outlier cannot fail a job, `exact` becomes null at
that point and the double is used instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import WindowSpec

ColumnOrName = Column | str

# Preserves every digit of doubles from 0.01 upwards, with one digit of headroom for addition.
EXACT_DECIMAL_TYPE = DecimalType(37, 18)

# Values whose scaled magnitude reaches this limit fall back to decimal arithmetic.
_SCALED_UNITS_LIMIT = 1e9
_EXACT_DECIMAL_LIMIT = 9e18


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def round_half_up(value: Column, places: int) -> Column:
    """Round like `F.round`, falling back to it only for near-ties and very large values."""
    scale = 10.0**places
    scaled = value * scale
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (
        F.abs(scaled) < _SCALED_UNITS_LIMIT
    )
    # Adding zero normalises -0.0 to 0.0.
    return F.when(use_fast_path, rounded / scale + 0.0).otherwise(
        F.round(value, places)
    )


def _make_amount(exact: Column, approx: Column) -> Column:
    return F.struct(
        exact.try_cast(EXACT_DECIMAL_TYPE).alias("exact"), approx.alias("rough")
    )


def exact_sum(value: ColumnOrName, places: int = 2) -> Column:
    """Aggregate: sum finite doubles into an amount, whose fields are null if there are no values.

    Values with at most `places` decimal places are summed as scaled integers, the rest as decimals.
    """
    value = as_column(value)
    scale = 10.0**places
    scaled = F.rint(value * scale)
    use_fast_path = (scaled / scale == value) & (F.abs(scaled) < _SCALED_UNITS_LIMIT)
    integer_sum = F.try_sum(
        F.when(use_fast_path, scaled.cast("long")).when(value.isNotNull(), 0)
    )
    decimal_sum = F.try_sum(F.when(~use_fast_path, value.try_cast(EXACT_DECIMAL_TYPE)))
    unit = F.lit(Decimal(1).scaleb(-places))
    exact = (integer_sum * unit).cast(EXACT_DECIMAL_TYPE) + zero_if_null(
        decimal_sum
    ).cast(EXACT_DECIMAL_TYPE)
    return _make_amount(
        F.when(F.sum(F.abs(value)) < _EXACT_DECIMAL_LIMIT, exact), F.sum(value)
    )


def sum_amounts(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate, or over `window` if one is given."""
    amount = as_column(amount)
    aggs = (
        F.bool_and(is_exact(amount)),
        F.try_sum(amount["exact"]),
        F.sum(amount["rough"]),
    )
    all_exact, exact, approx = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    return _make_amount(F.when(all_exact, exact), approx)


def subtract_amounts(left: Column, right: Column) -> Column:
    """Return `left - right`, treating a null amount as 0."""
    exact = zero_if_null(left["exact"]) - zero_if_null(right["exact"])
    approx = zero_if_null(left["rough"]) - zero_if_null(right["rough"])
    return _make_amount(F.when(is_exact(left) & is_exact(right), exact), approx)


def is_exact(amount: ColumnOrName) -> Column:
    """Return false if the amount's decimal has overflowed. Never returns null."""
    amount = as_column(amount)
    return amount["exact"].isNotNull() | amount["rough"].isNull()


def as_double(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest double."""
    amount = as_column(amount)
    return F.coalesce(amount["exact"].cast("double"), amount["rough"])


def to_dollars(amount: ColumnOrName) -> Column:
    """Convert an amount to a double rounded to cents, as shown in reports."""
    amount = as_column(amount)
    return F.coalesce(F.round(amount["exact"], 2).cast("double"), amount["rough"])


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a double, so that sums stay exact below 2^53."""
    return F.rint(to_dollars(amount) * 100)


def money_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum a monetary column exactly and round to cents for reporting."""
    return to_dollars(exact_sum(value))


def rounded_mean(amount: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Divide an amount by `count` and round to `places`; return null if `count` is 0."""
    amount = as_column(amount)
    exact = F.round(F.try_divide(amount["exact"], count), places).cast("double")
    return F.coalesce(exact, F.round(F.try_divide(amount["rough"], count), places))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
