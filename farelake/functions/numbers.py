"""Exact sums, half-up rounding and safe division.

Monetary amounts arrive as doubles, whose sum depends on task completion order. Summing decimals
makes cents, ranks and rounded figures deterministic across runs and clusters. Results are cast back
to double, which round-trips up to 15 digits, so they can safely be summed and rounded again.

Amounts too large to retain cent precision fall back to double arithmetic instead of overflowing.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    log1p,
    signum,
    try_divide,
    try_mod,
    when,
    zeroifnull,
    zip_with,
)

_DECIMAL_TYPE = "decimal(28, 10)"
# Up to 1e13 amounts below this limit can be summed without overflowing Spark's decimal sum type.
_DECIMAL_LIMIT = 1e15


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_decimal(value: Column | str) -> Column:
    """Cast to a decimal with scale 10, or null if the magnitude reaches `_DECIMAL_LIMIT`."""
    return when(F.abs(value) < _DECIMAL_LIMIT, as_column(value).try_cast(_DECIMAL_TYPE))


def overflow_value(value: Column | str) -> Column:
    """Return the value if it is too large for `to_decimal`, otherwise null."""
    return when(F.abs(value) >= _DECIMAL_LIMIT, as_column(value))


def exact_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null values as an aggregate, or as a window function if `over` is given."""
    sums = F.sum(to_decimal(value)), F.sum(overflow_value(value))
    decimal_sum, overflow_sum = (total.over(over) if over else total for total in sums)
    return coalesce(decimal_sum.cast("double") + zeroifnull(overflow_sum), overflow_sum)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    fallback = as_column(left) - as_column(right)
    return coalesce((to_decimal(left) - to_decimal(right)).cast("double"), fallback)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return safe_divide(as_column(numerator) * 100, denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int, times: int = 1
) -> Column:
    """Return `times * numerator / denominator` rounded half-up, or null unless denominator > 0.

    Decimal division rounds its quotient, and double rounding can be off by one in the last digit.
    Subtracting the remainder first makes the division exact.
    """
    scale = 10**digits

    def divide_half_up(num: Column, denom: Column) -> Column:
        dividend = to_decimal(F.abs(num)) * (2 * times * scale) + to_decimal(denom)
        divisor = to_decimal(denom) * 2
        quotient = try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
            "double"
        )
        exact_ratio = signum(num) * quotient / scale + 0.0
        return when(
            denom > 0,
            coalesce(exact_ratio, F.round(times * safe_divide(num, denom), digits)),
        )

    # Bind the inputs as lambda arguments so that each appears only once in the query plan.
    return zip_with(array(numerator), array(denominator), divide_half_up)[0]


def rounded_mean(value: Column | str, digits: int) -> Column:
    """Aggregate the non-null values to their exact mean, rounded half-up."""
    return rounded_ratio(exact_sum(value), count(value), digits)


def signed_log(value: Column | str) -> Column:
    """Apply a sign-preserving log1p transform, which supports zero and negative values."""
    return signum(value) * log1p(F.abs(value))


def aggregate_columns(
    agg_func: Callable[[str], Column], *col_names: str
) -> list[Column]:
    """Apply `agg_func` to each column, keeping the original column names."""
    return [agg_func(name).alias(name) for name in col_names]
