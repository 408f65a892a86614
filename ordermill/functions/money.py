"""Arithmetic on monetary amounts.

Amounts are doubles, and a naive floating-point sum depends on row order. Converted to cents, typical amounts are
integers, which doubles add without rounding error. Totals are therefore exact and deterministic at the speed of
double arithmetic, and rare fractional cents are still preserved. Totals above 90 trillion dollars are subject to
normal floating-point rounding.
"""

from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    rint,
    try_divide,
    when,
)

# Revenue below this fraction of the expected value is flagged as low.
LOW_REVENUE_RATIO = Fraction(4, 5)


def cents(amount: Column | str) -> Column:
    amount = col(amount) if isinstance(amount, str) else amount
    rounded_cents = rint(amount * 100)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def total(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum the amounts over a group or window, returning null if there are none."""
    total_cents = F.sum(cents(amount))
    return (total_cents if window is None else total_cents.over(window)) / 100


def total_or_zero(amount: Column | str) -> Column:
    return coalesce(total(amount), lit(0.0))


def multiply_amount(amount: Column | str, count: Column) -> Column:
    """Multiply the amount by ``count``, computing in cents."""
    return cents(amount) * count / 100


def subtract_amounts(amount: Column | str, base: Column | str) -> Column:
    return (cents(amount) - cents(base)) / 100


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is 0 (e.g. when refunds offset all sales)."""
    return when(whole == 0, 0.0).otherwise(try_divide(part * 100.0, whole))


def unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Return the price paid per unit, or null if the quantity is 0."""
    return try_divide(amount, quantity)


def is_low(revenue_cents: Column, total_cents: Column, num_periods: Column) -> Column:
    """Check whether revenue is below ``LOW_REVENUE_RATIO`` times the mean, ``total_cents / num_periods``.

    The comparison is cross-multiplied, so division rounding can't flag revenue that is exactly at the threshold.
    """
    return (
        revenue_cents * num_periods * LOW_REVENUE_RATIO.denominator
        < total_cents * LOW_REVENUE_RATIO.numerator
    )


def format_money(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, like ``$1,234``."""
    return concat(lit("$"), format_number(amount, 0))


def format_percent(percent: Column) -> Column:
    """Format a percentage with one decimal place, like ``12.5%``."""
    return concat(replace(format_number(percent, 1), lit(",")), lit("%"))
