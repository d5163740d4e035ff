"""Exact aggregation of monetary amounts.

A sum of doubles depends on the order of addition, and therefore on how Spark partitions the rows.
To keep sums deterministic, amounts are added as decimals of scale 10 and only results are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 38-digit sum can hold 10,000 maximum-value amounts of this type without overflowing.
AMOUNT_TYPE = "decimal(34,10)"


def to_decimal_amount(value: Column | str) -> Column:
    """Cast an amount to decimal. Null, NaN, infinity and magnitudes of 1e24 or more become zero."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def round_to_cents(decimal_amount: Column) -> Column:
    """Round a decimal amount half up to cents."""
    return F.round(decimal_amount, 2)


def amount(decimal_amount: Column) -> Column:
    """Round a decimal half up to cents and cast to double. Null (an empty sum) becomes zero."""
    return F.coalesce(round_to_cents(decimal_amount).cast("double"), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Aggregate amounts into an exact sum, rounded half up to cents."""
    return amount(F.sum(to_decimal_amount(value)))


def percent_change(current: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``current``; null if the base is null or zero."""
    return F.try_divide((current - base) * 100, base)


def rounded_percent_change(current: Column, base: Column) -> Column:
    """Return :func:`percent_change` for cent-precision amounts, rounded half up to two places.

    Uses division with remainder, as dividing high-precision decimals already rounds to six places.
    """
    numerator = F.abs(current - base) * 20_000 + F.abs(base)
    divisor = F.abs(base) * 2
    basis_points = F.try_divide(
        numerator - F.try_mod(numerator, divisor), divisor
    ).cast("double")
    return basis_points / 100 * F.signum(current - base) * F.signum(base) + 0.0
