"""Exact decimal division with a single rounding step (half away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 2)


def safe_divide(
    numerator: Column, denominator: Column, precision: int, scale: int = 2
) -> Column:
    """Divide counts or monetary amounts, returning null on division by zero or overflow of the result.

    Spark rounds decimal division to an inferred scale, and double rounding can change the last
    digit. Subtracting the remainder first makes the division exact to ``scale + 1`` decimal
    places, so the final cast is the only rounding step.
    """
    dividend = numerator.cast(DecimalType(26, 2))
    divisor = denominator.cast(DecimalType(21, 2))
    modulus = divisor * lit(Decimal(1).scaleb(-scale - 1))
    return try_divide(dividend - try_mod(dividend, modulus), divisor).try_cast(
        DecimalType(precision, scale)
    )


def percent(part: Column, total: Column, precision: int = 5) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places."""
    return safe_divide(part.cast(DecimalType(22, 2)) * 100, total, precision)


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def mean(value: Column | str, precision: int = 10) -> Column:
    """Aggregate non-null values into a mean rounded to two decimal places, or null if there are none."""
    return safe_divide(F.sum(value), count(value), precision)
