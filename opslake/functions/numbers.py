"""Ratios and exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity without using floating point."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or 0 if the total is zero or either input is null.

    Multiplying first keeps whole percentages exact: 17 of 20 is 85.0.
    """
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two integers as ``decimal(12, places)``, rounding half away from zero.

    Both floating-point and Spark decimal division lose precision before the final rounding,
    which can round a near-tie the wrong way. The denominator must be positive.
    """
    scale = 10**places
    dividend = F.abs(numerator.cast("decimal(30,0)"))
    divisor = denominator.cast("decimal(30,0)")
    magnitude = F.call_function("div", dividend * (2 * scale) + divisor, divisor * 2)
    scaled_ratio = magnitude * F.signum(numerator).cast("int")
    return (scaled_ratio.cast("decimal(20,0)") / scale).try_cast(
        f"decimal(12,{places})"
    )
