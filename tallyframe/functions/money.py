"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 4) -> Column:
    """Exact mean of values with ``scale`` decimal places, rounded half up (away from zero).

    ``total`` is the exact sum and ``count`` the number of summed values.  The
    sum is taken in units of 10**-scale, and the integer quotient is rounded
    with ``pmod`` so that no intermediate rounding happens (Spark's ``avg``
    rounds to scale + 4 first, which can round twice).
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = F.abs(units) * F.lit(2) + n
    den = n * F.lit(2)
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(count > 0, (signed / F.lit(10 ** scale)).cast(f"decimal(18,{scale})"))
