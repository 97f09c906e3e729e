"""Rounding and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling in double precision, matching NumPy.

    ``bround`` uses the decimal representation and gives different results for values such as 2.675.
    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def clip(value: Column, low: float | None, high: float | None) -> Column:
    """Clip values to a range. Nulls are preserved, unlike with ``least`` and ``greatest`` alone."""
    return F.nvl2(value, F.least(F.greatest(value, F.lit(low)), F.lit(high)), value)


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale linearly so that ``low`` maps to 0 and ``high`` to 1. Return 0 if the bounds are equal."""
    return F.lit(0.0) if low == high else (value - low) / (high - low)
