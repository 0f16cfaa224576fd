"""Exact percentages as decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_2dp(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator to 2 places, halves away from zero.

    Computed in whole hundredths, floor((2 * 10000 * |n| + |d|) / (2 * |d|)),
    with a correction step so the decimal division's own rounding cannot
    move a half; NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = F.abs(n) * 20000 + F.abs(d)
    den = F.abs(d) * 2
    approx = F.floor(scaled / den).cast("decimal(38,0)")
    hundredths = F.when(approx * den > scaled, approx - 1).otherwise(approx)
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    value = (hundredths * sign / 100).cast("decimal(38,2)")
    return F.when(d.isNotNull() & (d != 0), value)
