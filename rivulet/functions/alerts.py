"""Alert scoring and the alarm text stored in the archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity(value: Column, lower: Column, upper: Column) -> Column:
    """How far ``value`` lies outside [lower, upper], in band widths; negative inside; NULL for a zero-width band."""
    width = upper - lower
    outside = F.when(value < lower, lower - value).otherwise(value - upper)
    return F.try_divide(outside, F.when(width != 0, width))


def ieee_severity(value: Column, lower: Column, upper: Column) -> Column:
    """``severity`` with IEEE results for a zero-width band: Infinity, or NaN when value equals the bound."""
    width = upper - lower
    outside = F.when(value < lower, lower - value).otherwise(value - upper)
    zero_width = (F.when(outside == 0, F.lit(float("nan")))
                  .when(outside > 0, F.lit(float("inf")))
                  .otherwise(F.lit(float("-inf"))))
    return F.when(width == 0, zero_width).otherwise(outside / F.when(width != 0, width))


def java_double_text(x: Column) -> Column:
    """A double as Java prints it: shortest round-trip digits, 150.0, 1.0E7, 1.0E-4, Infinity, NaN."""
    return x.cast("string")


def alarm_message(value: Column, lower: Column, upper: Column) -> Column:
    """``Value <v> outside of confidence interval by <severity>``, numbers in Java's double format."""
    return F.concat(F.lit("Value "), java_double_text(value), F.lit(" outside of confidence interval by "),
                    java_double_text(ieee_severity(value, lower, upper)))
