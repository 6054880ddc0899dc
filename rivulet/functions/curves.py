"""Calibration curves: knots parsed from text and piecewise-linear conversion of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.schemas import NO_CONVERSION

# A decimal number with optional sign, fraction and exponent (1.2e+02 is 120).
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One knot written "(x, y)", white space allowed around the numbers.
KNOT = r"\(\s*(" + NUMBER + r")\s*,\s*(" + NUMBER + r")\s*\)"


def parse_curve(text: Column) -> Column:
    """ARRAY<STRUCT<x DOUBLE, y DOUBLE>> of every "(x, y)" pair in the text, in order."""
    xs = F.regexp_extract_all(text, F.lit(KNOT), 1)
    ys = F.regexp_extract_all(text, F.lit(KNOT), 2)
    return F.zip_with(xs, ys, lambda x, y: F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))


def curve_is_valid(knots: Column) -> Column:
    """At least two knots with strictly increasing x."""
    n = F.size(knots)
    increasing = F.forall(F.sequence(F.lit(1), n - 1), lambda i: F.get(knots, i)["x"] > F.get(knots, i - 1)["x"])
    return F.coalesce(F.when(n >= 2, increasing), F.lit(False))


def add_calibration(df: DataFrame, value: str, curve_text: str, out: str, knots_out: str | None = None,
                    valid_out: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` calibrated with the curve text in ``curve_text`` (-99 without a valid curve).

    The knots are parsed once into their own column before they are used.
    """
    k = knots_out or f"_knots_{out}"
    ok = valid_out or f"_valid_{out}"
    df = df.withColumn(k, F.when(F.col(curve_text).isNotNull(), parse_curve(F.col(curve_text))))
    df = df.withColumn(ok, curve_is_valid(F.col(k)))
    df = df.withColumn(out, calibrate(F.col(value), F.col(k), F.col(ok)))
    drop = [c for c, keep in ((k, knots_out), (ok, valid_out)) if not keep]
    return df.drop(*drop)


def calibrate(value: Column, knots: Column, valid: Column | None = None) -> Column:
    """Piecewise-linear interpolation of ``value`` on a valid curve; -99 outside [first x, last x].

    The segment is the one that starts at the last knot at or below the value
    (the last segment for the last knot), so a value on an inner knot gets that
    knot's y exactly.
    """
    if valid is None:
        valid = curve_is_valid(knots)
    n = F.size(knots)
    at_or_below = F.size(F.filter(knots, lambda k: k["x"] <= value))
    start = F.least(F.greatest(at_or_below, F.lit(1)), n - 1)
    k0 = F.element_at(knots, start)
    k1 = F.element_at(knots, start + 1)
    inside = valid & (value >= F.element_at(knots, 1)["x"]) & (value <= F.element_at(knots, -1)["x"])
    slope = (k1["y"] - k0["y"]) / F.when(k1["x"] != k0["x"], k1["x"] - k0["x"])
    interpolated = k0["y"] + slope * (value - k0["x"])
    return F.coalesce(F.when(F.coalesce(inside, F.lit(False)), interpolated), F.lit(NO_CONVERSION))
