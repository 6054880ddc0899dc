"""Epoch and ISO time conversions, range-checked so that ANSI mode never throws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits of Spark's TIMESTAMP (years 0001 to 9999) in epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Device time text: ISO-8601 in UTC with exactly three fraction digits.
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def from_epoch_seconds(seconds: Column) -> Column:
    ok = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(seconds))


def from_epoch_millis(millis: Column) -> Column:
    ok = millis.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999)
    return F.when(ok, F.timestamp_millis(millis))


def to_epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def to_epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def to_epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_iso_millis(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as UTC, independent of the session zone."""
    well_formed = text.rlike(ISO_MILLIS_PATTERN)
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))


def bucket(ts: Column, seconds: int) -> Column:
    """Index of the fixed ``seconds``-long slice of time since the epoch that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
