"""Sensors compared with others of their cell and type: slow drift, and missing reactions to what the cell sees.

Readings are first reduced to one level per sensor and slice of time, on the map side as far as possible. All later steps
work on these levels, so a busy sensor or cell costs little more than a quiet one. The pooled cell 999 is left out, as its
sensors are no neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import times
from rivulet.schemas import POOLED_CELL

SENSOR = ["sensor_id", "grid_cell", "type"]
WINDOW_SECONDS = 15 * 60
THRESHOLD = 10.0


def sensor_levels(readings: DataFrame, seconds: int) -> DataFrame:
    """Mean raw value per sensor (whatever the case of its id), cell, type and ``slice`` of ``seconds`` since the epoch."""
    located = readings.filter(F.col("grid_cell") != POOLED_CELL)
    return located.groupBy(F.lower("sensor_id").alias("sensor_id"), "grid_cell", "type", times.bucket(F.col("ts"), seconds).alias("slice")).agg(
        F.avg("raw_value").alias("level"))


def _median_of_others(value: str, group: list[str]) -> Column:
    """Median of ``value`` over the other rows of ``group``; null without others.

    Without the row of rank r, the value at place p of the rest has rank p if p < r, else p + 1. So three or four
    values from the middle of the group serve all of its rows.
    """
    whole = Window.partitionBy(*group)
    others = F.col("peers") - 1

    def at(place: Column) -> Column:
        def of_rank(rank: Column) -> Column:
            return F.max(F.when(F.col("rank") == rank, F.col(value))).over(whole)

        return F.when(place < F.col("rank"), of_rank(place)).otherwise(of_rank(place + 1))

    lower, upper = F.floor((others + 1) / 2), F.floor(others / 2) + 1
    return F.when(others > 0, (at(lower) + at(upper)) / 2)


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Per sensor and day (UTC): how far it lies from its neighbours, and how much that changed since the day before.

    ``bias`` is the median over the day's hours of the sensor's level less the median level of the others; hours without
    others don't count. ``drift`` is null where the calendar day before has no bias.
    """
    group = ["grid_cell", "type", "slice"]
    levels = sensor_levels(readings, 3600)
    ranked = levels.withColumns({"rank": F.row_number().over(Window.partitionBy(*group).orderBy("level", "sensor_id")),
                                 "peers": F.count(F.lit(1)).over(Window.partitionBy(*group))})
    apart = ranked.withColumn("difference", F.col("level") - _median_of_others("level", group)).filter("difference is not null")
    days = apart.groupBy(*SENSOR, F.date_from_unix_date(F.floor(F.col("slice") / 24).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.median("difference").alias("bias"))
    before = F.lag(F.struct("day", "bias")).over(Window.partitionBy(*SENSOR).orderBy("day"))
    drift = F.when(F.date_add(F.col("before.day"), 1) == F.col("day"), F.col("bias") - F.col("before.bias"))
    return days.withColumn("before", before).select(*SENSOR, "day", "hours", "bias", drift.alias("drift"))


def unlike_cell(readings: DataFrame, window_seconds: int = WINDOW_SECONDS, threshold: float = THRESHOLD) -> DataFrame:
    """Changes of a sensor's level, from one window to the next, that differ from its cell's by more than ``threshold``.

    The cell's change is the median over all its sensors of the type that have one, this sensor included.
    """
    group = ["grid_cell", "type", "slice"]
    before = F.lag(F.struct("slice", "level")).over(Window.partitionBy(*SENSOR).orderBy("slice"))
    changes = (sensor_levels(readings, window_seconds).withColumn("before", before)
               .filter(F.col("before.slice") == F.col("slice") - 1)
               .select(*SENSOR, "slice", F.col("before.level").alias("previous_level"), "level")
               .withColumn("change", F.col("level") - F.col("previous_level")))
    cells = changes.groupBy(*group).agg(F.median("change").alias("cell_change"), F.count(F.lit(1)).alias("sensors"))
    start = F.timestamp_micros(F.col("slice") * F.lit(window_seconds * 1_000_000))
    return (changes.join(cells, group).filter(F.abs(F.col("change") - F.col("cell_change")) > threshold)
            .select(*SENSOR, start.alias("window_start"), "previous_level", "level", "cell_change", "sensors"))
