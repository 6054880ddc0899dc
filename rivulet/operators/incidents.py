"""Incidents: neighbourhood alerts of one cell and sensor type that follow each other closely.

Time is cut into slots as long as the gap that ends an incident. Alerts in one slot always belong together, so a
busy cell shrinks to one row per slot and sensor before anything is ordered by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import times

GAP_SECONDS = 15 * 60
PLACE = ["grid_cell", "type"]


def sensor_activity(readings: DataFrame, alerts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per cell, type, slot and sensor: first and last reading, number of alerts, first and last alert.

    An alert describes the reading with the same seq and sensor.
    """
    raised = alerts.select("seq", "sensor_id", F.lit(True).alias("raised"))
    alert_ts = F.when(F.col("raised"), F.col("ts"))
    return (readings.select("seq", "sensor_id", "ts", *PLACE).join(raised, ["seq", "sensor_id"], "left")
            .groupBy(*PLACE, times.bucket(F.col("ts"), gap_seconds).alias("slot"), "sensor_id")
            .agg(F.min("ts").alias("first_reading"), F.max("ts").alias("last_reading"), F.count("raised").alias("alerts"),
                 F.min(alert_ts).alias("first_alert"), F.max(alert_ts).alias("last_alert")))


def cell_incidents(activity: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per incident: its span, alerts, alerting sensors, and sensors reporting from a gap before to a gap after.

    An alert that follows the one before it by less than the gap belongs to the same incident.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    slots = (activity.filter("alerts > 0").groupBy(*PLACE, "slot")
             .agg(F.sum("alerts").alias("alerts"), F.min("first_alert").alias("first_ts"), F.max("last_alert").alias("last_ts")))
    in_time = Window.partitionBy(*PLACE).orderBy("slot")
    follows = F.coalesce(F.col("first_ts") < F.lag("last_ts").over(in_time) + gap, F.lit(False))
    found = (slots.withColumn("begins", (~follows).cast("long"))
             .withColumn("incident", F.sum("begins").over(in_time))
             .groupBy(*PLACE, "incident")
             .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("alerts").alias("alerts")))
    # The span around an incident is longer than a slot, so it covers a slot's start, its end or all of it: the first and
    # last reading of a slot tell whether any lies inside.
    around = found.withColumns({"lower": F.col("first_ts") - gap, "upper": F.col("last_ts") + gap})
    around = around.withColumn("slot", F.explode(F.sequence(times.bucket(F.col("lower"), gap_seconds), times.bucket(F.col("upper"), gap_seconds))))
    seen = around.join(activity.drop("alerts", "last_alert"), [*PLACE, "slot"]).filter("first_reading <= upper and last_reading >= lower")
    alerting = F.when(F.col("first_alert").between(F.col("first_ts"), F.col("last_ts")), F.col("sensor_id"))
    return (seen.groupBy(*PLACE, "first_ts", "last_ts", "alerts")
            .agg(F.count_distinct(alerting).alias("sensors"), F.count_distinct("sensor_id").alias("reporting")))
