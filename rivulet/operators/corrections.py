"""Readings that were enriched with outdated attributes, because an update arrived after them.

An as-of join over two times. The newest update before a reading is found as for enrichment, now with the time it arrived.
Only where it arrived after the reading did the reading get another value, the newest one that had arrived; few readings
are left to look that up, and the lookup halves its way back through the sensor's versions, however many came late.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.enrich import asof_attributes
from rivulet.schemas import EFFECTIVE_ATTRIBUTES

_CORRECTED = ("seq long, sensor_id string, ts timestamp, parameter string, old_value string, new_value string, "
              "update_seq long, delay double")


def _versions_arrived(before: np.ndarray, arrived_by: np.ndarray, arrivals: np.ndarray) -> np.ndarray:
    """For each query, the last of the first ``before`` versions that arrived by the given time; -1 where none did."""
    earliest = [arrivals]  # by powers of two: the earliest arrival among so many versions from each one on
    while 2 * (width := 1 << len(earliest) - 1) <= len(arrivals):
        earliest.append(np.minimum(earliest[-1][:-width], earliest[-1][width:]))
    end = before.copy()
    for level in range(len(earliest) - 1, -1, -1):
        start = end - (1 << level)
        skipped = (start >= 0) & (earliest[level][np.maximum(start, 0)] > arrived_by)
        end = np.where(skipped, start, end)
    return end - 1


def _with_old_value(readings: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
    if readings.empty:
        return pd.DataFrame(columns=["seq", "sensor_id", "ts", "parameter", "old_value", "new_value", "update_seq", "delay"])
    versions = versions.sort_values(["at", "seq"])
    before = np.searchsorted(versions["at"].to_numpy(), readings["at"].to_numpy())
    found = _versions_arrived(before, readings["arrival"].to_numpy(), versions["arrival"].to_numpy())
    values = versions["value"].to_numpy(object)
    readings["old_value"] = [values[i] if i >= 0 else None for i in found]
    return readings[["seq", "sensor_id", "ts", "parameter", "old_value", "new_value", "update_seq", "delay"]]


def outdated_attributes(readings: DataFrame, updates: DataFrame, names: list[str] = EFFECTIVE_ATTRIBUTES) -> DataFrame:
    """One row per reading and attribute whose value changes once all updates are known.

    ``old_value`` counts only updates that had arrived by the reading's arrival and is null if there was none; ``delay`` is
    the time in seconds by which the update that gives ``new_value`` came too late. Both inputs have ``arrival_ts``.
    """
    dated = updates.withColumn("value", F.struct("value", "seq", F.unix_micros("arrival_ts").alias("arrival"))).drop("arrival_ts")
    newest = asof_attributes(readings, dated, names, drop_copies=True)
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("parameter"), F.col(n).alias("newest")) for n in names]))
    arrival = F.unix_micros("arrival_ts").alias("arrival")
    late = newest.select("seq", "sensor_id", "ts", F.unix_micros("ts").alias("at"), arrival, values.alias("value")).filter(F.col("value.newest.arrival") > F.col("arrival"))
    late = late.select("seq", "sensor_id", "ts", "at", "arrival", "value.parameter", F.col("value.newest.value").alias("new_value"),
                       F.col("value.newest.seq").alias("update_seq"), ((F.col("value.newest.arrival") - F.col("arrival")) / 1e6).alias("delay"))
    versions = updates.filter(F.col("parameter").isin(*names)).select("sensor_id", "parameter", "seq", F.unix_micros("ts").alias("at"), arrival, "value")
    key = ["sensor_id", "parameter"]
    corrected = late.groupBy(*key).cogroup(versions.groupBy(*key)).applyInPandas(_with_old_value, _CORRECTED)
    return corrected.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
