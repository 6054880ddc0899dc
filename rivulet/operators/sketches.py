"""Approximate distinct counts and quantiles with Spark's mergeable sketches (HyperLogLog++, GK)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps 95% of groups within 2%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / 10000 ranks.
QUANTILE_ACCURACY = 10000


def approx_sensors_per_cell(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    counted = readings.groupBy("grid_cell").agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"))
    return counted.select("grid_cell", F.greatest(F.col("sensors"), F.lit(1)).cast("long").alias("sensors"))


def approx_value_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("raw_value", [0.5, 0.95, 0.99], accuracy)
    per_type = readings.groupBy("type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per_type.select("type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
