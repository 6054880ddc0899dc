"""Per-sensor ARIMA(1,1,0) forecasts of readings, and readings far from their forecast.

The model on first differences, d_t = phi * d_{t-1} + e_t, is fitted per sensor by
least squares.  Its sufficient statistics (sums of d_{t-1}^2, d_t d_{t-1}, d_t^2
and a count) are plain aggregates, so the fit is one partial-aggregated shuffle;
the residual spread follows from the same sums.  The one-step forecast of x_t
is x_{t-1} + phi * (x_{t-1} - x_{t-2}); a reading is flagged when it lies more
than ``k`` residual standard deviations from it.

The two previous readings of a sensor are found per (sensor, day) with a window,
and for the first rows of a day from the last two rows of the sensor's previous
non-empty day, so a sensor's history is never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import times

DAY_SECONDS = 86400
FLAG_SIGMAS = 3.0


def with_two_previous(rows: DataFrame, key: str = "sensor_id", value: str = "raw_value",
                      slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prev1`` and ``prev2``: the key's previous two values in (ts, seq) order."""
    rows = rows.withColumn("_slice", times.bucket(F.col("ts"), slice_seconds))
    inside = Window.partitionBy(key, "_slice").orderBy("ts", "seq")
    rows = (rows.withColumn("_rn", F.row_number().over(inside))
            .withColumn("_lag1", F.lag(value, 1).over(inside))
            .withColumn("_lag2", F.lag(value, 2).over(inside)))
    newest = Window.partitionBy(key, "_slice").orderBy(F.col("ts").desc(), F.col("seq").desc())
    tails = (rows.select(key, "_slice", "ts", "seq", value).withColumn("_back", F.row_number().over(newest))
             .filter(F.col("_back") <= 2)
             .groupBy(key, "_slice")
             .agg(F.max(F.when(F.col("_back") == 1, F.col(value))).alias("_t1"),
                  F.max(F.when(F.col("_back") == 2, F.col(value))).alias("_t2"),
                  F.count(F.lit(1)).alias("_tn")))
    earlier = Window.partitionBy(key).orderBy("_slice")
    carry = tails.select(key, "_slice",
                         F.lag("_t1").over(earlier).alias("_c1"),
                         F.when(F.lag("_tn").over(earlier) >= 2, F.lag("_t2").over(earlier))
                         .otherwise(F.lag("_t1", 2).over(earlier)).alias("_c2"))
    joined = rows.join(carry, on=[key, "_slice"], how="left")
    prev1 = F.when(F.col("_rn") == 1, F.col("_c1")).otherwise(F.col("_lag1"))
    prev2 = F.when(F.col("_rn") == 1, F.col("_c2")).when(F.col("_rn") == 2, F.col("_c1")).otherwise(F.col("_lag2"))
    return joined.withColumn("prev1", prev1).withColumn("prev2", prev2).drop("_slice", "_rn", "_lag1", "_lag2", "_c1", "_c2")


def arima_forecast(readings: DataFrame, k: float = FLAG_SIGMAS) -> DataFrame:
    """Every reading with its ARIMA(1,1,0) one-step forecast, residual and a flag when it lies far from it."""
    rows = with_two_previous(readings.select("seq", "sensor_id", "ts", "raw_value"))
    rows = rows.withColumn("_d", F.col("raw_value") - F.col("prev1")).withColumn("_dp", F.col("prev1") - F.col("prev2"))
    usable = F.col("_d").isNotNull() & F.col("_dp").isNotNull()
    fit = (rows.filter(usable).groupBy("sensor_id")
           .agg(F.sum(F.col("_dp") * F.col("_dp")).alias("sxx"), F.sum(F.col("_d") * F.col("_dp")).alias("sxy"),
                F.sum(F.col("_d") * F.col("_d")).alias("syy"), F.count(F.lit(1)).alias("n")))
    phi = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    fit = fit.withColumn("phi", phi)
    sse = F.col("syy") - F.lit(2.0) * F.col("phi") * F.col("sxy") + F.col("phi") * F.col("phi") * F.col("sxx")
    fit = fit.withColumn("sigma", F.when(F.col("n") > 1, F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 1))))
    scored = rows.join(fit.select("sensor_id", "phi", "sigma"), on="sensor_id", how="left")
    forecast = F.when(usable & F.col("phi").isNotNull(), F.col("prev1") + F.col("phi") * F.col("_dp"))
    scored = scored.withColumn("forecast", forecast).withColumn("residual", F.col("raw_value") - F.col("forecast"))
    flagged = F.coalesce((F.abs(F.col("residual")) > F.lit(k) * F.col("sigma")) & (F.col("sigma") > 0), F.lit(False))
    return scored.select("seq", "sensor_id", "ts", "raw_value", "forecast", "residual", "phi", "sigma", flagged.alias("flagged"))
