"""Data-quality audits over decoded topics: lateness behind the watermark, unlocated sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import times
from rivulet.schemas import POOLED_CELL

ALLOWED_DISORDER_SECONDS = 60
SEQ_CHUNK = 1 << 20


def late_readings(readings: DataFrame, allowed_seconds: int = ALLOWED_DISORDER_SECONDS,
                  seq_chunk: int = SEQ_CHUNK, drop_copies: bool = False, reached: DataFrame | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Mark rows that arrive behind the per-partition event-time watermark.

    The watermark of a row is the greatest ts among rows of the same
    broker_partition with a smaller seq, minus ``allowed_seconds``.  A running
    maximum per partition is a prefix scan; it runs in seq chunks so that one
    broker partition never sits in one task: per chunk a maximum, per partition
    a running maximum over the (few) chunk maxima, and within a chunk a running
    maximum over its rows.

    ``reached`` (broker_partition, ts) holds the greatest ts of records read before
    these, for a topic read in increments.  ``keep`` names further columns to return.
    """
    rows = readings.select("seq", "broker_partition", "sensor_id", "ts", *keep).withColumn(
        "chunk", F.floor(F.col("seq") / F.lit(seq_chunk)).cast("long"))
    if drop_copies:
        # Copies of a record share partition and chunk: drop them on the partitioning the scans need anyway.
        parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(parts, "broker_partition", "chunk").distinct()
    chunk_max = rows.groupBy("broker_partition", "chunk").agg(F.max("ts").alias("chunk_max"))
    if reached is not None:
        chunk_max = chunk_max.unionByName(reached.select("broker_partition", F.lit(-1).cast("long").alias("chunk"),
                                                         F.col("ts").alias("chunk_max")))
    earlier_chunks = Window.partitionBy("broker_partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_max.select("broker_partition", "chunk", F.max("chunk_max").over(earlier_chunks).alias("before_chunk"))
    earlier_rows = Window.partitionBy("broker_partition", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("inside_chunk", F.max("ts").over(earlier_rows))
    joined = scanned.join(before, on=["broker_partition", "chunk"], how="left")
    high = F.greatest(F.col("inside_chunk"), F.col("before_chunk"))
    watermark = high - F.make_dt_interval(secs=F.lit(allowed_seconds))
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return (joined.withColumn("watermark", watermark)
            .withColumn("late", late)
            .select("seq", "broker_partition", "sensor_id", "ts", *keep, "watermark", "late",
                    F.when(F.col("late"), times.seconds_between(F.col("watermark"), F.col("ts"))).alias("lateness")))


def unlocated_sensors(readings: DataFrame) -> DataFrame:
    """Sensors with readings in the pooled cell 999: how many, when, and how many elsewhere."""
    pooled = F.col("grid_cell") == POOLED_CELL
    per_sensor = readings.groupBy("sensor_id").agg(
        F.sum(pooled.cast("long")).alias("readings"),
        F.min(F.when(pooled, F.col("ts"))).alias("first_ts"),
        F.max(F.when(pooled, F.col("ts"))).alias("last_ts"),
        F.sum((~pooled).cast("long")).alias("located"))
    return per_sensor.filter(F.col("readings") > 0)
