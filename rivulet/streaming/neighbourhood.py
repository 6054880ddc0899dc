"""Neighbourhood alerts over a topic that grows: each micro-batch goes through the batch operators.

What one micro-batch leaves for the next is kept in small tables under the job's
folder, one version per batch id:

* ``reached``: the greatest event time of every broker partition, and for how many micro-batches it has been silent;
* ``waiting``: on-time readings that an earlier one may still precede;
* ``averages``: the moving average of every (cell, type);
* ``open``: the last deviation of every sensor, while a second one can still follow in time.

A reading is late when it lies 60 s or more behind its own partition's greatest
earlier event time; only late readings are left out.  A reading is released once
every partition's watermark has passed it: no reading on time can precede it then,
so averages fold in event-time order however far one partition lags.  A copy of a
record is either late by then or meets its original among the waiting readings.

A partition can be given up waiting for: after ``idle_batches`` micro-batches without
a reading, the others go on without it. When it speaks again it is waited for again, and
its readings, still judged by its own watermark, are averaged after those released meanwhile.

A micro-batch reads the version before its own and writes its outputs to folders
named by its id, so one that runs again after a crash repeats nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators import codecs
from rivulet.operators import neighbourhood as nb
from rivulet.operators.audits import ALLOWED_DISORDER_SECONDS, late_readings
from rivulet.sources import topics
from rivulet.streaming.tables import remove, written

READING = "seq long, sensor_id string, ts timestamp, grid_cell long, type string, raw_value double, average double"
ALERT = "seq long, sensor_id string, ts timestamp, value double, lower double, upper double"
CARRIED = {
    "reached": "broker_partition int, ts timestamp, silent int",
    "waiting": READING,
    "averages": READING,
    "open": "sensor_id string, seq long, ts timestamp, deviation double, raw_value double, average double",
}
READING_COLUMNS = nb.AVERAGED_COLUMNS
AT_END = "end"


def _carried(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    if version < 0:
        return spark.createDataFrame([], CARRIED[name])
    return spark.read.schema(CARRIED[name]).parquet(f"{root}/carried/{version}/{name}")


def _release(spark: SparkSession, root: str, version: int, label: str, released: DataFrame, averaged_input: bool) -> DataFrame:
    """Average the released readings, write them and their alerts and publish these; returns deviations that may open a pair."""
    if averaged_input:
        averaged = released.dropDuplicates(["seq"])
    else:
        averaged = nb.neighborhood_ewma(released, carried=_carried(spark, root, version, "averages"))
    averaged = written(averaged.select(READING_COLUMNS), f"{root}/averaged/batch={label}")
    before = _carried(spark, root, version, "open")
    deviating = before.unionByName(nb.deviating_readings(averaged).select(before.columns))
    raised = written(nb.rising_alerts(nb.deviation_pairs(deviating)), f"{root}/alerts/batch={label}")
    topics.publish(codecs.encode_alerts(raised), f"{root}/topics/alarms", label)
    return deviating


def _passed(ts: dt.datetime | None, event_time: Column) -> Column:
    """Whether the watermark of partitions that have all reached ``ts`` lies at or behind ``event_time``."""
    return F.lit(False) if ts is None else event_time <= F.lit(ts - dt.timedelta(seconds=ALLOWED_DISORDER_SECONDS))


def _lowest_reached(reached: DataFrame, batch_id: int, partitions: int, idle_batches: int | None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The event time reached by every partition that is waited for, and by every partition; None while one has sent nothing."""
    waited_for = F.lit(True) if idle_batches is None else F.col("silent") < idle_batches
    # One row per broker partition.
    seen = reached.agg(F.count(F.lit(1)).alias("partitions"), F.min(F.when(waited_for, F.col("ts"))).alias("active"), F.min("ts").alias("all")).collect()[0]
    complete = seen["partitions"] >= partitions
    given_up = idle_batches is not None and batch_id + 1 >= idle_batches
    return seen["active"] if complete or given_up else None, seen["all"] if complete else None


def process_batch(readings: DataFrame, root: str, batch_id: int, partitions: int, averaged_input: bool = False,
                  idle_batches: int | None = None) -> None:
    """Take in one micro-batch of decoded readings and write the averages and alerts that are now certain."""
    spark = readings.sparkSession
    before, here = batch_id - 1, f"{root}/carried/{batch_id}"
    # The lateness check reads the micro-batch twice; its records are decoded once.
    readings = written(readings.select("broker_partition", *READING_COLUMNS), f"{here}/decoded")
    reached = _carried(spark, root, before, "reached")
    checked = late_readings(readings, drop_copies=True, reached=reached,
                            keep=("grid_cell", "type", "raw_value", "average"))
    arrived = written(checked.filter(~F.col("late")).select("broker_partition", *READING_COLUMNS), f"{here}/arrived")
    heard = arrived.select("broker_partition", "ts", F.lit(0).alias("silent"))
    reached = written(reached.withColumn("silent", F.col("silent") + 1).unionByName(heard)
                      .groupBy("broker_partition").agg(F.max("ts").alias("ts"), F.min("silent").alias("silent")), f"{here}/reached")
    active, slowest = _lowest_reached(reached, batch_id, partitions, idle_batches)
    passed = _passed(active, F.col("ts"))
    # A silent partition may still bring the second deviation of a pair.
    closed = _passed(slowest, F.col("ts") + F.make_dt_interval(secs=F.lit(nb.PAIR_WITHIN_SECONDS)))
    pool = _carried(spark, root, before, "waiting").unionByName(arrived.select(READING_COLUMNS))
    written(pool.filter(~passed).dropDuplicates(["seq"]), f"{here}/waiting")

    deviating = _release(spark, root, before, str(batch_id), pool.filter(passed), averaged_input)
    averaged = spark.read.schema(READING).parquet(f"{root}/averaged/batch={batch_id}")
    untouched = _carried(spark, root, before, "averages").join(averaged.select(nb.GROUP).distinct(), nb.GROUP, "left_anti")
    written(untouched.unionByName(_newest(averaged, nb.GROUP)), f"{here}/averages")
    written(_newest(deviating, ["sensor_id"]).filter(~closed), f"{here}/open")


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The last row of every key in (ts, seq) order."""
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), F.struct("ts", "seq", "sensor_id")).alias("last"))
    return last.select("last.*")


def follow(readings: DataFrame, root: str, partitions: int, averaged_input: bool = False, idle_batches: int | None = None) -> DataStreamWriter:
    """A streaming query over decoded ``readings``; start it again on the same ``root`` to go on where it stopped.

    ``partitions`` is the number of broker partitions of the topic: nothing is
    released before each has sent a reading, or has been silent for ``idle_batches``
    micro-batches (None: wait for good).  Every partition must be read in seq
    order.  With ``averaged_input`` the readings carry their averages already.
    A version of the carried tables is removed two batches later by the run that wrote it.
    """
    versions: list[int] = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, root, batch_id, partitions, averaged_input, idle_batches)
        versions.append(batch_id)
        if len(versions) > 2:
            remove(batch.sparkSession, f"{root}/carried/{versions.pop(0)}")

    return readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")


def close(spark: SparkSession, root: str, last_batch: int, averaged_input: bool = False) -> None:
    """Release what still waits after ``last_batch``, once the topic has ended for good."""
    _release(spark, root, last_batch, AT_END, _carried(spark, root, last_batch, "waiting"), averaged_input)


def averaged_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings released so far, with their averages."""
    return spark.read.schema(f"{READING}, batch string").parquet(f"{root}/averaged").drop("batch")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far, each once."""
    return spark.read.schema(f"{ALERT}, batch string").parquet(f"{root}/alerts").drop("batch")
