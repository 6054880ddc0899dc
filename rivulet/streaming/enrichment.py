"""Continuous enrichment: each reading is published at once with the attribute values received so far.

One query follows the packet and the update topic together. A micro-batch first adds its updates to a table of attribute
versions, then joins its readings to that table as of their time, as the batch job does. Readings of one sensor are thus
spread over tasks, and no state is tied to a sensor. Under the job's folder lie

* ``attributes``: every attribute update received;
* ``received``: the number and partition of every packet taken in;
* ``enriched`` and ``topics/rich``: enriched readings, and the records published for them;
* ``quarantine``: packets and channels that gave no reading, and updates that could not be read, with the reason;
* ``carried``: which packets were seen, one version per batch id.

All of a micro-batch's output goes to folders named by its id, and it sees no updates of later ones, so one that runs again
after a crash writes the same rows in the same place. What is published is never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators import codecs, enrich, packets
from rivulet.sources import topics
from rivulet.streaming import seen
from rivulet.streaming.tables import remove, written

ENRICHED = "seq long, sensor_id string, ts timestamp, raw_value double, location string, type string, unit string, con_value double, grid_cell long"
ATTRIBUTES = "seq long, sensor_id string, ts timestamp, parameter string, value string"
RECEIVED = "seq long, broker_partition int"
REJECTED = "seq long, reason string, channel string, payload string"


def _so_far(spark: SparkSession, root: str, table: str, schema: str, last: int | None = None) -> DataFrame:
    """The rows that micro-batches up to ``last`` wrote to a table."""
    rows = spark.read.schema(f"{schema}, batch long").parquet(f"{root}/{table}")
    return (rows if last is None else rows.filter(F.col("batch") <= last)).drop("batch")


def process_batch(arrived_packets: DataFrame, arrived_updates: DataFrame, root: str, batch_id: int) -> None:
    """Take in one micro-batch of both topics; publish its readings and quarantine what gives none."""
    spark, carried, batch = arrived_packets.sparkSession, f"{root}/carried/{batch_id}", f"batch={batch_id}"
    before = spark.read.schema(seen.RANGES).parquet(f"{root}/carried/{batch_id - 1}/seen") if batch_id else spark.createDataFrame([], seen.RANGES)

    updates = written(codecs.decode_updates(arrived_updates), f"{carried}/updates")
    codecs.good(updates).drop("payload").distinct().write.mode("overwrite").parquet(f"{root}/attributes/{batch}")
    codecs.rejects(updates).distinct().write.mode("overwrite").parquet(f"{root}/quarantine/updates/{batch}")

    new = written(seen.unseen(arrived_packets, before), f"{carried}/packets")
    written(seen.extended(before, new), f"{carried}/seen")
    new.select("seq", "broker_partition").write.mode("overwrite").parquet(f"{root}/received/{batch}")
    outcomes = written(packets.parse_all(new), f"{carried}/outcomes")
    packets.rejected_packets(outcomes).write.mode("overwrite").parquet(f"{root}/quarantine/packets/{batch}")

    readings = packets.parsed_readings(outcomes, distinct=False).drop("format")
    versions = _so_far(spark, root, "attributes", ATTRIBUTES, batch_id).join(readings.select("sensor_id").distinct(), "sensor_id", "left_semi")
    enriched = written(enrich.apply_attributes(enrich.asof_attributes(readings, enrich.parsed_updates(versions))), f"{root}/enriched/{batch}")
    topics.publish(codecs.encode_readings(enriched), f"{root}/topics/rich", f"{batch_id}")


def follow(packet_topic: DataFrame, update_topic: DataFrame, root: str) -> DataStreamWriter:
    """A streaming query over both topics; start it again on the same ``root`` to go on where it stopped.

    The carried tables of a micro-batch are removed two batches later by the run that wrote them.
    """
    versions: list[int] = []
    columns = ["seq", "broker_partition", "arrival_ts", "payload"]
    both = packet_topic.select(F.lit(True).alias("is_packet"), *columns).union(update_topic.select(F.lit(False), *columns))

    def each_batch(records: DataFrame, batch_id: int) -> None:
        process_batch(records.filter("is_packet").select(columns), records.filter("not is_packet").select(columns), root, batch_id)
        versions.append(batch_id)
        if len(versions) > 2:
            remove(records.sparkSession, f"{root}/carried/{versions.pop(0)}")

    return both.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return _so_far(spark, root, "enriched", ENRICHED)


def packet_accounts(spark: SparkSession, root: str) -> DataFrame:
    """(seq, broker_partition, published, quarantined): what the job wrote for every packet it took in."""
    received = _so_far(spark, root, "received", RECEIVED).select("seq", "broker_partition", F.lit(0).alias("published"), F.lit(0).alias("quarantined"))
    nowhere = F.lit(None).cast("int").alias("broker_partition")
    published = topics.published(spark, f"{root}/topics/rich").select("seq", nowhere, F.lit(1), F.lit(0))
    quarantined = _so_far(spark, root, "quarantine/packets", REJECTED).select("seq", nowhere, F.lit(0), F.lit(1))
    return received.union(published).union(quarantined).groupBy("seq").agg(
        F.max("broker_partition").alias("broker_partition"), F.sum("published").alias("published"), F.sum("quarantined").alias("quarantined"))
