"""Where a job starts reading a topic: from the beginning, only new records, or after saved positions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARLIEST, LATEST = "earliest", "latest"


def start_position(topic: DataFrame, mode: str = EARLIEST, start_time=None, saved: DataFrame | None = None) -> DataFrame:
    """Records a job reads given its start mode.

    ``saved`` holds (broker_partition, last_seq): a partition with a saved
    position yields only records after it, whatever the mode.  Otherwise
    ``earliest`` yields everything and ``latest`` only records that arrive after
    ``start_time``.  The saved table has one row per broker partition.
    """
    return after_start(topic, mode, start_time, saved).dropDuplicates(["seq"])


def after_start(topic: DataFrame, mode: str = EARLIEST, start_time=None, saved: DataFrame | None = None) -> DataFrame:
    """As ``start_position``, with copies of records left in; ``topic`` may be a stream."""
    if mode not in (EARLIEST, LATEST):
        raise ValueError(f"unknown start mode {mode!r}")
    if mode == LATEST and start_time is None:
        raise ValueError("mode 'latest' needs start_time")
    records = topic.select("seq", "broker_partition", "arrival_ts", "payload")
    default = F.lit(True) if mode == EARLIEST else (F.col("arrival_ts") > F.lit(start_time))
    if saved is None:
        return records.filter(default)
    positions = saved.select("broker_partition", F.col("last_seq").cast("long").alias("_last_seq"))
    joined = records.join(positions, on="broker_partition", how="left")
    keep = F.when(F.col("_last_seq").isNotNull(), F.col("seq") > F.col("_last_seq")).otherwise(default)
    return joined.filter(keep).select("seq", "broker_partition", "arrival_ts", "payload")


def kafka_starting_offsets(topic_name: str, mode: str = EARLIEST, saved: dict[int, int] | None = None,
                           partitions: int | None = None) -> str:
    """The ``startingOffsets`` option of Spark's Kafka source for the same choice.

    Saved positions are the last offsets read, so reading resumes one after them.
    Kafka needs an offset for every partition once any is given: with
    ``partitions`` the others start at the mode's end (-2 earliest, -1 latest).
    A running query's own checkpoint always takes precedence over this option.
    """
    if not saved:
        return mode
    offsets = {str(p): int(o) + 1 for p, o in saved.items()}
    for p in range(partitions or 0):
        offsets.setdefault(str(p), -2 if mode == EARLIEST else -1)
    return json.dumps({topic_name: offsets})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp) as a topic log.

    ``seq`` is the offset, ``broker_partition`` the partition and ``arrival_ts``
    the broker timestamp; the payload is the value as UTF-8 text.  Offsets number
    records within a partition, so jobs that need a seq unique across partitions
    should combine the two.
    """
    return records.select(
        F.col("offset").cast("long").alias("seq"),
        F.col("partition").cast("int").alias("broker_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_topic(spark, servers: str, topic_name: str, mode: str = EARLIEST, saved: dict[int, int] | None = None,
                     partitions: int | None = None, stream: bool = True) -> DataFrame:
    """A topic as a (streaming) topic log through Spark's Kafka source; needs the Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    records = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic_name)
               .option("startingOffsets", kafka_starting_offsets(topic_name, mode, saved, partitions)).load())
    return from_kafka_records(records)


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Encoded records (seq, payload) as Kafka sink rows: no key, as the jobs publish unkeyed JSON."""
    return records.select(F.lit(None).cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"))


def publish(records: DataFrame, path: str, run: str) -> DataFrame:
    """Write topic records (seq, payload) as JSON lines, the payload being the message text; return them as read back.

    A run has a folder of its own, which a repeated run replaces, so every record is published once.
    """
    folder = f"{path}/run={run}"
    records.select(F.col("payload").alias("value"), F.col("seq").cast("string").alias("key")).write.mode("overwrite").json(folder)
    return published(records.sparkSession, folder)


def published(spark, path: str) -> DataFrame:
    """Records (seq, payload) published to ``path`` by one or all runs."""
    written = spark.read.schema("value string, key string").json(path)
    return written.select(F.col("key").cast("long").alias("seq"), F.col("value").alias("payload"))
