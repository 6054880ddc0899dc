"""Streaming jobs over recorded topics.  Each replays its input topic as a file stream in arrival order,
runs the streaming queries to the end of the replay, and returns what the final sink holds.

Streaming state, sinks and checkpoints live under ``spark.checkpoint.dir``; every call uses a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet import session
from rivulet.functions import json as J
from rivulet.operators import codecs
from rivulet.operators import neighbourhood as nb
from rivulet.sources import archive as store
from rivulet.sources.tables import read_table
from rivulet.sources.topics import EARLIEST, after_start, published
from rivulet.streaming import archive as live_archive
from rivulet.streaming import copies
from rivulet.streaming import enrichment as se
from rivulet.streaming import neighbourhood as sn
from rivulet.streaming.replay import arrival_slices
from rivulet.streaming.tables import written

REPLAY_SLICES = 4


def _decoded(topic_stream: DataFrame) -> DataFrame:
    rows = codecs.good(codecs.decode_readings(topic_stream, keep=("broker_partition",)))
    return rows.select("seq", "broker_partition", "sensor_id", "ts", "grid_cell", "type", "raw_value",
                       F.lit(None).cast("double").alias("average"))


def follow_to_end(spark: SparkSession, increments: list[DataFrame], root: str, partitions: int,
                  decode: Callable[[DataFrame], DataFrame] = _decoded, averaged_input: bool = False) -> None:
    """Let a topic grow by ``increments``; after each the job starts from its checkpoint, takes in what is new and stops."""
    last = -1
    for part in increments:
        # Records that arrive together lie in few files of a log; spread, every task of the job gets its share.
        part.repartition("seq").write.mode("append").parquet(f"{root}/source")
        topic = spark.readStream.schema(part.schema).parquet(f"{root}/source")
        query = sn.follow(decode(topic), root, partitions, averaged_input).trigger(availableNow=True).start()
        query.awaitTermination()
        last = query.lastProgress["batchId"] if query.lastProgress else last
    sn.close(spark, root, last, averaged_input)


def _partitions(topic: DataFrame) -> int:
    return topic.select("broker_partition").distinct().count()


def _followed(spark: SparkSession, data_dir: str, purpose: str, increments: int) -> str:
    root = session.scratch_path(spark, purpose)
    topic = read_table(spark, data_dir, "rich_messages")
    follow_to_end(spark, arrival_slices(topic, increments), root, _partitions(topic))
    return root


def neighbor_stream(spark: SparkSession, data_dir: str, increments: int = 2) -> DataFrame:
    """Neighbourhood alerts computed as a stream with 60 s of allowed disorder; late rows are left out."""
    return sn.alerts(spark, _followed(spark, data_dir, "neighbor-stream", increments))


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming alert job stopped after every micro-batch and started again from its checkpoint."""
    return neighbor_stream(spark, data_dir, increments=REPLAY_SLICES)


def live_neighbor_job(spark: SparkSession, data_dir: str, increments: int = 2) -> DataFrame:
    """Follow the rich topic as it grows and publish each alert once as a JSON record, shown with what it reads back as."""
    records = published(spark, f"{_followed(spark, data_dir, 'live-neighbor', increments)}/topics/alarms")
    return codecs.good(codecs.decode_alerts(records)).select("seq", "payload", "sensor_id", "ts", "value", "lower", "upper")


def stream_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood moving average computed as a stream over rows that are not late."""
    return sn.averaged_readings(spark, _followed(spark, data_dir, "ewma-stream", increments=2))


def averaged_arrivals(rich: DataFrame) -> DataFrame:
    """Readings with their moving averages, broker partition and arrival time."""
    # As many arrivals as readings: merged, as a broadcast would grow with the topic.
    arrivals = rich.select("seq", "broker_partition", "arrival_ts").dropDuplicates(["seq"]).hint("merge")
    return nb.neighborhood_ewma(rich).join(arrivals, on="seq")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pattern stage as a stream over averaged readings (averages over all rows), late rows dropped first."""
    root = session.scratch_path(spark, "alert-stream")
    decoded = codecs.decode_readings(read_table(spark, data_dir, "rich_messages"), keep=("broker_partition", "arrival_ts"))
    rich = written(codecs.good(decoded).drop("payload"), f"{root}/decoded")
    averaged_arrivals(rich).write.parquet(f"{root}/readings")
    readings = spark.read.parquet(f"{root}/readings")
    follow_to_end(spark, arrival_slices(readings, 2), root, _partitions(readings),
                  decode=lambda stream: stream.drop("arrival_ts"), averaged_input=True)
    return sn.alerts(spark, root)


def _started_again(spark: SparkSession, source: DataFrame, increments: int, folder: str) -> Iterator[DataFrame]:
    """Let a topic grow in ``folder``; after each increment yields it as a new stream, as a restarted job sees it."""
    for part in arrival_slices(source, increments) or [source]:
        part.write.mode("append").parquet(folder)
        yield spark.readStream.schema(source.schema).parquet(folder)


def _take_in(query: DataStreamWriter) -> None:
    """Run a query over what its sources hold by now, and stop it."""
    query.trigger(availableNow=True).start().awaitTermination()


def update_stream_copy(spark: SparkSession, data_dir: str, increments: int = 2) -> DataFrame:
    """A typed view (n, t, p, v) over the update topic stream, copied continuously into a derived stream."""
    root = session.scratch_path(spark, "update-stream")
    for topic in _started_again(spark, read_table(spark, data_dir, "update_messages"), increments, f"{root}/source"):
        parsed = J.with_parsed_object(topic, F.col("payload")).filter(F.col("obj").isNotNull())

        def text(key: str) -> Column:
            return J.text_or_number_as_written(F.col("obj"), F.col("payload"), key).alias(key)

        time = J.member(F.col("obj"), "t")
        typed = parsed.select("seq", text("n"), F.when(J.is_integer(time), J.as_long(time)).alias("t"), text("p"), text("v"))
        typed.createOrReplaceTempView("update_stream")
        _take_in(copies.follow(spark.table("update_stream"), root))
    return copies.copied(spark, root, "seq long, n string, t long, p string, v string")


def _follow_enrichment(spark: SparkSession, data_dir: str, increments: int, mode: str = EARLIEST, start_time=None, saved: DataFrame | None = None) -> str:
    root = session.scratch_path(spark, "live-enrichment")
    raw, upd = (_started_again(spark, read_table(spark, data_dir, name), increments, f"{root}/source/{name}") for name in ("raw_packets", "update_messages"))
    packet_topic = update_topic = None
    for newer_packets, newer_updates in zip_longest(raw, upd):
        packet_topic, update_topic = newer_packets or packet_topic, newer_updates or update_topic
        _take_in(se.follow(after_start(packet_topic, mode, start_time, saved), after_start(update_topic, mode, start_time, saved), root))
    return root


def enrichment_stream(spark: SparkSession, data_dir: str, increments: int = 2) -> DataFrame:
    """Readings enriched as they arrive with the attribute updates already received; the job restarts after each increment."""
    return se.enriched_readings(spark, _follow_enrichment(spark, data_dir, increments))


def live_enrichment_job(spark: SparkSession, data_dir: str, mode: str = EARLIEST, start_time=None, saved: DataFrame | None = None,
                        increments: int = 2) -> DataFrame:
    """Continuous enrichment from a start position: how many readings each packet had published, and how much was quarantined."""
    return se.packet_accounts(spark, _follow_enrichment(spark, data_dir, increments, mode, start_time, saved))


ARCHIVED_TOPICS = {"measurements": "rich_messages", "parameters": "update_messages", "alarms": "alert_messages"}


def live_archive_job(spark: SparkSession, data_dir: str, increments: int = 2, fresh: bool = False) -> DataFrame:
    """The three archive tables after following their topics to the end, one row per archived key, stored rows included."""
    root = session.scratch_path(spark, "live-archive")
    store.create_archive(spark, f"{root}/archive", fresh)
    for table, name in ARCHIVED_TOPICS.items():
        stored = read_table(spark, data_dir, f"stored_{table}").withColumn("seq", F.lit(-1).cast("long"))
        store.append_new(spark, f"{root}/archive", table, stored)
        for topic in _started_again(spark, read_table(spark, data_dir, name), increments, f"{root}/source/{name}"):
            _take_in(live_archive.follow(topic, table, f"{root}/archive", f"{root}/checkpoint"))
    return archived_rows(spark, f"{root}/archive")


def archived_rows(spark: SparkSession, archive_root: str) -> DataFrame:
    """All three archive tables in one: archive_table, sensor_id, parameter, ts, raw_value, content."""
    own = {"parameter": F.lit(None).cast("string"), "raw_value": F.lit(None).cast("double"), "content": F.lit(None).cast("string")}
    columns = {"measurements": {"raw_value": F.col("raw_value")}, "parameters": {"parameter": F.col("parameter"), "content": F.col("value")},
               "alarms": {"content": F.col("message")}}
    tables = [store.read_archive(spark, archive_root, table).select(
        F.lit(table).alias("archive_table"), "sensor_id", (own | there)["parameter"].alias("parameter"), "ts",
        (own | there)["raw_value"].alias("raw_value"), (own | there)["content"].alias("content")) for table, there in columns.items()]
    return tables[0].union(tables[1]).union(tables[2])
