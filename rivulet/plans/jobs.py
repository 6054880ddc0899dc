"""The jobs with all their outputs: quarantine tables, topic records and archive writes.

The registered queries return a job's main result lazily; these functions run
a job and write everything it produces under an output folder, staging shared
intermediate results once so that no input is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import alerts as AF
from rivulet.operators import codecs, enrich, packets
from rivulet.operators import neighbourhood as nb
from rivulet.operators.enrich import constant_enrich
from rivulet.sources import archive as store
from rivulet.sources import topics
from rivulet.sources.topics import publish
from rivulet.sources.tables import read_table


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps reuse it instead of recomputing its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str, mode: str = topics.EARLIEST,
                       start_time=None, run: str = "full") -> DataFrame:
    """Raw packets and updates to enriched readings; rejects quarantined, readings published as JSON."""
    raw = topics.start_position(read_table(spark, data_dir, "raw_packets"), mode, start_time)
    upd = topics.start_position(read_table(spark, data_dir, "update_messages"), mode, start_time)
    outcomes = _stage(packets.parse_all(raw), f"{out_dir}/_staging/packet_outcomes")
    packets.rejected_packets(outcomes).write.mode("overwrite").parquet(f"{out_dir}/quarantine/packets")
    updates = codecs.decode_updates(upd)
    codecs.rejects(updates).write.mode("overwrite").parquet(f"{out_dir}/quarantine/updates")
    readings = packets.parsed_readings(outcomes, distinct=False).select("seq", "sensor_id", "ts", "raw_value")
    values = enrich.asof_attributes(readings, enrich.parsed_updates(codecs.good(updates).drop("payload").dropDuplicates(["seq"])), drop_copies=True)
    enriched = _stage(enrich.apply_attributes(values), f"{out_dir}/enriched")
    publish(codecs.encode_readings(enriched), f"{out_dir}/topics/rich", run)
    return enriched


def run_neighbor_job(spark: SparkSession, data_dir: str, out_dir: str, run: str = "full") -> DataFrame:
    """Rich readings to alerts; broken records quarantined, alerts published as valid JSON."""
    decoded = _stage(codecs.decode_readings(read_table(spark, data_dir, "rich_messages")), f"{out_dir}/_staging/decoded")
    codecs.rejects(decoded).write.mode("overwrite").parquet(f"{out_dir}/quarantine/rich")
    alerts = _stage(nb.neighbourhood_alerts(codecs.good(decoded).drop("payload")), f"{out_dir}/alerts")
    publish(codecs.encode_alerts(alerts), f"{out_dir}/topics/alarms", run)
    return alerts


def run_storage_job(spark: SparkSession, data_dir: str, archive_root: str, fresh: bool = False) -> DataFrame:
    """Archive readings, updates and alerts into the keyed tables, each key inserted only if absent.

    The archive starts from the stored tables of ``data_dir`` (inserted the same
    way, so this is idempotent too).  Returns rows before, added and after per table.
    """
    store.create_archive(spark, archive_root, fresh)
    alerts = codecs.decoded_alerts(read_table(spark, data_dir, "alert_messages"))
    batches = {
        "measurements": ("stored_measurements", codecs.decoded_readings(read_table(spark, data_dir, "rich_messages"))),
        "parameters": ("stored_parameters", codecs.decoded_updates(read_table(spark, data_dir, "update_messages"))),
        "alarms": ("stored_alarms", alerts.select("seq", "sensor_id", "ts",
                                                  AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper")).alias("message"))),
    }
    rows = []
    for name, (stored_name, batch) in batches.items():
        stored = read_table(spark, data_dir, stored_name).withColumn("seq", F.lit(-1).cast("long"))
        store.append_new(spark, archive_root, name, stored)
        before = store.read_archive(spark, archive_root, name).count()
        added = store.append_new(spark, archive_root, name, batch)
        rows.append((name, before, added, before + added))
    return spark.createDataFrame(rows, "archive_table string, rows_before long, rows_added long, rows_after long")


def run_platform(spark: SparkSession, data_dir: str, out_dir: str, archive_root: str) -> DataFrame:
    """Device packets and updates through enrichment and fault detection into the three archives.

    Rejects, enriched readings and alerts are written as by the single jobs. Keys already archived are left alone, so a
    second run changes nothing. Returns the measurements archive.
    """
    enriched = run_enrichment_job(spark, data_dir, out_dir)
    alerts = _stage(nb.neighbourhood_alerts(enriched, drop_copies=False), f"{out_dir}/alerts")
    alarms = codecs.decoded_alerts(publish(codecs.encode_alerts(alerts), f"{out_dir}/topics/alarms", "full"))
    message = AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper")).alias("message")
    store.create_archive(spark, archive_root)
    for name, batch in (("measurements", enriched),
                        ("parameters", codecs.decoded_updates(read_table(spark, data_dir, "update_messages"))),
                        ("alarms", alarms.select("seq", "sensor_id", "ts", message))):
        stored = read_table(spark, data_dir, f"stored_{name}").withColumn("seq", F.lit(-1).cast("long"))
        store.append_new(spark, archive_root, name, stored)
        store.append_new(spark, archive_root, name, batch)
    return store.read_archive(spark, archive_root, "measurements").drop("day")


def run_passthrough_job(spark: SparkSession, data_dir: str, out_dir: str, archive_root: str) -> DataFrame:
    """Stamp rich readings with constant attributes, log and publish them, and upsert them into measurements."""
    store.create_archive(spark, archive_root)
    stored = read_table(spark, data_dir, "stored_measurements").withColumn("seq", F.lit(-1).cast("long"))
    store.append_new(spark, archive_root, "measurements", stored)
    stamped = _stage(constant_enrich(codecs.decoded_readings(read_table(spark, data_dir, "rich_messages"))),
                     f"{out_dir}/_staging/stamped")
    stamped.write.mode("append").json(f"{out_dir}/log")
    publish(codecs.encode_readings(stamped), f"{out_dir}/topics/stamped", "full")
    store.upsert(spark, archive_root, "measurements", stamped)
    return store.read_archive(spark, archive_root, "measurements").drop("day")


def write_attribute_snapshot(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write each sensor's newest attribute values (value@epoch_ms) where enrichment can warm-start from them."""
    snapshot = enrich.attribute_snapshot(codecs.decoded_updates(read_table(spark, data_dir, "update_messages")))
    snapshot.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seed_attributes_from_snapshot(spark: SparkSession, data_dir: str, snapshot_path: str) -> DataFrame:
    """Attributes as of each packet reading, starting from a written snapshot instead of the initial values."""
    readings = packets.parse_packets(read_table(spark, data_dir, "raw_packets"), distinct=False).select("seq", "sensor_id", "ts")
    seeds = enrich.seeds_from_snapshot(spark.read.parquet(snapshot_path))
    updates = codecs.decoded_updates(read_table(spark, data_dir, "update_messages"))
    return enrich.asof_attributes(readings, updates, seeds=seeds, drop_copies=True)


def run_passthrough_stream(spark: SparkSession, data_dir: str, out_dir: str, archive_root: str, slices: int = 4) -> DataFrame:
    """The smoke job as a stream: each micro-batch is logged, published and upserted in one ``foreachBatch``.

    Every output of a micro-batch goes to a folder named by its batch id and is
    overwritten on a retry, and the upsert is last-writer-wins, so a restarted
    query repeats nothing.
    """
    from rivulet.schemas import TOPIC_LOG
    from rivulet.streaming.replay import replay_topic

    store.create_archive(spark, archive_root)
    stored = read_table(spark, data_dir, "stored_measurements").withColumn("seq", F.lit(-1).cast("long"))
    store.append_new(spark, archive_root, "measurements", stored)
    source = replay_topic(read_table(spark, data_dir, "rich_messages"), f"{out_dir}/_source", slices)
    stream = (spark.readStream.schema(TOPIC_LOG).option("maxFilesPerTrigger", 1).parquet(source).dropDuplicates(["seq"]))
    stamped = constant_enrich(codecs.good(codecs.decode_readings(stream)).drop("payload"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        staged = _stage(batch, f"{out_dir}/_staging/batch={batch_id}")
        staged.write.mode("overwrite").json(f"{out_dir}/log/batch={batch_id}")
        codecs.encode_readings(staged).select(F.col("payload").alias("value"), F.col("seq").cast("string").alias("key")) \
            .write.mode("overwrite").json(f"{out_dir}/topics/stamped/batch={batch_id}")
        store.upsert(spark, archive_root, "measurements", staged)

    query = (stamped.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read_archive(spark, archive_root, "measurements").drop("day")
