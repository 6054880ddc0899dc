"""Reports and audits that combine several jobs: incidents, hourly figures, packet lateness and the alert path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import alerts as AF
from rivulet.operators import archive as A
from rivulet.operators import audits, codecs, incidents, packets
from rivulet.plans import archive, jobs, neighbourhood
from rivulet.session import checkpoint_root, scratch_path
from rivulet.sources.tables import read_table


def hourly_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements archive, after inserting the rich readings, per sensor and hour."""
    return A.hourly_summary(archive.archive_measurements(spark, data_dir))


def packet_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device packets that arrive behind the 60-second watermark of their broker partition, before enrichment.

    One row per packet that yields a reading; packets without one do not move the watermark.
    """
    outcomes = packets.parse_all(read_table(spark, data_dir, "raw_packets"), keep=("broker_partition",))
    readings = packets.parsed_readings(outcomes, distinct=False, keep=("broker_partition",))
    per_packet = readings.groupBy("seq").agg(
        F.first("broker_partition").alias("broker_partition"), F.first("ts").alias("ts"),
        F.count_distinct("sensor_id").alias("readings"), F.min("sensor_id").alias("sensor_id"))
    return audits.late_readings(per_packet, keep=("readings",)).select(
        "seq", "broker_partition", "ts", "readings", "watermark", "late", "lateness")


def cell_incidents(spark: SparkSession, data_dir: str, gap_seconds: int = incidents.GAP_SECONDS) -> DataFrame:
    """Neighbourhood alerts grouped into incidents, to tell one faulty sensor from an event the whole cell sees."""
    readings = neighbourhood.rich_readings(spark, data_dir)
    activity = incidents.sensor_activity(readings, neighbourhood.neighbor_job(spark, data_dir), gap_seconds)
    checkpoint_root(spark)
    return incidents.cell_incidents(activity.checkpoint(), gap_seconds)


def alert_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarms table after raising alerts, publishing them and archiving what the topic returns.

    Stored rows keep their message; added ones also carry the value and severity their message states.
    """
    topic = jobs.publish(codecs.encode_alerts(neighbourhood.neighbor_job(spark, data_dir)), scratch_path(spark, "alarm-topic"), "full")
    alerts = codecs.decoded_alerts(topic)
    value, lower, upper = F.col("value"), F.col("lower"), F.col("upper")
    batch = alerts.select("seq", "sensor_id", "ts", AF.alarm_message(value, lower, upper).alias("message"),
                          F.lit("added").alias("origin"), "value", AF.severity(value, lower, upper).alias("severity"))
    stored = read_table(spark, data_dir, "stored_alarms").withColumns({
        "origin": F.lit("stored"), "value": F.lit(None).cast("double"), "severity": F.lit(None).cast("double")})
    return A.insert_if_absent(batch, stored, A.ALARM_KEY, ["sensor_id", "ts", "message", "origin", "value", "severity"])


def platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements archive after running enrichment, fault detection and archiving on device packets."""
    return jobs.run_platform(spark, data_dir, scratch_path(spark, "platform"), scratch_path(spark, "platform-archive"))
