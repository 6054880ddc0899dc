"""Queries that read, check, decode and re-encode the four topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import alerts as AF
from rivulet.operators import codecs, packets
from rivulet.sources.tables import read_table


def _topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------ device packets

def valid_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device packets whose payload is one well-formed JSON object."""
    return packets.valid_json_objects(_topic(spark, data_dir, "raw_packets"))


def detect_packet_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each packet labelled senml, atlas, ttn, unknown or invalid."""
    return packets.detect_packet_format(_topic(spark, data_dir, "raw_packets"))


def _readings_of(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    readings = packets.parse_packets(_topic(spark, data_dir, "raw_packets"))
    return readings.filter(F.col("format") == fmt).select("seq", "sensor_id", "ts", "raw_value")


def parse_senml(spark: SparkSession, data_dir: str) -> DataFrame:
    """SenML packets to readings: lower-cased id, epoch-seconds time, numeric value."""
    return _readings_of(spark, data_dir, packets.SENML)


def parse_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas packets to one reading per decoded channel, except Interrupt_status."""
    return _readings_of(spark, data_dir, packets.ATLAS)


def parse_ttn(spark: SparkSession, data_dir: str) -> DataFrame:
    """TTN packets to one reading per payload field."""
    return _readings_of(spark, data_dir, packets.TTN)


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all three formats, with the parser that made each."""
    return packets.parse_packets(_topic(spark, data_dir, "raw_packets"))


def rejected_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets or single channels that yield no reading, with the reason."""
    return packets.rejected_packets(packets.parse_all(_topic(spark, data_dir, "raw_packets")))


# ------------------------------------------------------------------ topic records

def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings of the rich topic with defaults filled; broken records dropped."""
    return codecs.decoded_readings(_topic(spark, data_dir, "rich_messages"))


def decode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute updates as (sensor, time, attribute, value)."""
    return codecs.decoded_updates(_topic(spark, data_dir, "update_messages"))


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the alarm topic, the writer's trailing comma tolerated."""
    return codecs.decoded_alerts(_topic(spark, data_dir, "alert_messages"))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rich readings written back as rich-topic JSON."""
    return codecs.encode_readings(decode_readings(spark, data_dir))


def encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded updates written back as update-topic JSON."""
    return codecs.encode_updates(decode_updates(spark, data_dir))


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded alerts written back as valid alarm-topic JSON."""
    return codecs.encode_alerts(decode_alerts(spark, data_dir))


def constant_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke enrichment: fixed location and type, converted value = raw value."""
    from rivulet.operators.enrich import constant_enrich as stamp

    return stamp(decode_readings(spark, data_dir))


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each alert lies outside its band, in band widths."""
    alerts = decode_alerts(spark, data_dir)
    return alerts.select("seq", "sensor_id", "ts",
                         AF.severity(F.col("value"), F.col("lower"), F.col("upper")).alias("severity"))


def alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert rendered as the alarm text stored in the archive."""
    alerts = decode_alerts(spark, data_dir)
    return alerts.select("seq", "sensor_id", "ts",
                         AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper")).alias("message"))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rich-topic records the reading decoder drops, one per seq, with the first reason found."""
    decoded = codecs.decode_readings(_topic(spark, data_dir, "rich_messages"))
    return codecs.rejects(decoded).withColumnRenamed("reject_reason", "reason").distinct()


def rejected_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-topic records the update decoder drops, one per seq, with the first reason found."""
    decoded = codecs.decode_updates(_topic(spark, data_dir, "update_messages"))
    return codecs.rejects(decoded).withColumnRenamed("reject_reason", "reason").distinct()
