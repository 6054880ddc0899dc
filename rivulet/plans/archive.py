"""Archive, history and audit queries.  Each returns a table as it is after the write it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import alerts as AF
from rivulet.operators import archive as A
from rivulet.operators import audits, codecs, sketches
from rivulet.operators.enrich import constant_enrich
from rivulet.schemas import ALARM_COLUMNS, MEASUREMENT_COLUMNS, PARAMETER_COLUMNS
from rivulet.session import scratch_path
from rivulet.sources import topics
from rivulet.sources.tables import read_table


def _rich(spark: SparkSession, data_dir: str) -> DataFrame:
    return codecs.decoded_readings(read_table(spark, data_dir, "rich_messages"))


def _rich_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rich readings hash-partitioned by (sensor_id, ts), copies of a seq dropped on that partitioning.

    The per-key grouping and the anti join against the stored keys then need no further shuffle of the readings.
    """
    rows = codecs.good(codecs.decode_readings(read_table(spark, data_dir, "rich_messages"))).drop("payload")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return codecs.distinct_copies(rows.repartition(parts, *A.MEASUREMENT_KEY))


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return codecs.decoded_updates(read_table(spark, data_dir, "update_messages"))


def _alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = codecs.decoded_alerts(read_table(spark, data_dir, "alert_messages"))
    return alerts.select("seq", "sensor_id", "ts", AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper")).alias("message"))


def archive_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements table after inserting rich readings where the (sensor, ts) key is absent."""
    stored = read_table(spark, data_dir, "stored_measurements")
    return A.insert_if_absent(_rich_by_key(spark, data_dir), stored, A.MEASUREMENT_KEY, MEASUREMENT_COLUMNS)


def archive_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters table after inserting updates where the (sensor, attribute, ts) key is absent."""
    stored = read_table(spark, data_dir, "stored_parameters")
    return A.insert_if_absent(_updates(spark, data_dir), stored, A.PARAMETER_KEY, PARAMETER_COLUMNS)


def archive_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms table after inserting alert messages where the (sensor, ts) key is absent."""
    stored = read_table(spark, data_dir, "stored_alarms")
    return A.insert_if_absent(_alarms(spark, data_dir), stored, A.ALARM_KEY, ALARM_COLUMNS)


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements table after a last-writer-wins write of the rich readings."""
    stored = read_table(spark, data_dir, "stored_measurements")
    return A.upsert(_rich_by_key(spark, data_dir), stored, A.MEASUREMENT_KEY, MEASUREMENT_COLUMNS)


def _topics_and_stored(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """What each archive table takes from its topic, and what it holds."""
    batches = {"measurements": _rich_by_key(spark, data_dir), "parameters": _updates(spark, data_dir), "alarms": _alarms(spark, data_dir)}
    return {name: (batch, read_table(spark, data_dir, f"stored_{name}")) for name, batch in batches.items()}


def archive_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per archive table and day: topic records never stored, stored with other content, or stored as sent.

    Missing and conflicting keys go to ``repairs/<table>`` under ``out_dir`` (default: a new folder under the checkpoint
    folder), each with the version of the topic and the stored one. The archive itself stays as it is.
    """
    out_dir = out_dir or scratch_path(spark, "archive-audit")
    counts = []
    for name, (batch, stored) in _topics_and_stored(spark, data_dir).items():
        columns, key = A.TABLES[name]
        compared = A.compared_with_topic(batch, stored, key, columns)
        # The join runs once: outcomes of all keys are written, and both results read them.
        compared.write.partitionBy("outcome").parquet(f"{out_dir}/compared/{name}")
        compared = spark.read.schema(compared.schema).parquet(f"{out_dir}/compared/{name}")
        compared.filter(F.col("outcome").isin("missing", "conflicting")).write.parquet(f"{out_dir}/repairs/{name}")
        counts.append(A.audit_counts(compared).select(F.lit(name).alias("archive_table"), "*"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, added and after for each of the three archive tables."""
    parts = []
    for name, (batch, stored) in _topics_and_stored(spark, data_dir).items():
        columns, key = A.TABLES[name]
        parts.append(A.storage_counts(name, stored, A.new_rows(batch, stored, key, columns)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements table after upserting constant-enriched rich readings."""
    stamped = constant_enrich(_rich_by_key(spark, data_dir))
    stored = read_table(spark, data_dir, "stored_measurements")
    return A.upsert(stamped, stored, A.MEASUREMENT_KEY, MEASUREMENT_COLUMNS)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving rich reading per (sensor, ts), with how many rows share the key."""
    rich = _rich_by_key(spark, data_dir)
    return A.first_per_key(rich, A.MEASUREMENT_KEY, with_copies=True).select(
        "sensor_id", "ts", "seq", "raw_value", "location", "type", "unit", "con_value", "grid_cell", "copies")


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys sent more than once with different values."""
    return A.conflicting_duplicates(_rich_by_key(spark, data_dir))


def sensor_history(spark: SparkSession, data_dir: str, n: int = 100, ts_from=None, ts_to=None) -> DataFrame:
    """Each sensor's newest archived measurements, newest first."""
    rows = A.newest_first(read_table(spark, data_dir, "stored_measurements"), ["sensor_id"], n, ts_from, ts_to)
    return rows.select("sensor_id", "ts", "rank", "type", "unit", "location", "raw_value", "con_value")


def alarm_history(spark: SparkSession, data_dir: str, n: int = 100, ts_from=None, ts_to=None) -> DataFrame:
    """Each sensor's newest archived alarms, newest first."""
    rows = A.newest_first(read_table(spark, data_dir, "stored_alarms"), ["sensor_id"], n, ts_from, ts_to)
    return rows.select("sensor_id", "ts", "rank", "message")


def attribute_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each sensor's archived attribute changes, per attribute newest first."""
    rows = A.newest_first(read_table(spark, data_dir, "stored_parameters"), ["sensor_id", "parameter"], n)
    return rows.select("sensor_id", "parameter", "ts", "rank", "value")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rich readings that arrive behind the 60-second per-partition watermark."""
    decoded = codecs.decode_readings(read_table(spark, data_dir, "rich_messages"), keep=("broker_partition",))
    return audits.late_readings(codecs.good(decoded).drop("payload"), drop_copies=True)


def unlocated_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose readings fall in the pooled cell 999."""
    return audits.unlocated_sensors(_rich(spark, data_dir))


def approx_sensors_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors per grid cell."""
    return sketches.approx_sensors_per_cell(_rich(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile of raw values per sensor type."""
    return sketches.approx_value_quantiles(_rich(spark, data_dir))


def start_position(spark: SparkSession, data_dir: str, mode: str = topics.EARLIEST, start_time=None,
                   saved: DataFrame | None = None) -> DataFrame:
    """Rich-topic records a job reads for a start mode (default: from the beginning)."""
    return topics.start_position(read_table(spark, data_dir, "rich_messages"), mode, start_time, saved)
