"""Explicit schemas of the topic logs, archive tables and derived records."""

from pyspark.sql import types as T

TOPIC_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("broker_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

STORED_MEASUREMENTS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("raw_value", T.DoubleType()),
    T.StructField("con_value", T.DoubleType()),
])

STORED_PARAMETERS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.StringType()),
])

STORED_ALARMS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

INITIAL_ATTRIBUTES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "raw_packets": TOPIC_LOG,
    "update_messages": TOPIC_LOG,
    "rich_messages": TOPIC_LOG,
    "alert_messages": TOPIC_LOG,
    "stored_measurements": STORED_MEASUREMENTS,
    "stored_parameters": STORED_PARAMETERS,
    "stored_alarms": STORED_ALARMS,
    "initial_attributes": INITIAL_ATTRIBUTES,
    "metric_samples": METRIC_SAMPLES,
}

# Column order of the record kinds the operators produce.
READING_COLUMNS = ["seq", "sensor_id", "ts", "raw_value"]
RICH_READING_COLUMNS = ["seq", "sensor_id", "ts", "raw_value", "location", "type", "unit", "con_value", "grid_cell"]
UPDATE_COLUMNS = ["seq", "sensor_id", "ts", "parameter", "value"]
ALERT_COLUMNS = ["seq", "sensor_id", "ts", "value", "lower", "upper"]
MEASUREMENT_COLUMNS = ["sensor_id", "ts", "type", "unit", "location", "raw_value", "con_value"]
PARAMETER_COLUMNS = ["sensor_id", "ts", "parameter", "value"]
ALARM_COLUMNS = ["sensor_id", "ts", "message"]

# Attribute names that change a reading; other names are archived only.
EFFECTIVE_ATTRIBUTES = ["geolocation", "cell", "type", "unit", "conversion"]

# Defaults a reading keeps when no attribute supplies a value.
UNKNOWN = "UNKNOWN"
NO_CONVERSION = -99.0
POOLED_CELL = 999
