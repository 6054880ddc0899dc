"""Device packets of three JSON formats to readings, and a quarantine of what cannot be read.

Formats, recognised by the first key present in this order:

* SenML ``{"n": id, "t": epoch seconds, "v": number}`` - one reading, id lower-cased;
* Atlas ``{"externalDeviceId", "timestamp", "decoded": {channel: number}}`` - one
  reading per channel except ``Interrupt_status``;
* TTN ``{"hardware_serial", "timestamp", "payload_fields": {channel: number}}`` - one
  reading per channel.

Multi-channel ids are ``lower(device) + "-" + channel``; the channel keeps its case.
ISO times need exactly three fraction digits and are read as UTC.  A bad channel is
quarantined on its own; the packet's other channels still yield readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions import times

SENML, ATLAS, TTN, UNKNOWN_FORMAT, INVALID = "senml", "atlas", "ttn", "unknown", "invalid"

# Per multi-channel format: the device-id key, the channel-map key and the channel it skips.
MULTI_CHANNEL_FORMATS = {
    ATLAS: ("externalDeviceId", "decoded", "Interrupt_status"),
    TTN: ("hardware_serial", "payload_fields", None),
}

READING_FIELDS = ["seq", "sensor_id", "ts", "raw_value", "format"]
REJECT_FIELDS = ["seq", "reason", "channel", "payload"]


def classify_packets(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the parsed payload (``obj``) and its ``format``: senml, atlas, ttn, unknown or invalid."""
    df = J.with_parsed_object(topic.select("seq", "payload", *keep), F.col("payload"))
    obj = F.col("obj")

    def has(key: str) -> Column:
        return J.member(obj, key).isNotNull()

    fmt = (F.when(obj.isNull(), F.lit(INVALID))
           .when(has("n"), F.lit(SENML))
           .when(has("externalDeviceId"), F.lit(ATLAS))
           .when(has("hardware_serial"), F.lit(TTN))
           .otherwise(F.lit(UNKNOWN_FORMAT)))
    return df.withColumn("format", fmt)


def parse_all(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every outcome of every packet: readings (``reason`` NULL) and rejects (``reason`` set).

    One pass per packet: its payload is parsed once, each format's fields are
    read into their own columns, and a single explode turns a packet into its
    channel rows (one row for a SenML packet or a rejected packet).
    Columns: seq, payload, format, sensor_id, ts, raw_value, channel, reason, and the ``keep`` columns.
    """
    df = classify_packets(topic, keep)
    obj, fmt = F.col("obj"), F.col("format")
    multi = fmt.isin(*MULTI_CHANNEL_FORMATS)
    device_of = F.lit(None).cast("string")
    channels_of = F.lit(None).cast("map<string,variant>")
    for name, (id_key, map_key, _) in MULTI_CHANNEL_FORMATS.items():
        device_of = F.when(fmt == name, F.lower(J.text_or_number_as_written(obj, F.col("payload"), id_key))).otherwise(device_of)
        channels_of = F.when(fmt == name, J.object_entries(J.member(obj, map_key))).otherwise(channels_of)
    stamp = J.member(obj, "timestamp")
    t, v = (J.member(obj, k) for k in ("t", "v"))
    df = df.withColumns({
        "_senml_id": F.when(fmt == SENML, F.lower(J.text_or_number_as_written(obj, F.col("payload"), "n"))),
        "_senml_ts": F.when(fmt == SENML, times.from_epoch_seconds(F.when(J.is_integer(t), J.as_long(t)))),
        "_senml_value": F.when(fmt == SENML, J.number_or_numeric_text(v)),
        "_device": device_of,
        "_iso_ts": F.when(multi, times.from_iso_millis(F.when(J.is_text(stamp), J.as_text(stamp)))),
        "_channels": channels_of,
    })
    senml_ok = F.col("_senml_id").isNotNull() & F.col("_senml_ts").isNotNull() & F.col("_senml_value").isNotNull()
    multi_ok = F.col("_device").isNotNull() & F.col("_iso_ts").isNotNull() & F.col("_channels").isNotNull()
    packet_reason = (F.when(fmt == INVALID, F.lit("not_json_object"))
                     .when(fmt == UNKNOWN_FORMAT, F.lit("unknown_format"))
                     .when((fmt == SENML) & ~senml_ok, F.lit("bad_packet"))
                     .when(multi & ~multi_ok, F.lit("bad_packet")))
    df = df.withColumn("_packet_reason", packet_reason)
    # A good multi-channel packet explodes into its channels; any other packet keeps one row.
    single = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = F.when(multi & F.col("_packet_reason").isNull(), F.map_entries("_channels")).otherwise(single)
    rows = df.select("seq", "payload", "format", *keep, "_senml_id", "_senml_ts", "_senml_value", "_device", "_iso_ts",
                     "_packet_reason", F.explode(entries).alias("entry"))
    for name, (_, _, skipped) in MULTI_CHANNEL_FORMATS.items():
        if skipped is not None:
            rows = rows.filter(~((F.col("format") == name) & F.coalesce(F.col("entry.key") == skipped, F.lit(False))))
    is_multi = F.col("format").isin(*MULTI_CHANNEL_FORMATS)
    good_packet = F.col("_packet_reason").isNull()
    value = F.col("entry.value")
    raw_value = (F.when(F.col("format") == SENML, F.col("_senml_value"))
                 .when(is_multi & good_packet & J.is_number(value), J.as_double(value)))
    return rows.select(
        "seq", "payload", "format", *keep,
        F.when(good_packet, F.when(F.col("format") == SENML, F.col("_senml_id"))
               .otherwise(F.concat_ws("-", F.col("_device"), F.col("entry.key")))).alias("sensor_id"),
        F.when(good_packet, F.coalesce(F.col("_senml_ts"), F.col("_iso_ts"))).alias("ts"),
        F.when(good_packet, raw_value).alias("raw_value"),
        F.col("entry.key").alias("channel"),
        F.coalesce(F.col("_packet_reason"), F.when(raw_value.isNull(), F.lit("bad_channel"))).alias("reason"),
    )


def parsed_readings(outcomes: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings from ``parse_all``; ``distinct`` keeps one per (seq, sensor_id)."""
    rows = outcomes.filter(F.col("reason").isNull()).select(*READING_FIELDS, *keep)
    return rows.dropDuplicates(["seq", "sensor_id"]) if distinct else rows


def rejected_packets(outcomes: DataFrame) -> DataFrame:
    """Quarantine rows from ``parse_all``: one per distinct (seq, reason, channel)."""
    rows = outcomes.filter(F.col("reason").isNotNull())
    rows = rows.withColumn("channel", F.when(F.col("reason") == "bad_channel", F.col("channel")))
    return rows.select(*REJECT_FIELDS).dropDuplicates(["seq", "reason", "channel"])


def parse_packets(topic: DataFrame, distinct: bool = True) -> DataFrame:
    return parsed_readings(parse_all(topic), distinct)


def valid_json_objects(topic: DataFrame) -> DataFrame:
    classified = classify_packets(topic)
    return classified.filter(F.col("format") != INVALID).select("seq", "payload").dropDuplicates(["seq"])


def detect_packet_format(topic: DataFrame) -> DataFrame:
    return classify_packets(topic).select("seq", "format").dropDuplicates(["seq"])
