"""Decoders and encoders of the JSON records on the rich, update and alarm topics.

Decoders return every input row with the decoded columns and a ``reject_reason``
that is NULL for good records, so a job can route rejects to a quarantine table
from the same scan.  ``good`` and ``rejects`` split such a frame.  Encoders write
valid JSON that the decoders read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions import times
from rivulet.schemas import NO_CONVERSION, POOLED_CELL, UNKNOWN

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per ``seq``: the log may hold the same record twice under one seq."""
    return topic.dropDuplicates(["seq"])


def distinct_copies(decoded: DataFrame) -> DataFrame:
    """One row per seq of decoded records.

    Copies of a record are identical rows and decode alike, so a distinct over
    all columns equals keeping one row per seq; it aggregates by hash (no sort)
    and rides on a partitioning by seq when the input has one.
    """
    return decoded.distinct()


def _first_failure(*checks: tuple[Column, str]) -> Column:
    out = None
    for ok, reason in checks:
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) if out is None else out.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def good(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejects(decoded: DataFrame, keep: tuple[str, ...] = ("seq", "reject_reason", "payload")) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull()).select(*keep)


# ---------------------------------------------------------------- enriched readings

def _members(topic: DataFrame, payload: Column, keys: list[str]) -> tuple[DataFrame, dict, dict]:
    """Parse once, then extract each member and its kind once; returns (frame, members, kinds)."""
    df = J.with_members(J.with_parsed_object(topic, payload), "obj", keys)
    return df, {k: F.col(f"_m_{k}") for k in keys}, {k: F.col(f"_m_{k}_kind") for k in keys}


def _is_text(k: Column) -> Column:
    return J.kind_is_text(k)


def _is_number(k: Column) -> Column:
    return J.kind_is_number(k)


def _is_integer(k: Column) -> Column:
    return J.kind_is_integer(k)


def _sensor_id(v: Column, k: Column, payload: Column) -> Column:
    """The id under ``n``: a text, or a number as written."""
    return F.when(_is_text(k), J.as_text(v)).when(_is_number(k), J.literal(payload, "n"))


def decode_readings(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched-reading JSON to typed rows, defaults filled (``t`` is epoch milliseconds).

    Required: ``n`` (text or number), integer ``t``, numeric ``v``.  ``g``, ``ty``
    and ``u`` default to UNKNOWN, ``c`` to -99 unless it is a number, and ``r`` is
    a 64-bit cell id, quoted or bare, else the pooled cell 999.  The id keeps its case.
    """
    df, m, k = _members(topic, F.col("payload"), ["n", "t", "v", "g", "r", "ty", "u", "c"])
    ts = times.from_epoch_millis(F.when(_is_integer(k["t"]), J.as_long(m["t"])))
    r_text = J.as_text(m["r"])
    value = F.when(_is_number(k["v"]), J.as_double(m["v"]))
    grid_cell = (F.when(_is_integer(k["r"]), J.as_long(m["r"]))
                 .when(_is_text(k["r"]) & r_text.rlike(INTEGER_TEXT), r_text.try_cast("long")))
    reason = _first_failure(
        (F.col("obj").isNotNull(), "not_json_object"),
        (_is_text(k["n"]) | _is_number(k["n"]), "bad_sensor_id"),
        (ts.isNotNull(), "bad_time"),
        # A number too large for a double would stay in its cell's average for good.
        (F.coalesce(F.abs(value) < float("inf"), F.lit(False)), "bad_value"),
    )
    return df.select(
        *keep,
        F.col("seq"),
        _sensor_id(m["n"], k["n"], F.col("payload")).alias("sensor_id"),
        ts.alias("ts"),
        value.alias("raw_value"),
        F.coalesce(J.as_text(m["g"]), F.lit(UNKNOWN)).alias("location"),
        F.coalesce(J.as_text(m["ty"]), F.lit(UNKNOWN)).alias("type"),
        F.coalesce(J.as_text(m["u"]), F.lit(UNKNOWN)).alias("unit"),
        F.coalesce(F.when(_is_number(k["c"]), J.as_double(m["c"])), F.lit(NO_CONVERSION)).alias("con_value"),
        F.coalesce(grid_cell, F.lit(POOLED_CELL).cast("long")).alias("grid_cell"),
        reason.alias("reject_reason"),
        F.col("payload"),
    )


def decoded_readings(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good decoded readings, one per distinct seq (copies of a record decode alike)."""
    rows = good(decode_readings(topic, keep)).drop("payload")
    return distinct_copies(rows)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as JSON objects with keys n, t (epoch ms), v, g, r (quoted), ty, u, c."""
    payload = F.to_json(F.struct(
        F.col("sensor_id").alias("n"),
        times.to_epoch_millis(F.col("ts")).alias("t"),
        F.col("raw_value").alias("v"),
        F.col("location").alias("g"),
        F.col("grid_cell").cast("string").alias("r"),
        F.col("type").alias("ty"),
        F.col("unit").alias("u"),
        F.col("con_value").alias("c"),
    ))
    return readings.select("seq", payload.alias("payload"))


# ---------------------------------------------------------------- attribute updates

def decode_updates(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Update JSON to (sensor, time, attribute, value); ``t`` is epoch seconds.

    ``n`` may be text or a number, ``p`` and ``v`` must be text; a missing, null
    or mistyped member (including misspelled keys such as "t ") rejects the record.
    Ids, names and values are kept exactly as sent.
    """
    df, m, k = _members(topic, F.col("payload"), ["n", "t", "p", "v"])
    ts = times.from_epoch_seconds(F.when(_is_integer(k["t"]), J.as_long(m["t"])))
    reason = _first_failure(
        (F.col("obj").isNotNull(), "not_json_object"),
        (_is_text(k["n"]) | _is_number(k["n"]), "bad_sensor_id"),
        (ts.isNotNull(), "bad_time"),
        (_is_text(k["p"]), "bad_parameter"),
        (_is_text(k["v"]), "bad_value"),
    )
    return df.select(
        *keep,
        F.col("seq"),
        _sensor_id(m["n"], k["n"], F.col("payload")).alias("sensor_id"),
        ts.alias("ts"),
        F.when(_is_text(k["p"]), J.as_text(m["p"])).alias("parameter"),
        F.when(_is_text(k["v"]), J.as_text(m["v"])).alias("value"),
        reason.alias("reject_reason"),
        F.col("payload"),
    )


def decoded_updates(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    rows = good(decode_updates(topic, keep)).drop("payload")
    return distinct_copies(rows)


def encode_updates(updates: DataFrame) -> DataFrame:
    """Updates as JSON objects with keys n, t (epoch seconds), p, v; ids and values as strings."""
    payload = F.to_json(F.struct(
        F.col("sensor_id").cast("string").alias("n"),
        times.to_epoch_seconds(F.col("ts")).alias("t"),
        F.col("parameter").alias("p"),
        F.col("value").cast("string").alias("v"),
    ))
    return updates.select("seq", payload.alias("payload"))


# ---------------------------------------------------------------- alerts

# The alert writer of earlier releases leaves one comma before the closing brace.
_TRAILING_COMMA = r",\}(\s*)$"


def decode_alerts(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alert JSON to (sensor, time, value, lower, upper); tolerates one trailing comma."""
    repaired = F.regexp_replace(F.col("payload"), _TRAILING_COMMA, "}$1")
    df, m, k = _members(topic, repaired, ["n", "t", "v", "min", "max"])
    ts = times.from_epoch_millis(F.when(_is_integer(k["t"]), J.as_long(m["t"])))
    reason = _first_failure(
        (F.col("obj").isNotNull(), "not_json_object"),
        (_is_text(k["n"]) | _is_number(k["n"]), "bad_sensor_id"),
        (ts.isNotNull(), "bad_time"),
        (_is_number(k["v"]), "bad_value"),
        (_is_number(k["min"]), "bad_min"),
        (_is_number(k["max"]), "bad_max"),
    )
    return df.select(
        *keep,
        F.col("seq"),
        _sensor_id(m["n"], k["n"], repaired).alias("sensor_id"),
        ts.alias("ts"),
        F.when(_is_number(k["v"]), J.as_double(m["v"])).alias("value"),
        F.when(_is_number(k["min"]), J.as_double(m["min"])).alias("lower"),
        F.when(_is_number(k["max"]), J.as_double(m["max"])).alias("upper"),
        reason.alias("reject_reason"),
        F.col("payload"),
    )


def decoded_alerts(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    rows = good(decode_alerts(topic, keep)).drop("payload")
    return distinct_copies(rows)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as valid JSON objects with keys n, t (epoch ms), v, min, max."""
    payload = F.to_json(F.struct(
        F.col("sensor_id").alias("n"),
        times.to_epoch_millis(F.col("ts")).alias("t"),
        F.col("value").alias("v"),
        F.col("lower").alias("min"),
        F.col("upper").alias("max"),
    ))
    return alerts.select("seq", payload.alias("payload"))
