"""Keyed archive semantics over DataFrames: first row wins, last row wins, newest-first history.

The archive keeps at most one row per primary key.  ``insert_if_absent`` adds a
key only when it is not stored yet (the earliest arrival of the batch wins);
``upsert`` replaces every touched key with the batch's latest arrival.  Both are
anti/semi joins on the key, so a replay of the same batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import times
from rivulet.schemas import ALARM_COLUMNS, MEASUREMENT_COLUMNS, NO_CONVERSION, PARAMETER_COLUMNS

MEASUREMENT_KEY = ["sensor_id", "ts"]
PARAMETER_KEY = ["sensor_id", "parameter", "ts"]
ALARM_KEY = ["sensor_id", "ts"]

TABLES = {
    "measurements": (MEASUREMENT_COLUMNS, MEASUREMENT_KEY),
    "parameters": (PARAMETER_COLUMNS, PARAMETER_KEY),
    "alarms": (ALARM_COLUMNS, ALARM_KEY),
}


def _pick_per_key(rows: DataFrame, key: list[str], earliest: bool, with_copies: bool = False) -> DataFrame:
    """One row per key: the smallest (``earliest``) or largest seq.  Partial aggregation runs before the shuffle."""
    others = [c for c in rows.columns if c not in key and c != "seq"]
    packed = F.struct("seq", *others)
    chosen = F.min(packed) if earliest else F.max(packed)
    aggs = [chosen.alias("_row")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    picked = rows.groupBy(*key).agg(*aggs)
    cols = [*key, F.col("_row.seq").alias("seq"), *[F.col(f"_row.{c}").alias(c) for c in others]]
    if with_copies:
        cols.append("copies")
    return picked.select(*cols)


def first_per_key(rows: DataFrame, key: list[str], with_copies: bool = False) -> DataFrame:
    """The earliest arrival (smallest seq) for each key; independent of partitioning and arrival order."""
    return _pick_per_key(rows, key, earliest=True, with_copies=with_copies)


def last_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """The latest arrival (largest seq) for each key."""
    return _pick_per_key(rows, key, earliest=False)


def new_rows(batch: DataFrame, stored: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Rows of ``batch`` to insert: first per key, keys already stored left out."""
    first = first_per_key(batch.select("seq", *columns), key)
    return first.join(stored.select(*key), on=key, how="left_anti").select(*columns)


def insert_if_absent(batch: DataFrame, stored: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The table after inserting ``batch``: stored rows unchanged plus one row per new key."""
    return stored.select(*columns).unionByName(new_rows(batch, stored, key, columns))


def upsert(batch: DataFrame, stored: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The table after a last-writer-wins write: touched keys take the batch's latest row.

    A batch decoded from JSON is estimated far too small, so its keys are merged and never broadcast.
    """
    latest = last_per_key(batch.select("seq", *columns), key).select(*columns)
    untouched = stored.select(*columns).join(latest.select(*key).hint("merge"), on=key, how="left_anti")
    return untouched.unionByName(latest)


def conflicting_duplicates(readings: DataFrame) -> DataFrame:
    """Keys sent more than once with different raw values: where first-wins and last-wins disagree."""
    per_key = readings.groupBy("sensor_id", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("raw_value").alias("values"),
        F.min(F.struct("seq", "raw_value"))["raw_value"].alias("first_value"),
        F.max(F.struct("seq", "raw_value"))["raw_value"].alias("last_value"))
    return per_key.filter(F.col("values") >= 2)


def newest_first(rows: DataFrame, group: list[str], n: int, ts_from=None, ts_to=None) -> DataFrame:
    """Per group, the ``n`` rows with the greatest ts in [ts_from, ts_to), ranked 1 for the newest.

    The rank filter lets Spark keep only the top ``n`` of each group on the map
    side, so a busy group never travels whole.
    """
    if ts_from is not None:
        rows = rows.filter(F.col("ts") >= F.lit(ts_from))
    if ts_to is not None:
        rows = rows.filter(F.col("ts") < F.lit(ts_to))
    w = Window.partitionBy(*group).orderBy(F.col("ts").desc())
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def hourly_summary(measurements: DataFrame) -> DataFrame:
    """Per sensor and full hour (UTC): readings and statistics of their values.

    Null and NaN values, and converted values of -99 (not converted), are left out of the statistics.
    """
    hour = F.timestamp_micros(times.bucket(F.col("ts"), 3600) * F.lit(3_600_000_000))
    value = F.when(~F.isnan("raw_value"), F.col("raw_value"))
    converted = F.when(~F.isnan("con_value") & (F.col("con_value") != NO_CONVERSION), F.col("con_value"))
    return measurements.groupBy("sensor_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.max(F.when(value.isNotNull(), F.struct("ts", "raw_value")))["raw_value"].alias("last_value"),
        F.avg(converted).alias("mean_con_value"))


def compared_with_topic(batch: DataFrame, stored: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key on either side: its day (UTC), an ``outcome``, and both versions of its other columns.

    The topic's version is the one ``insert_if_absent`` would store. Outcomes are missing (never stored), conflicting
    (stored with other content), matching, and stored_only. Nulls equal nulls only, and NaN equals NaN.
    """
    others = [c for c in columns if c not in key]
    topic = first_per_key(batch.select("seq", *columns), key).select(*key, F.struct(*others).alias("topic"))
    both = topic.join(stored.select(*key, F.struct(*others).alias("stored")), on=key, how="full")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"topic.{c}").eqNullSafe(F.col(f"stored.{c}"))
    outcome = (F.when(F.col("stored").isNull(), "missing").when(F.col("topic").isNull(), "stored_only")
               .when(same, "matching").otherwise("conflicting"))
    day = F.date_from_unix_date(times.bucket(F.col("ts"), 86400).cast("int"))
    return both.select(*key, day.alias("day"), outcome.alias("outcome"), "topic", "stored")


def audit_counts(compared: DataFrame) -> DataFrame:
    """Keys per day and outcome of ``compared_with_topic``."""
    def keys(*outcomes: str) -> Column:
        return F.count_if(F.col("outcome").isin(*outcomes))

    return compared.groupBy("day").agg(
        keys("missing", "conflicting", "matching").alias("topic_keys"), keys("stored_only", "conflicting", "matching").alias("stored_keys"),
        keys("missing").alias("missing"), keys("conflicting").alias("conflicting"), keys("matching").alias("matching"))


def storage_counts(name: str, stored: DataFrame, added: DataFrame) -> DataFrame:
    """One row: archive_table, rows_before, rows_added, rows_after (counted in a single aggregate)."""
    tagged = (stored.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(added.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    sums = tagged.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("rows_before"),
                      F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("rows_added"))
    return sums.select(F.lit(name).alias("archive_table"), "rows_before", "rows_added",
                       (F.col("rows_before") + F.col("rows_added")).alias("rows_after"))
