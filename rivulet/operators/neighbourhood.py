"""Neighbourhood fault detection: moving averages per cell, deviations, rising pairs, alerts.

A reading is compared with the exponential moving average (EWMA) of all raw
values of its grid cell and sensor type.  When the same sensor deviates twice
within 15 minutes, the second time by more, the first reading raises an alert.

The EWMA is a recurrence (``a = a + (v - a) * alpha`` in (ts, seq) order), which
no window aggregate expresses.  It runs as a chunked parallel scan so that a hot
group, such as the pooled cell 999, never lands whole in one task:

1. rows are hash-partitioned by (cell, type, time chunk) - one shuffle of the data;
2. each chunk is reduced to a two-number summary (its length and its fold from 0) by a weighted sum;
3. per (cell, type), the summaries - one per chunk, bounded by the time span - are
   chained into the exact value each chunk starts from;
4. each chunk is folded from its start, streaming over Arrow batches.

The deviation pairing needs each deviating reading's successor of the same sensor
within 15 minutes.  Rows are grouped by (sensor, 15-minute slice) and every row is
also copied, as a look-ahead, into the previous slice; a ``lead`` inside the
group then sees the true successor without ever loading a sensor's whole history.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import times
from rivulet.schemas import POOLED_CELL
from rivulet.session import checkpoint_root

ALPHA = 0.1
THRESHOLD = 10.0
PAIR_WITHIN_SECONDS = 15 * 60
CHUNK_SECONDS = 3600
BEFORE_ALL_CHUNKS = -(1 << 62)

GROUP = ["grid_cell", "type"]
AVERAGED_COLUMNS = ["seq", "sensor_id", "ts", "grid_cell", "type", "raw_value", "average"]

_START_SCHEMA = T.StructType([
    T.StructField("grid_cell", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("chunk_start", T.DoubleType()),
])

_AVERAGED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("grid_cell", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("raw_value", T.DoubleType()),
    T.StructField("average", T.DoubleType()),
])


def _chunk_summaries(rows: DataFrame, alpha: float) -> DataFrame:
    """Per chunk: its length, and where its fold ends when it starts from its first value or from 0.

    A value that k others follow adds ``alpha * (1 - alpha)^k`` of itself to the end, so a sum gives the fold.
    """
    newest_first = Window.partitionBy(*GROUP, "chunk").orderBy(F.desc("ts"), F.desc("seq"), F.desc("sensor_id"))
    ranked = rows.withColumn("followers", F.row_number().over(newest_first) - 1)
    folded = ranked.groupBy(*GROUP, "chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("raw_value") * alpha * F.pow(F.lit(1.0 - alpha), F.col("followers"))).alias("zero_end"),
        F.max_by("raw_value", "followers").alias("first_value"))
    seeded = F.col("zero_end") + F.col("first_value") * F.pow(F.lit(1.0 - alpha), F.col("rows"))
    return folded.select(*GROUP, "chunk", "rows", seeded.alias("seeded_end"), "zero_end")


def _chain_chunk_starts(alpha: float):
    """The average each chunk starts from (NULL: seed with its first value), over rows sorted by (cell, type, chunk)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = end = None
        for pdf in batches:
            starts = []
            for cell, typ, rows, seeded_end, zero_end in zip(pdf["grid_cell"].tolist(), pdf["type"].tolist(), pdf["rows"].tolist(),
                                                             pdf["seeded_end"].tolist(), pdf["zero_end"].tolist()):
                if (cell, typ) != current:
                    current = (cell, typ)
                    starts.append(None)
                    end = seeded_end
                else:
                    starts.append(end)
                    end = end * (1.0 - alpha) ** rows + zero_end
            out = pdf[["grid_cell", "type", "chunk"]].copy()
            out["chunk_start"] = pd.array(starts, dtype="Float64")
            yield out

    return run


def _fold_chunks(alpha: float):
    """Fold each chunk from its start, over a partition sorted by (cell, type, chunk, ts, seq, sensor_id)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        avg = 0.0
        for pdf in batches:
            averages = []
            for cell, typ, chunk, v, start in zip(pdf["grid_cell"].tolist(), pdf["type"].tolist(),
                                                   pdf["chunk"].tolist(), pdf["raw_value"].tolist(),
                                                   pdf["chunk_start"].tolist()):
                key = (cell, typ, chunk)
                if key != current:
                    current = key
                    avg = v if start is None or start != start else start + (v - start) * alpha
                else:
                    avg = avg + (v - avg) * alpha
                averages.append(avg)
            out = pdf[["seq", "sensor_id", "ts", "grid_cell", "type", "raw_value"]].copy()
            out["average"] = averages
            yield out

    return run


def neighborhood_ewma(readings: DataFrame, alpha: float = ALPHA, chunk_seconds: int = CHUNK_SECONDS,
                      drop_copies: bool = True, exclude_pooled_cell: bool = False,
                      carried: DataFrame | None = None) -> DataFrame:
    """Attach to every reading the EWMA of raw values of its (grid_cell, type), in (ts, seq, sensor_id) order.

    The first reading of a group seeds the average; each later one carries
    ``a + (raw_value - a) * alpha``, its own value included.  Time gaps do not
    matter.  With ``drop_copies`` rows repeating a ``seq`` count once; the check
    rides on the same shuffle as the scan.  ``carried`` (grid_cell, type, average)
    holds the averages reached by earlier readings; groups in it go on from there.
    """
    rows = readings.select("seq", "sensor_id", "ts", "grid_cell", "type", "raw_value")
    if exclude_pooled_cell:
        rows = rows.filter(F.col("grid_cell") != POOLED_CELL)
    rows = rows.withColumn("chunk", times.bucket(F.col("ts"), chunk_seconds))
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(parts, "grid_cell", "type", "chunk")
    if drop_copies:
        # Copies of a record are identical rows; a distinct aggregates by hash on this same partitioning.
        spread = spread.distinct()
    # Channels of one packet share ts and seq, so the sensor decides between them.
    order = ["grid_cell", "type", "chunk", "ts", "seq", "sensor_id"]
    summaries = _chunk_summaries(spread, alpha)
    if carried is not None:
        # An average reached earlier is the summary of one more chunk, before all others.
        summaries = summaries.unionByName(carried.select(
            *GROUP, F.lit(BEFORE_ALL_CHUNKS).alias("chunk"), F.lit(1).cast("long").alias("rows"),
            F.col("average").alias("seeded_end"), F.lit(0.0).alias("zero_end")))
    in_order = summaries.repartition(*GROUP).sortWithinPartitions(*GROUP, "chunk")
    starts = in_order.mapInPandas(_chain_chunk_starts(alpha), _START_SCHEMA)
    # Starts grow with cells and hours: each task looks up those of its own chunks, and none pass through the driver.
    with_starts = spread.join(starts.hint("shuffle_hash"), on=["grid_cell", "type", "chunk"], how="left")
    return with_starts.sortWithinPartitions(*order).mapInPandas(_fold_chunks(alpha), _AVERAGED_SCHEMA)


def deviating_readings(averaged: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows whose raw value lies strictly more than ``threshold`` from their average."""
    deviation = F.abs(F.col("raw_value") - F.col("average"))
    return averaged.withColumn("deviation", deviation).filter(F.col("deviation") > F.lit(threshold))


def deviation_pairs(deviating: DataFrame, within_seconds: int = PAIR_WITHIN_SECONDS, apart: tuple[str, ...] = (),
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each deviating reading with the same sensor's next one, if strictly under ``within_seconds`` later.

    Readings in between that do not deviate play no part; matches overlap
    (a, b, c give (a, b) and (b, c)).  ``rising`` tells whether the second
    deviation is strictly larger.  Rows that differ in a column of ``apart`` never
    pair; ``keep`` names more columns of the first reading to return.
    """
    cols = [*apart, *keep, "sensor_id", "seq", "ts", "deviation", "raw_value", "average"]
    # Every row sits in its own slice and is also offered, as a look-ahead, to the
    # previous slice, so the last row of a slice sees its successor.
    rows = (deviating.select(*cols)
            .withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("slice", times.bucket(F.col("ts"), within_seconds) - F.col("shift"))
            .withColumn("own", F.col("shift") == 0))
    window = Window.partitionBy(*apart, "sensor_id", "slice").orderBy("ts", "seq")
    nxt = F.lead(F.struct("seq", "ts", "deviation")).over(window)
    paired = (rows.withColumn("next", nxt)
              .filter(F.col("own") & F.col("next").isNotNull()))
    gap_ok = F.col("next.ts") < F.col("ts") + F.make_dt_interval(secs=F.lit(within_seconds))
    return paired.filter(gap_ok).select(
        *apart, *keep, "sensor_id",
        F.col("seq").alias("first_seq"),
        F.col("ts").alias("first_ts"),
        F.col("deviation").alias("first_deviation"),
        F.col("next.seq").alias("second_seq"),
        F.col("next.ts").alias("second_ts"),
        F.col("next.deviation").alias("second_deviation"),
        (F.col("next.deviation") > F.col("deviation")).alias("rising"),
        F.col("raw_value").alias("first_raw_value"),
        F.col("average").alias("first_average"),
    )


def rising_alerts(pairs: DataFrame, band: float = THRESHOLD) -> DataFrame:
    """One alert per rising pair, describing the first reading with bounds ``average -/+ band``."""
    return pairs.filter("rising").select(
        F.col("first_seq").alias("seq"),
        "sensor_id",
        F.col("first_ts").alias("ts"),
        F.col("first_raw_value").alias("value"),
        (F.col("first_average") - F.lit(band)).alias("lower"),
        (F.col("first_average") + F.lit(band)).alias("upper"),
    )


def neighbourhood_alerts(readings: DataFrame, alpha: float = ALPHA, threshold: float = THRESHOLD,
                         within_seconds: int = PAIR_WITHIN_SECONDS, chunk_seconds: int = CHUNK_SECONDS,
                         exclude_pooled_cell: bool = False, drop_copies: bool = True) -> DataFrame:
    """Readings to alerts: EWMA per (cell, type), deviations, rising pairs within the time bound."""
    averaged = neighborhood_ewma(readings, alpha=alpha, chunk_seconds=chunk_seconds, drop_copies=drop_copies,
                                 exclude_pooled_cell=exclude_pooled_cell)
    pairs = deviation_pairs(deviating_readings(averaged, threshold), within_seconds)
    return rising_alerts(pairs, band=threshold)


def alerts_by_setting(readings: DataFrame, alphas: list[float], thresholds: list[float],
                      within_seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Per smoothing factor, threshold and sensor type: readings, deviations, alerts and sensors with alerts.

    Every factor averages the readings once, whatever the number of thresholds. An alert counts for the type of
    the reading it describes; types without deviations have a row too.
    """
    checkpoint_root(readings.sparkSession)
    averaged = [neighborhood_ewma(readings, alpha).withColumn("alpha", F.lit(float(alpha))) for alpha in sorted(set(alphas))]
    deviation = F.abs(F.col("raw_value") - F.col("average"))
    averaged = functools.reduce(DataFrame.unionByName, averaged).withColumn("deviation", deviation).checkpoint()
    limits = [float(t) for t in sorted(set(thresholds))]

    counts = averaged.groupBy("alpha", "type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.count_if(F.col("deviation") > t).alias("deviations")) for t in limits]).alias("s"))
    counts = counts.select("alpha", "type", "readings", F.inline("s"))
    setting = ["alpha", "threshold"]
    deviating = (averaged.filter(F.col("deviation") > limits[0])
                 .withColumn("threshold", F.explode(F.filter(F.array(*map(F.lit, limits)), lambda t: t < F.col("deviation")))))
    raised = deviation_pairs(deviating, within_seconds, apart=("alpha", "threshold"), keep=("type",)).filter("rising")
    alerts = raised.groupBy(*setting, "type").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors"))
    joined = counts.join(alerts, [*setting, "type"], "left")
    return joined.select(*setting, "type", "readings", "deviations", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                         F.coalesce("sensors", F.lit(0)).cast("long").alias("sensors"))


def sensor_alert_summary(readings: DataFrame, alpha: float = ALPHA, threshold: float = THRESHOLD,
                         within_seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Per sensor: readings, deviations, alerts, first and last alert time, largest deviation.

    Three results read the averaged readings, so they are checkpointed once (to
    the shared checkpoint folder) instead of folding the averages three times.
    """
    checkpoint_root(readings.sparkSession)
    averaged = neighborhood_ewma(readings, alpha=alpha).checkpoint()
    deviating = deviating_readings(averaged, threshold)
    alerts = rising_alerts(deviation_pairs(deviating, within_seconds), band=threshold)
    per_reading = (averaged.groupBy("sensor_id")
                   .agg(F.count(F.lit(1)).alias("readings")))
    per_deviation = (deviating.groupBy("sensor_id")
                     .agg(F.count(F.lit(1)).alias("deviations"), F.max("deviation").alias("max_deviation")))
    per_alert = (alerts.groupBy("sensor_id")
                 .agg(F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert")))
    joined = per_reading.join(per_deviation, "sensor_id", "left").join(per_alert, "sensor_id", "left")
    return joined.select(
        "sensor_id", "readings",
        F.coalesce("deviations", F.lit(0)).cast("long").alias("deviations"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        "first_alert", "last_alert", "max_deviation",
    )
