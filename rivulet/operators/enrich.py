"""Enrichment: give each reading the sensor attributes in force at its timestamp.

Attributes arrive as a changelog of updates (sensor, time, name, value).  For a
reading, an attribute's value is that of the newest update of the same sensor
strictly before the reading (largest seq among updates at one time).  This is an
as-of join, expressed as one sorted timeline per (sensor, time slice):

* readings and updates are unioned and hash-partitioned by (sensor, slice), so a
  busy sensor is spread over many tasks;
* within a slice, ``last(value, ignorenulls)`` over (ts, side, seq) order picks the
  newest earlier update, with readings ordered before updates at equal ts;
* what was in force when the slice began comes from a small per-(sensor, slice)
  carry table built from per-slice update summaries.

Then the values are applied: type, unit and location are copied, the grid cell is
derived from a valid location (else a cell attribute, else 999) and the raw value
is calibrated with the curve in force.  Curves and cells are read from an update's
text once, before the join, and not again for every reading the update governs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import curves, geo, times
from rivulet.schemas import EFFECTIVE_ATTRIBUTES, POOLED_CELL, UNKNOWN

SLICE_SECONDS = 3600
READING, UPDATE, SEED = 0, 1, 2


def _value_column(name: str) -> str:
    return f"_v_{name}"


def asof_attributes(readings: DataFrame, updates: DataFrame, names: list[str] = EFFECTIVE_ATTRIBUTES,
                    seeds: DataFrame | None = None, global_seeds: dict | None = None,
                    slice_seconds: int = SLICE_SECONDS, drop_copies: bool = False) -> DataFrame:
    """Readings with one column per attribute name: the value in force strictly before the reading.

    ``readings`` needs seq, sensor_id and ts (other columns are carried along);
    ``updates`` needs seq, sensor_id, ts, parameter and value.  ``seeds`` are
    per-sensor initial values (sensor_id, ts, parameter, value) that act as
    updates and win over an update at the same ts.  Values may be of any type that
    can be ordered, the same for updates and seeds.  ``global_seeds`` maps a name
    to (value, ts) used when nothing else is in force and ts is earlier.
    ``drop_copies`` keeps one reading per (seq, sensor_id), on the same shuffle.
    """
    carried = [c for c in readings.columns if c not in ("seq", "sensor_id", "ts")]
    kind = updates.schema["value"].dataType
    spark_cols = ["seq", "sensor_id", "ts", "side", *carried, *[_value_column(n) for n in names]]

    def timeline_rows(df: DataFrame, side: int) -> DataFrame:
        cols = [F.col("seq").cast("long").alias("seq"), F.col("sensor_id"), F.col("ts"), F.lit(side).alias("side")]
        cols += [F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in carried]
        cols += [F.when(F.col("parameter") == n, F.col("value")).alias(_value_column(n)) for n in names]
        return df.filter(F.col("parameter").isin(*names)).select(*cols)

    reading_rows = readings.select(
        "seq", "sensor_id", "ts", F.lit(READING).alias("side"), *carried,
        *[F.lit(None).cast(kind).alias(_value_column(n)) for n in names])
    timeline = reading_rows.unionByName(timeline_rows(updates, UPDATE))
    if seeds is not None:
        timeline = timeline.unionByName(timeline_rows(seeds.withColumn("seq", F.lit(0).cast("long")), SEED))
    timeline = timeline.select(*spark_cols).withColumn("slice", times.bucket(F.col("ts"), slice_seconds))

    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = timeline.repartition(parts, "sensor_id", "slice")
    if drop_copies:
        # Copies of a record are identical rows; a distinct aggregates by hash on this same partitioning.
        spread = spread.distinct()

    # Per (sensor, slice): the newest update of each attribute inside the slice.  Both
    # small tables below read the same exchange as the main timeline.
    def order_key(n: str) -> Column:
        return F.when(F.col(_value_column(n)).isNotNull(), F.struct("ts", "side", "seq", F.col(_value_column(n)).alias("v")))

    summaries = (spread.filter(F.col("side") != READING)
                 .groupBy("sensor_id", "slice")
                 .agg(*[F.max(order_key(n))["v"].alias(_value_column(n)) for n in names])
                 .withColumn("kind", F.lit(1)))
    markers = (spread.filter(F.col("side") == READING).select("sensor_id", "slice").distinct()
               .select("sensor_id", "slice", *[F.lit(None).cast(kind).alias(_value_column(n)) for n in names])
               .withColumn("kind", F.lit(0)))
    # What is in force when a slice starts: the newest summary of an earlier slice.
    earlier = Window.partitionBy("sensor_id").orderBy("slice", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (markers.unionByName(summaries)
             .select("sensor_id", "slice", "kind",
                     *[F.last(_value_column(n), ignorenulls=True).over(earlier).alias(f"_c_{n}") for n in names])
             .filter(F.col("kind") == 0).drop("kind"))

    joined = spread.join(carry, on=["sensor_id", "slice"], how="left")
    inside = Window.partitionBy("sensor_id", "slice").orderBy("ts", "side", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = []
    for n in names:
        v = F.coalesce(F.last(_value_column(n), ignorenulls=True).over(inside), F.col(f"_c_{n}"))
        if global_seeds and n in global_seeds:
            g_value, g_ts = global_seeds[n]
            v = F.coalesce(v, F.when(F.col("ts") > F.lit(g_ts), F.lit(g_value)))
        values.append(v.alias(n))
    out = joined.select("seq", "sensor_id", "ts", "side", *carried, *values)
    return out.filter(F.col("side") == READING).drop("side")


def update_effects(readings: DataFrame, updates: DataFrame, names: list[str] = EFFECTIVE_ATTRIBUTES) -> DataFrame:
    """Per update of an attribute in ``names``: the readings it governs, their first and last ts, or why there are none.

    Causes, the first that holds: unknown_sensor, other_case (readings write the sensor in other case only),
    no_later_reading, and superseded (another update took over before the next reading).
    """
    updates = updates.filter(F.col("parameter").isin(*names))
    readings = readings.select("seq", "sensor_id", "ts")
    governed = asof_attributes(readings, updates.withColumn("value", F.struct("seq")), names, drop_copies=True)
    effects = (governed.select("ts", F.explode(F.array(*[F.col(n)["seq"] for n in names])).alias("seq")).filter("seq is not null")
               .groupBy("seq").agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    newest = readings.groupBy("sensor_id").agg(F.max("ts").alias("newest"))
    known = newest.select(F.lower("sensor_id").alias("any_case")).distinct()
    cause = (F.when(F.col("readings").isNotNull(), None).when(F.col("any_case").isNull(), "unknown_sensor").when(F.col("newest").isNull(), "other_case")
             .when(F.col("newest") <= F.col("ts"), "no_later_reading").otherwise("superseded"))
    return (updates.join(effects, "seq", "left").join(newest, "sensor_id", "left").join(known, F.lower("sensor_id") == F.col("any_case"), "left")
            .select("seq", "sensor_id", "ts", "parameter", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "first_ts", "last_ts",
                    cause.alias("cause")))


def attribute_versions(updates: DataFrame) -> DataFrame:
    """The last two values by arrival (seq) of every (sensor, attribute): current and previous."""
    newest_first = Window.partitionBy("sensor_id", "parameter").orderBy(F.col("seq").desc())
    top = updates.withColumn("rank", F.row_number().over(newest_first)).filter(F.col("rank") <= 2)

    def pick(rank: int, col: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(col)))

    return top.groupBy("sensor_id", "parameter").agg(
        pick(1, "ts").alias("current_ts"), pick(1, "value").alias("current_value"),
        pick(2, "ts").alias("previous_ts"), pick(2, "value").alias("previous_value"))


def asof_two_version(readings: DataFrame, versions: DataFrame, names: list[str] = EFFECTIVE_ATTRIBUTES) -> DataFrame:
    """The two-version rule: current if it is before the reading, else previous if it is, else current anyway."""
    per_sensor = (versions.filter(F.col("parameter").isin(*names))
                  .groupBy("sensor_id")
                  .agg(*[F.max(F.when(F.col("parameter") == n,
                                      F.struct("current_ts", "current_value", "previous_ts", "previous_value"))).alias(f"_a_{n}")
                         for n in names]))
    joined = readings.join(per_sensor, on="sensor_id", how="left")
    values = []
    for n in names:
        a = F.col(f"_a_{n}")
        v = (F.when(a["current_ts"] < F.col("ts"), a["current_value"])
             .when(a["previous_ts"] < F.col("ts"), a["previous_value"])
             .otherwise(a["current_value"]))
        values.append(v.alias(n))
    return joined.select("seq", "sensor_id", "ts", *[c for c in readings.columns if c not in ("seq", "sensor_id", "ts")], *values)


def add_cell_choice(df: DataFrame, geolocation: str = "geolocation", cell: str = "cell",
                    resolution: int = geo.DEFAULT_RESOLUTION) -> DataFrame:
    """Add ``cell_source`` and ``grid_cell``: a valid location's cell, else an integer cell attribute, else 999."""
    df = geo.add_location_cell(df, geolocation, "_cell_from_location", resolution)
    df = df.withColumn("_cell_from_attribute", geo.integer_cell(F.col(cell)))
    source = (F.when(F.col("_cell_from_location").isNotNull(), F.lit("location"))
              .when(F.col("_cell_from_attribute").isNotNull(), F.lit("cell"))
              .otherwise(F.lit("none")))
    grid_cell = F.coalesce(F.col("_cell_from_location"), F.col("_cell_from_attribute"), F.lit(POOLED_CELL).cast("long"))
    return (df.withColumn("cell_source", source).withColumn("grid_cell", grid_cell)
            .drop("_cell_from_location", "_cell_from_attribute"))


def parsed_updates(updates: DataFrame, resolution: int = geo.DEFAULT_RESOLUTION) -> DataFrame:
    """Updates whose value holds its text, the calibration curve (if it is a valid one) and the grid cell it names (if any)."""
    value = F.col("value")
    located = updates.withColumn("_location", F.when(F.col("parameter") == "geolocation", value))
    located = geo.add_location_cell(located, "_location", "_cell", resolution)
    knots = F.when(F.col("parameter") == "conversion", curves.parse_curve(value))
    cell = F.coalesce(F.col("_cell"), F.when(F.col("parameter") == "cell", geo.integer_cell(value)))
    parsed = F.struct(value.alias("text"), F.when(curves.curve_is_valid(knots), knots).alias("curve"), cell.alias("cell"))
    return located.withColumn("value", parsed).select(updates.columns)


def apply_attributes(with_values: DataFrame) -> DataFrame:
    """Readings with attribute values of ``parsed_updates`` to enriched readings.

    type, unit and location copy the text (even when malformed) or UNKNOWN;
    con_value calibrates raw_value with the curve in force (-99 when there is no
    valid curve covering it); grid_cell as in ``add_cell_choice``.  Each
    attribute applies on its own.
    """
    curve = F.col("conversion.curve")
    return with_values.select(
        "seq", "sensor_id", "ts", "raw_value",
        F.coalesce(F.col("geolocation.text"), F.lit(UNKNOWN)).alias("location"),
        F.coalesce(F.col("type.text"), F.lit(UNKNOWN)).alias("type"),
        F.coalesce(F.col("unit.text"), F.lit(UNKNOWN)).alias("unit"),
        curves.calibrate(F.col("raw_value"), curve, curve.isNotNull()).alias("con_value"),
        F.coalesce(F.col("geolocation.cell"), F.col("cell.cell"), F.lit(POOLED_CELL).cast("long")).alias("grid_cell"),
    )


def constant_enrich(readings: DataFrame, location: str = "HERE", sensor_type: str = "WGS_DEV") -> DataFrame:
    """Smoke enrichment: a fixed location and type; the converted value copies the raw value."""
    return readings.select(
        "seq", "sensor_id", "ts", "raw_value",
        F.lit(location).alias("location"), F.lit(sensor_type).alias("type"), "unit",
        F.col("raw_value").alias("con_value"), "grid_cell")


def attribute_snapshot(updates: DataFrame) -> DataFrame:
    """Per sensor, a map of every attribute name to ``value@epoch_ms`` of its newest update (ts, then seq)."""
    newest = (updates.groupBy("sensor_id", "parameter")
              .agg(F.max(F.struct("ts", "seq", "value")).alias("u")))
    entry = F.struct(F.col("parameter"), F.concat(F.col("u.value"), F.lit("@"), times.to_epoch_millis(F.col("u.ts")).cast("string")))
    return newest.groupBy("sensor_id").agg(F.map_from_entries(F.collect_list(entry)).alias("attributes"))


def split_versioned(text: Column) -> Column:
    """STRUCT<value, ts> from ``value@epoch_ms`` split at the last @; NULL without @ or an integer time."""
    pattern = r"(?s)^(.*)@([+-]?[0-9]+)$"
    ok = text.rlike(pattern)
    millis = F.regexp_extract(text, pattern, 2).try_cast("long")
    ts = times.from_epoch_millis(millis)
    return F.when(ok & ts.isNotNull(), F.struct(F.regexp_extract(text, pattern, 1).alias("value"), ts.alias("ts")))


def seeds_from_table(initial: DataFrame) -> DataFrame:
    """Initial attribute rows (sensor_id, parameter, ``value@epoch_ms``) as (sensor_id, ts, parameter, value)."""
    split = initial.select("sensor_id", "parameter", split_versioned(F.col("value")).alias("s")).filter(F.col("s").isNotNull())
    return split.select("sensor_id", F.col("s.ts").alias("ts"), "parameter", F.col("s.value").alias("value"))


def seeds_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """A snapshot written by ``attribute_snapshot`` as seed rows."""
    entries = snapshot.select("sensor_id", F.explode("attributes").alias("parameter", "value"))
    return seeds_from_table(entries)


def merge_timeline(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Readings and updates in one tagged timeline keyed by sensor; nothing dropped or merged."""
    r = readings.select(F.lit("reading").alias("side"), "seq", "sensor_id", "ts", "raw_value",
                        F.lit(None).cast("string").alias("parameter"), F.lit(None).cast("string").alias("value"))
    u = updates.select(F.lit("update").alias("side"), "seq", "sensor_id", "ts", F.lit(None).cast("double").alias("raw_value"),
                       "parameter", "value")
    return r.unionByName(u)
