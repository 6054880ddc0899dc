"""Enrichment queries: raw packets plus attribute updates to readings with the attributes in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import curves, geo
from rivulet.operators import codecs, corrections, enrich, packets
from rivulet.schemas import EFFECTIVE_ATTRIBUTES
from rivulet.sources.tables import read_table


def packet_readings(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return packets.parse_packets(read_table(spark, data_dir, "raw_packets"), distinct=distinct)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return codecs.decoded_updates(read_table(spark, data_dir, "update_messages"))


def global_seeds(spark: SparkSession, data_dir: str) -> dict:
    """Initial values that apply to every sensor, as {name: (value, ts)}; bounded by the attribute names."""
    seeds = enrich.seeds_from_table(read_table(spark, data_dir, "initial_attributes").filter(F.col("sensor_id").isNull()))
    rows = seeds.filter(F.col("parameter").isin(*EFFECTIVE_ATTRIBUTES)).distinct().collect()
    out: dict = {}
    for row in rows:
        if row["parameter"] in out and out[row["parameter"]] != (row["value"], row["ts"]):
            raise ValueError(f"two global initial values for attribute {row['parameter']!r}")
        out[row["parameter"]] = (row["value"], row["ts"])
    return out


def asof_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each packet reading with the value text of every attribute in force strictly before it."""
    readings = packet_readings(spark, data_dir, distinct=False).select("seq", "sensor_id", "ts")
    return enrich.asof_attributes(readings, updates(spark, data_dir), drop_copies=True)


def attribute_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many packet readings every attribute update governs, and for those without effect, why."""
    return enrich.update_effects(packet_readings(spark, data_dir, distinct=False), updates(spark, data_dir))


def seed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``asof_attributes``, starting from the initial attribute values."""
    readings = packet_readings(spark, data_dir, distinct=False).select("seq", "sensor_id", "ts")
    initial = read_table(spark, data_dir, "initial_attributes")
    per_sensor = enrich.seeds_from_table(initial.filter(F.col("sensor_id").isNotNull()))
    return enrich.asof_attributes(readings, updates(spark, data_dir), seeds=per_sensor,
                                  global_seeds=global_seeds(spark, data_dir), drop_copies=True)


def attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last two values, by arrival, of every attribute of every sensor."""
    return enrich.attribute_versions(updates(spark, data_dir))


def asof_two_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes by the literal two-version cache rule."""
    readings = packet_readings(spark, data_dir).select("seq", "sensor_id", "ts")
    return enrich.asof_two_version(readings, enrich.attribute_versions(updates(spark, data_dir)))


def attribute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, every attribute's newest value as value@epoch_ms, to warm-start enrichment."""
    return enrich.attribute_snapshot(updates(spark, data_dir))


def merge_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet readings and updates in one tagged timeline."""
    readings = packet_readings(spark, data_dir).select("seq", "sensor_id", "ts", "raw_value")
    return enrich.merge_timeline(readings, updates(spark, data_dir))


def _with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = packet_readings(spark, data_dir, distinct=False).select("seq", "sensor_id", "ts", "raw_value")
    return enrich.asof_attributes(readings, updates(spark, data_dir), drop_copies=True)


def apply_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, type, unit and calibrated value of each reading from the attributes in force."""
    return enrichment_job(spark, data_dir).drop("grid_cell")


def cell_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cell of each reading and where it came from: location, cell attribute or none."""
    values = enrich.add_cell_choice(_with_values(spark, data_dir))
    return values.select("seq", "sensor_id", F.col("cell_source").alias("source"), "grid_cell")


def calibrated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading converted with the calibration curve in force at its time."""
    values = curves.add_calibration(_with_values(spark, data_dir), "raw_value", "conversion", "con_value")
    return values.select("seq", "sensor_id", "ts", "raw_value", F.col("conversion").alias("curve"), "con_value")


def uncalibrated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings left without a calibrated value, by cause."""
    values = curves.add_calibration(_with_values(spark, data_dir), "raw_value", "conversion", "con_value",
                                    knots_out="knots", valid_out="valid")
    valid = F.col("valid")
    first_x, last_x = F.element_at("knots", 1)["x"], F.element_at("knots", -1)["x"]
    classified = values.select(
        "sensor_id",
        F.col("conversion").isNull().alias("no_curve"),
        (F.col("conversion").isNotNull() & ~valid).alias("invalid_curve"),
        (F.col("conversion").isNotNull() & valid & ((F.col("raw_value") < first_x) | (F.col("raw_value") > last_x))).alias("out_of_range"))

    def count_of(flag: str):
        return F.sum(F.col(flag).cast("long")).alias(flag)

    counted = classified.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), count_of("no_curve"),
                                                  count_of("invalid_curve"), count_of("out_of_range"))
    return counted.withColumn("calibrated", F.col("readings") - F.col("no_curve") - F.col("invalid_curve") - F.col("out_of_range"))


def parse_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knots of every conversion update and whether the curve is usable."""
    conv = updates(spark, data_dir).filter(F.col("parameter") == "conversion")
    conv = conv.withColumn("knots", curves.parse_curve(F.col("value")))
    return conv.select("seq", "sensor_id", "ts", "value", "knots", curves.curve_is_valid(F.col("knots")).alias("valid"))


def hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct geolocation text with its coordinates, validity and hexagonal cell."""
    texts = updates(spark, data_dir).filter(F.col("parameter") == "geolocation").select(F.col("value").alias("location")).distinct()
    parsed = geo.add_location(texts, "location", "")
    parsed = parsed.withColumn("_lat", F.when(F.col("valid"), F.col("lat"))).withColumn("_lon", F.when(F.col("valid"), F.col("lon")))
    return geo.add_hex_cell(parsed, "_lat", "_lon", "grid_cell").drop("_lat", "_lon")


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw packets and attribute updates to enriched readings, attributes as of each reading's time."""
    readings = packet_readings(spark, data_dir, distinct=False).select("seq", "sensor_id", "ts", "raw_value")
    return enrich.apply_attributes(enrich.asof_attributes(readings, enrich.parsed_updates(updates(spark, data_dir)), drop_copies=True))


def reenrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values that readings should have had but for an update that arrived after them."""
    raw = packets.parse_all(read_table(spark, data_dir, "raw_packets"), keep=("arrival_ts",))
    readings = packets.parsed_readings(raw, distinct=False, keep=("arrival_ts",)).select("seq", "sensor_id", "ts", "arrival_ts")
    return corrections.outdated_attributes(readings, codecs.decoded_updates(read_table(spark, data_dir, "update_messages"), keep=("arrival_ts",)))
