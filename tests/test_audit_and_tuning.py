import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators import archive as A
from rivulet.operators import enrich, peers
from rivulet.plans import archive, neighbourhood
from rivulet.testing import compare_frames

START = dt.datetime(2026, 3, 2)
STORED = "sensor_id string, ts timestamp, type string, value double"


def test_audit_tells_missing_conflicting_and_matching_keys(spark):
    later = START + dt.timedelta(days=1)
    nan = float("nan")
    topic = [(1, "a", START, None, 1.0), (2, "a", START, "x", 9.0), (3, "b", START, "x", nan), (4, "c", START, "x", 1.0), (5, "d", later, None, 1.0)]
    stored = [("a", START, None, 1.0), ("b", START, "x", nan), ("d", later, "x", 1.0), ("e", later, "x", 1.0)]
    compared = A.compared_with_topic(spark.createDataFrame(topic, f"seq long, {STORED}"), spark.createDataFrame(stored, STORED),
                                     ["sensor_id", "ts"], ["sensor_id", "ts", "type", "value"])
    assert dict(compared.select("sensor_id", "outcome").collect()) == {
        "a": "matching", "b": "matching", "c": "missing", "d": "conflicting", "e": "stored_only"}
    assert sorted(map(tuple, A.audit_counts(compared).collect())) == [(START.date(), 3, 2, 1, 0, 2), (later.date(), 1, 2, 0, 1, 0)]


def test_missing_keys_are_what_storage_adds(spark, small_dir, tmp_path):
    audit = archive.archive_audit_job(spark, small_dir, str(tmp_path)).toPandas()
    assert (audit["topic_keys"] == audit["missing"] + audit["conflicting"] + audit["matching"]).all()
    added = dict(archive.storage_job(spark, small_dir).select("archive_table", "rows_added").collect())
    assert audit.groupby("archive_table")["missing"].sum().to_dict() == added
    for name, rows in audit.groupby("archive_table"):
        assert spark.read.parquet(f"{tmp_path}/repairs/{name}").count() == rows["missing"].sum() + rows["conflicting"].sum()


def test_tuning_agrees_with_fault_detection(spark, small_dir):
    found = neighbourhood.alert_tuning_job(spark, small_dir, alphas=(0.1, 0.3), thresholds=(10.0, 20.0)).toPandas()
    usual = found[(found["alpha"] == 0.1) & (found["threshold"] == 10.0)]
    assert usual["alerts"].sum() == neighbourhood.neighbor_job(spark, small_dir).count()
    assert usual["readings"].sum() == neighbourhood.rich_readings(spark, small_dir).count()
    assert usual["deviations"].sum() == neighbourhood.deviating_readings(spark, small_dir).count()
    wide = found.pivot(index=["alpha", "type"], columns="threshold", values="deviations")
    assert (wide[20.0] <= wide[10.0]).all()
    alone = neighbourhood.alert_tuning_job(spark, small_dir, alphas=(0.3,), thresholds=(20.0,)).toPandas()
    assert not compare_frames(alone, found[(found["alpha"] == 0.3) & (found["threshold"] == 20.0)])


def test_sensor_that_stays_put_while_its_cell_rises(spark):
    # Made-up levels: rain lifts three sensors by 50, the fourth is clogged.
    rows = [(f"S{i}", START + dt.timedelta(minutes=m), 7, "level", 100.0 * i + (50.0 if m and i < 3 else 0.0)) for i in range(4) for m in (0, 15)]
    readings = spark.createDataFrame(rows, "sensor_id string, ts timestamp, grid_cell long, type string, raw_value double")
    found = peers.unlike_cell(readings).collect()
    assert [(r["sensor_id"], r["cell_change"], r["sensors"]) for r in found] == [("s3", 50.0, 4)]
    assert peers.unlike_cell(readings.withColumn("grid_cell", F.lit(999).cast("long"))).count() == 0


def test_drift_is_the_change_of_the_daily_bias(spark):
    rows = [(f"s{i}", START + dt.timedelta(days=d), 7, "level", float(i + 4 * d * (i == 2))) for i in range(3) for d in (0, 1, 3)]
    readings = spark.createDataFrame(rows, "sensor_id string, ts timestamp, grid_cell long, type string, raw_value double")
    found = {(r["sensor_id"], r["day"].day): (r["bias"], r["drift"]) for r in peers.sensor_drift(readings).collect()}
    assert found["s2", 2] == (1.5, None) and found["s2", 3] == (5.5, 4.0) and found["s2", 5] == (13.5, None)
    assert found["s0", 2] == (-1.5, None) and found["s1", 2] == (0.0, None)


def test_update_without_effect_has_a_cause(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    readings = spark.createDataFrame([(1, "a", at(10)), (2, "a", at(20)), (2, "a", at(20))], "seq long, sensor_id string, ts timestamp")
    updates = [(1, "a", at(1), "type", "x"), (2, "a", at(2), "type", "x"), (3, "a", at(20), "unit", "m"), (4, "A", at(1), "unit", "m"),
               (5, "b", at(1), "unit", "m"), (6, "a", at(15), "type", None), (7, "a", at(1), "colour", "red")]
    found = enrich.update_effects(readings, spark.createDataFrame(updates, "seq long, sensor_id string, ts timestamp, parameter string, value string"))
    assert {r["seq"]: (r["readings"], r["cause"]) for r in found.collect()} == {
        1: (0, "superseded"), 2: (1, None), 3: (0, "no_later_reading"), 4: (0, "other_case"), 5: (0, "unknown_sensor"), 6: (1, None)}
