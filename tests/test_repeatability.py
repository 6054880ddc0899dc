"""Results that must not depend on row order or on how often a job ran; readings here are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rivulet.functions.geo import integer_cell
from rivulet.operators import neighbourhood as nb
from rivulet.operators.codecs import decode_readings
from rivulet.plans import jobs
from conftest import topic


def test_alerts_do_not_depend_on_row_order(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    pick = random.Random(4)
    # Packets with several channels each: their readings share seq and time.
    rows = [(i, f"s{c}", start + dt.timedelta(minutes=i), 7, "level", float(pick.randrange(0, 60))) for i in range(60) for c in range(4)]
    average, expected = None, {}
    for row in rows:
        average = row[5] if average is None else average + (row[5] - average) * nb.ALPHA
        expected[row[0], row[1]] = average
    alerts = set()
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        readings = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, grid_cell long, type string, raw_value double").repartition(seed + 1)
        found = {(r.seq, r.sensor_id): r.average for r in nb.neighborhood_ewma(readings, drop_copies=False).collect()}
        assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-9 for k in expected)
        alerts.add(tuple(sorted((r.seq, r.sensor_id, r.value) for r in nb.neighbourhood_alerts(readings, drop_copies=False).collect())))
    assert len(alerts) == 1 and alerts != {()}


def test_numbers_beyond_doubles_and_trailing_line_ends_are_refused(spark):
    payloads = ['{"n":"a","t":1772409600000,"v":1e999}', '{"n":"a","t":1772409600000,"v":1,"r":"12\\n"}', '{"n":"a","t":1772409600000,"v":1,"r":"12"}']
    rows = decode_readings(topic(spark, payloads)).orderBy("seq").collect()
    assert [r.reject_reason for r in rows] == ["bad_value", None, None]
    assert [r.grid_cell for r in rows[1:]] == [999, 12]
    cells = spark.createDataFrame([("5",), ("5\n",)], "t string").select(integer_cell(F.col("t")).alias("c")).collect()
    assert [r.c for r in cells] == [5, None]


def test_running_a_job_again_publishes_nothing_twice(spark, small_dir, tmp_path):
    for _ in range(2):
        alerts = jobs.run_neighbor_job(spark, small_dir, str(tmp_path))
    assert spark.read.json(f"{tmp_path}/topics/alarms").count() == alerts.count() > 0
    for _ in range(2):
        readings = jobs.run_enrichment_job(spark, small_dir, str(tmp_path))
    assert spark.read.json(f"{tmp_path}/topics/rich").count() == readings.count() > 0
