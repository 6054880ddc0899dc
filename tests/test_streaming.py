"""Streams over a replayed topic equal the batch result over the rows that are not late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators import neighbourhood as nb
from rivulet.plans import archive, neighbourhood, streams
from rivulet.streaming import neighbourhood as live
from rivulet.testing import compare_frames

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
READING = "seq long, broker_partition int, sensor_id string, ts timestamp, grid_cell long, type string, raw_value double, average double"


def _lagging_topic():
    """Made-up readings of two partitions, the second ten minutes behind, with copies of some records."""
    rows = []
    for i in range(120):
        lag = dt.timedelta(minutes=10 * (i % 2))
        value = 100.0 if i % 7 == 0 else 20.0 + i
        rows.append((i + 1, i % 2, f"s{i % 3}", START + dt.timedelta(seconds=20 * i) - lag, i % 4 // 3, "level", value, None))
    return rows


def _in_batches(spark, root, rows, batches, fail_at=None):
    size = -(-len(rows) // batches)
    for b in range(batches):
        part = rows[b * size:(b + 1) * size] + rows[max(0, b * size - 5):b * size]
        frame = spark.createDataFrame(part, READING)
        if b == fail_at:
            live.process_batch(frame, root, b, partitions=2)
        live.process_batch(frame, root, b, partitions=2)
    live.close(spark, root, batches - 1)


@pytest.mark.parametrize("batches", [1, 4, 20])
def test_lagging_partition_loses_nothing(spark, tmp_path, batches):
    rows = _lagging_topic()
    _in_batches(spark, str(tmp_path), rows, batches, fail_at=batches // 2)
    readings = spark.createDataFrame(rows, READING).drop("average")
    averaged = live.averaged_readings(spark, str(tmp_path)).toPandas()
    assert len(averaged) == len(rows)
    assert not compare_frames(averaged, nb.neighborhood_ewma(readings).toPandas())
    expected = nb.neighbourhood_alerts(readings).toPandas()
    assert len(expected)
    assert not compare_frames(live.alerts(spark, str(tmp_path)).toPandas(), expected)


def test_silent_partition_does_not_hold_back_alerts(spark, tmp_path):
    # Made up: partition 1 falls silent after the first batch, and wakes with readings of the time it missed.
    rows = [(*r[:6], float(37 * r[0] % 91), None) for r in _lagging_topic() if r[1] == 0]
    silent = [(1000 + i, 1, "t", START - dt.timedelta(minutes=5 - i), 9, "level", 1.0 + 40 * (i % 3), None) for i in range(6)]
    batches = [rows[:15] + silent[:2], rows[15:30], rows[30:45], rows[45:], silent[2:]]
    alerts = []
    for b, part in enumerate(batches):
        live.process_batch(spark.createDataFrame(part, READING), str(tmp_path), b, partitions=2, idle_batches=2)
        alerts.append(live.alerts(spark, str(tmp_path)).count())
    assert alerts[1] == 0 < alerts[2] < alerts[3]
    live.close(spark, str(tmp_path), len(batches) - 1)
    readings = spark.createDataFrame(rows + silent, READING).drop("average")
    averaged = live.averaged_readings(spark, str(tmp_path)).toPandas()
    assert not compare_frames(averaged, nb.neighborhood_ewma(readings).toPandas())
    assert not compare_frames(live.alerts(spark, str(tmp_path)).toPandas(), nb.neighbourhood_alerts(readings).toPandas())


def test_partition_that_never_spoke_is_given_up(spark, tmp_path):
    rows = [r for r in _lagging_topic() if r[1] == 0]
    for b in range(3):
        live.process_batch(spark.createDataFrame(rows[b * 20:(b + 1) * 20], READING), str(tmp_path), b, partitions=2, idle_batches=3)
        assert (live.averaged_readings(spark, str(tmp_path)).count() > 0) == (b == 2)


def _kept(spark, data_dir):
    on_time = archive.late_readings(spark, data_dir).filter(~F.col("late")).select("seq")
    return neighbourhood.rich_readings(spark, data_dir).join(on_time, "seq", "left_semi")


def test_stream_ewma_equals_batch(spark, small_dir):
    got = streams.stream_ewma(spark, small_dir).toPandas()
    expected = nb.neighborhood_ewma(_kept(spark, small_dir)).toPandas()[list(got.columns)]
    assert not compare_frames(got, expected)


def test_neighbor_stream_and_restart_equal_batch(spark, small_dir):
    expected = nb.neighbourhood_alerts(_kept(spark, small_dir)).toPandas()
    assert not compare_frames(streams.neighbor_stream(spark, small_dir).toPandas(), expected)
    assert not compare_frames(streams.resume_from_checkpoint(spark, small_dir).toPandas(), expected)


def test_update_stream_copy_holds_each_record_once(spark, small_dir):
    got = streams.update_stream_copy(spark, small_dir)
    assert got.count() == got.select("seq").distinct().count()
    assert set(got.columns) == {"seq", "n", "t", "p", "v"}


def test_live_neighbor_job_publishes_each_alert_once(spark, small_dir):
    expected = nb.neighbourhood_alerts(_kept(spark, small_dir)).select("seq", "sensor_id", "ts", "value", "lower", "upper").toPandas()
    assert not compare_frames(streams.live_neighbor_job(spark, small_dir, increments=3).drop("payload").toPandas(), expected)


def test_stream_alerts_equal_batch_over_on_time_averages(spark, small_dir):
    on_time = archive.late_readings(spark, small_dir).filter(~F.col("late")).select("seq")
    averaged = nb.neighborhood_ewma(neighbourhood.rich_readings(spark, small_dir)).join(on_time, "seq", "left_semi")
    expected = nb.rising_alerts(nb.deviation_pairs(nb.deviating_readings(averaged))).toPandas()
    assert not compare_frames(streams.stream_alerts(spark, small_dir).toPandas(), expected)


def test_arrivals_of_averaged_readings_are_not_broadcast(spark):
    readings = spark.createDataFrame(_lagging_topic(), READING).drop("average").withColumn("arrival_ts", F.col("ts"))
    joined = streams.averaged_arrivals(readings)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == readings.count()


def test_micro_batch_is_decoded_once(spark, tmp_path):
    rows = _lagging_topic()
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        decoded.add(1)
        return value

    readings = spark.createDataFrame(rows, READING).withColumn("raw_value", counted("raw_value"))
    live.process_batch(readings, str(tmp_path), 0, partitions=2)
    assert decoded.value == len(rows)
