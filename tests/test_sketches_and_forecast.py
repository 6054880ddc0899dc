import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import forecast, sketches
from rivulet.plans import neighbourhood

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def test_distinct_sensor_estimate_is_close(spark, small_dir):
    readings = neighbourhood.rich_readings(spark, small_dir)
    exact = {r["grid_cell"]: r["n"] for r in readings.groupBy("grid_cell").agg(F.countDistinct("sensor_id").alias("n")).collect()}
    approx = {r["grid_cell"]: r["sensors"] for r in sketches.approx_sensors_per_cell(readings).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_quantiles_are_input_values_within_rank_error(spark, small_dir):
    readings = neighbourhood.rich_readings(spark, small_dir)
    values = {}
    for r in readings.select("type", "raw_value").collect():
        values.setdefault(r["type"], []).append(r["raw_value"])
    for row in sketches.approx_value_quantiles(readings).collect():
        vs = sorted(values[row["type"]])
        n = len(vs)
        assert row["rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert row[col] in vs
            rank = sum(v <= row[col] for v in vs)
            assert abs(rank - q * n) <= max(0.01 * n, 1)


@pytest.mark.parametrize("seed", [5, 6])
def test_two_previous_values_cross_day_slices(spark, seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for sensor in ("a", "b", "c"):
        for day in range(6):
            if rnd.random() < 0.4:
                continue  # a day without readings
            for _ in range(rnd.randint(1, 4)):
                seq += 1
                rows.append((seq, sensor, T0 + dt.timedelta(days=day, seconds=rnd.randint(0, 86399)), float(rnd.randint(0, 100))))
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, raw_value double")
    got = {r["seq"]: (r["prev1"], r["prev2"]) for r in forecast.with_two_previous(df).collect()}
    expected = {}
    for sensor in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[1] == sensor), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(mine):
            expected[r[0]] = (mine[i - 1][3] if i >= 1 else None, mine[i - 2][3] if i >= 2 else None)
    assert got == expected


def test_forecast_flags_a_spike(spark):
    rows = [(i + 1, "s", T0 + dt.timedelta(minutes=i), 10.0 + (i % 2) * 0.5) for i in range(60)]
    rows.append((100, "s", T0 + dt.timedelta(minutes=61), 80.0))
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, raw_value double")
    flagged = [r["seq"] for r in forecast.arima_forecast(df).filter("flagged").collect()]
    assert 100 in flagged
