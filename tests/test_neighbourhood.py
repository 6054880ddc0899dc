import datetime as dt
import random

import pytest

from rivulet.operators import neighbourhood as nb

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
SCHEMA = "seq long, sensor_id string, ts timestamp, grid_cell long, type string, raw_value double"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(rows, alpha=0.1, threshold=10.0, within=dt.timedelta(minutes=15)):
    """Straightforward single-threaded statement of the alert rule."""
    avg, averaged = {}, []
    for seq, sensor, ts, cell, typ, v in sorted(rows, key=lambda r: (r[2], r[0])):
        key = (cell, typ)
        avg[key] = v if key not in avg else avg[key] + (v - avg[key]) * alpha
        averaged.append((seq, sensor, ts, v, avg[key]))
    deviating = [(seq, sensor, ts, v, a, abs(v - a)) for seq, sensor, ts, v, a in averaged if abs(v - a) > threshold]
    by_sensor = {}
    for row in deviating:
        by_sensor.setdefault(row[1], []).append(row)
    alerts = []
    for items in by_sensor.values():
        items.sort(key=lambda r: (r[2], r[0]))
        for first, second in zip(items, items[1:]):
            if second[2] - first[2] < within and second[5] > first[5]:
                alerts.append((first[0], first[1], first[2], first[3], first[4] - threshold, first[4] + threshold))
    return averaged, deviating, sorted(alerts)


def alerts_of(df):
    """Alerts as tuples; collected timestamps are UTC wall-clock (the session zone), made aware here."""
    return sorted((r["seq"], r["sensor_id"], r["ts"].replace(tzinfo=UTC), r["value"], r["lower"], r["upper"]) for r in df.collect())


def test_single_sensor_example(spark):
    values = [100, 100, 150, 170, 100]
    rows = [(i + 1, "s", T0 + dt.timedelta(minutes=i), 1, "t", float(v)) for i, v in enumerate(values)]
    averaged = nb.neighborhood_ewma(frame(spark, rows)).orderBy("seq").collect()
    assert [round(r["average"], 6) for r in averaged] == [100, 100, 105, 111.5, 110.35]
    alerts = alerts_of(nb.neighbourhood_alerts(frame(spark, rows)))
    assert len(alerts) == 1
    seq, _, ts, value, lower, upper = alerts[0]
    assert (seq, ts, value) == (3, T0 + dt.timedelta(minutes=2), 150.0)
    assert (lower, upper) == pytest.approx((95.0, 115.0))


def _pair_case(spark, second_offset, first_dev, second_dev, cells=(1, 1), between=None):
    # One steady neighbour keeps the cell average at 0; the sensor deviates twice.
    rows = [(1, "base", T0, cells[0], "t", 0.0)]
    rows.append((2, "s", T0 + dt.timedelta(seconds=1), cells[0], "t", first_dev / 0.9))
    if between is not None:
        rows.append((3, "s", T0 + dt.timedelta(seconds=2), cells[0], "t", between))
    rows.append((4, "s", T0 + second_offset, cells[1], "t", second_dev))
    return rows


def test_boundaries(spark):
    exactly_ten = [(1, "s", T0, 1, "t", 0.0), (2, "s", T0 + dt.timedelta(seconds=1), 1, "t", 100.0 / 9.0)]
    # 100/9 against an average of 10/9 deviates by about 10.000000000000002 or exactly 10: agree with the brute force.
    assert alerts_of(nb.neighbourhood_alerts(frame(spark, exactly_ten))) == brute_force(exactly_ten)[2]
    for offset, expect in ((dt.timedelta(minutes=15), 0), (dt.timedelta(minutes=14, seconds=59), 1)):
        rows = [(1, "s", T0, 1, "t", 0.0), (2, "s", T0 + dt.timedelta(seconds=1), 1, "t", 50.0),
                (3, "s", T0 + dt.timedelta(seconds=1) + offset, 2, "t", 80.0)]
        rows.insert(1, (5, "n", T0 + dt.timedelta(seconds=1) + offset - dt.timedelta(seconds=1), 2, "t", 0.0))
        got = alerts_of(nb.neighbourhood_alerts(frame(spark, rows)))
        assert got == brute_force(rows)[2]
        assert len(got) == expect


@pytest.mark.parametrize("chunk_seconds", [1, 7, 60, 3600, 86400 * 30])
def test_random_streams_match_brute_force(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    rows, seq = [], 0
    sensors = [(f"s{i}", rnd.choice([1, 2, 999]), rnd.choice(["flow", "level"])) for i in range(12)]
    for minute in range(240):
        for sensor, cell, typ in sensors:
            if rnd.random() < 0.4:
                seq += 1
                base = 50 if typ == "flow" else 200
                spike = rnd.choice([0, 0, 0, 15, 30, -25])
                ts = T0 + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 0, 30]))
                if rnd.random() < 0.05:
                    cell = rnd.choice([1, 2])
                rows.append((seq, sensor, ts, cell, typ, float(base + spike + rnd.randint(-3, 3))))
    df = frame(spark, rows)
    averaged, deviating, alerts = brute_force(rows)
    got_avg = {r["seq"]: r["average"] for r in nb.neighborhood_ewma(df, chunk_seconds=chunk_seconds).collect()}
    assert len(got_avg) == len(rows)
    for seq, _, _, _, a in averaged:
        assert got_avg[seq] == pytest.approx(a, rel=1e-12, abs=1e-9)
    got = alerts_of(nb.neighbourhood_alerts(df, chunk_seconds=chunk_seconds))
    assert [g[:3] for g in got] == [a[:3] for a in alerts]


def test_copies_of_a_seq_count_once(spark):
    rows = [(1, "s", T0, 1, "t", 10.0), (2, "s", T0 + dt.timedelta(seconds=1), 1, "t", 20.0)]
    once = nb.neighborhood_ewma(frame(spark, rows)).orderBy("seq").collect()
    twice = nb.neighborhood_ewma(frame(spark, rows + rows)).orderBy("seq").collect()
    assert [r["average"] for r in once] == [r["average"] for r in twice]


def spike_scenario():
    """Twenty rounds, 30 s apart, 80 sensors in six cells, spikes added to fixed base values (no noise)."""
    cells = [(1, range(0, 10), 20), (2, range(10, 13), 345), (3, range(13, 23), 472), (4, range(23, 29), 900),
             (5, range(29, 79), 436), (6, range(79, 80), 354)]
    spikes = {}
    for r, add in zip((3, 4, 5), (50, 60, 70)):
        spikes[(13, r)] = add
    for s in range(23, 29):
        for r, add in zip((8, 9, 10), (80, 90, 100)):
            spikes[(s, r)] = add
    for s in range(29, 33):
        spikes[(s, 14)], spikes[(s, 15)] = 90, 80
    for s in range(29, 34):
        spikes[(s, 16)] = 100
    rows, seq = [], 0
    for rnd in range(20):
        for cell, ids, base in cells:
            for s in ids:
                seq += 1
                rows.append((seq, str(s), T0 + dt.timedelta(seconds=30 * rnd), cell, "t", float(base + spikes.get((s, rnd), 0))))
    return rows


def test_spike_scenario(spark):
    rows = spike_scenario()
    df = frame(spark, rows)
    averaged = nb.neighborhood_ewma(df)
    assert averaged.count() == 1600
    assert nb.deviating_readings(averaged).count() == 85
    alerts = alerts_of(nb.neighbourhood_alerts(df))
    assert len(alerts) == 22
    assert alerts == brute_force(rows)[2]
    by_sensor = {}
    for a in alerts:
        by_sensor.setdefault(a[1], []).append(a)
    first13 = by_sensor["13"][0]
    assert first13[3] == 522.0 and (first13[4] + first13[5]) / 2 == pytest.approx(477.0)
    assert (by_sensor["13"][1][4] + 10) == pytest.approx(479.743392, abs=1e-6)
    assert (by_sensor["42"][0][3], by_sensor["42"][0][4] + 10) == pytest.approx((436.0, 446.791946), abs=1e-6)
