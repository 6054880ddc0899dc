import datetime as dt
import math
import os
import random

import pytest

from rivulet.operators import archive as A
from rivulet.operators import incidents
from rivulet.plans import archive, enrichment, neighbourhood, reports
from rivulet.schemas import ALARM_COLUMNS, MEASUREMENT_COLUMNS
from rivulet.sources.tables import read_table
from rivulet.testing import compare_frames

START = dt.datetime(2026, 3, 2)
GAP = dt.timedelta(minutes=15)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _incidents(readings, alerts):
    """Incidents found by walking through the alerts of each place in order of time."""
    place_of = {r[0]: (r[3], r[4]) for r in readings}
    open_, out = {}, []
    for seq, sensor, ts in sorted(alerts, key=lambda a: a[2]):
        place = place_of[seq]
        last = open_.get(place)
        if last is None or ts - last["last"] >= GAP:
            last = open_[place] = {"place": place, "first": ts, "last": ts, "n": 0, "sensors": set()}
            out.append(last)
        last["last"], last["n"] = ts, last["n"] + 1
        last["sensors"].add(sensor)
    return sorted(
        (*i["place"], i["first"], i["last"], i["n"], len(i["sensors"]),
         len({r[1] for r in readings if (r[3], r[4]) == i["place"] and i["first"] - GAP <= r[2] <= i["last"] + GAP}))
        for i in out)


def test_incidents_match_a_walk_through_the_alerts(spark):
    pick = random.Random(4)
    # Whole minutes make gaps of exactly 15 minutes common.
    readings = [(i, f"s{pick.randrange(12)}", START + dt.timedelta(minutes=pick.randrange(1500)), pick.choice([7, 999]), pick.choice(["ph", "PH"]))
                for i in range(900)]
    alerts = [r[:3] for r in readings if pick.random() < 0.2]
    activity = incidents.sensor_activity(spark.createDataFrame(readings, "seq long, sensor_id string, ts timestamp, grid_cell long, type string"),
                                         spark.createDataFrame(alerts, "seq long, sensor_id string, ts timestamp"))
    found = incidents.cell_incidents(activity).select("grid_cell", "type", "first_ts", "last_ts", "alerts", "sensors", "reporting")
    assert sorted(map(tuple, found.collect())) == _incidents(readings, alerts)


def test_incidents_hold_every_alert(spark, data_dir):
    rows = reports.cell_incidents(spark, data_dir).collect()
    assert sum(r["alerts"] for r in rows) == neighbourhood.neighbor_job(spark, data_dir).count()
    assert all(1 <= r["sensors"] <= min(r["alerts"], r["reporting"]) for r in rows)


def test_hourly_figures_leave_out_missing_values(spark):
    nan = float("nan")
    rows = [("a", 0, 1.0, -99.0), ("a", 10, 3.0, 5.0), ("a", 59, nan, nan), ("a", 60, None, None), ("A", 0, 2.0, 2.0)]
    table = spark.createDataFrame([(s, START + dt.timedelta(minutes=m), v, c) for s, m, v, c in rows],
                                  "sensor_id string, ts timestamp, raw_value double, con_value double")
    found = {(r["sensor_id"], r["hour"]): tuple(r)[2:] for r in A.hourly_summary(table).collect()}
    assert found == {("a", START): (3, 1.0, 3.0, 2.0, 3.0, 5.0), ("a", START + dt.timedelta(hours=1)): (1, None, None, None, None, None),
                     ("A", START): (1, 2.0, 2.0, 2.0, 2.0, 2.0)}


def test_hourly_figures_cover_the_archive(spark, data_dir):
    total = reports.hourly_measurements(spark, data_dir).groupBy().sum("readings").first()[0]
    assert total == archive.archive_measurements(spark, data_dir).count()


def test_late_packets_match_a_walk_through_each_partition(spark, data_dir):
    partition = {r["seq"]: r["broker_partition"] for r in read_table(spark, data_dir, "raw_packets").select("seq", "broker_partition").collect()}
    packets = {}
    for r in enrichment.packet_readings(spark, data_dir).select("seq", "ts").collect():
        packets[r["seq"]] = (r["ts"], packets.get(r["seq"], (None, 0))[1] + 1)
    highest, expected = {}, {}
    for seq in sorted(packets):
        (ts, readings), part = packets[seq], partition[seq]
        mark = highest[part] - dt.timedelta(seconds=60) if part in highest else None
        late = mark is not None and ts <= mark
        expected[seq] = (part, ts, readings, mark, late, (mark - ts).total_seconds() if late else None)
        highest[part] = max(ts, highest.get(part, ts))
    found = {r["seq"]: tuple(r)[1:] for r in reports.packet_late_readings(spark, data_dir).collect()}
    assert found == expected


def test_alerts_reach_the_alarm_archive_once(spark, data_dir):
    rows = reports.alert_archive_round_trip(spark, data_dir).collect()
    stored = {tuple(r) for r in read_table(spark, data_dir, "stored_alarms").select(*ALARM_COLUMNS).collect()}
    assert {(r["sensor_id"], r["ts"], r["message"]) for r in rows if r["origin"] == "stored"} == stored
    first = {}
    for a in sorted(neighbourhood.neighbor_job(spark, data_dir).collect(), key=lambda a: a["seq"]):
        first.setdefault((a["sensor_id"], a["ts"]), a)
    keys = {s[:2] for s in stored}
    added = {(r["sensor_id"], r["ts"]): r for r in rows if r["origin"] == "added"}
    assert set(added) == set(first) - keys
    for key, row in added.items():
        assert row["value"] == first[key]["value"]
        value, severity = row["message"].removeprefix("Value ").split(" outside of confidence interval by ")
        assert float(value) == row["value"] and math.isclose(float(severity), row["severity"])


def test_platform_archives_enriched_packets(spark, small_dir):
    expected = A.insert_if_absent(enrichment.enrichment_job(spark, small_dir), read_table(spark, small_dir, "stored_measurements"),
                                  A.MEASUREMENT_KEY, MEASUREMENT_COLUMNS)
    assert not compare_frames(reports.platform_job(spark, small_dir).toPandas(), expected.toPandas())
