"""Outdated attributes equal a search through all pairs, on made-up updates that often arrive late and out of order."""

import datetime as dt
import random

from rivulet.operators.corrections import outdated_attributes
from rivulet.plans import enrichment
from rivulet.plans import duckdb_sql as sql
from rivulet.testing import compare_frames, duckdb_result

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_equals_a_search_through_all_updates(spark):
    pick = random.Random(6)
    updates = [(seq, pick.choice("ab"), ts := pick.randrange(300), pick.choice(["type", "unit", "note"]), pick.choice("xyz"), ts + (400 if ts < 40 else pick.choice([0, 1, 30, 400]))) for seq in range(300)]
    readings = [(seq, pick.choice("abc"), ts := pick.randrange(300), ts + pick.choice([0, 2, 50])) for seq in range(200)]
    expected = []
    for seq, sensor, ts, arrival in readings:
        for name in ("type", "unit"):
            earlier = [(u[2], u[0], u[4], u[5]) for u in updates if u[1] == sensor and u[3] == name and u[2] < ts]
            new, old = max(earlier, default=None), max((u for u in earlier if u[3] <= arrival), default=(None,) * 3)
            if new and new[2] != old[2]:
                expected.append((seq, name, old[2], new[2], new[1], 60.0 * (new[3] - arrival)))
    got = outdated_attributes(
        spark.createDataFrame([(s, n, _at(t), _at(a)) for s, n, t, a in readings], "seq long, sensor_id string, ts timestamp, arrival_ts timestamp"),
        spark.createDataFrame([(s, n, _at(t), p, v, _at(a)) for s, n, t, p, v, a in updates],
                              "seq long, sensor_id string, ts timestamp, parameter string, value string, arrival_ts timestamp"))
    rows = [(r["seq"], r["parameter"], r["old_value"], r["new_value"], r["update_seq"], r["delay"]) for r in got.collect()]
    assert len(rows) > 50 and any(row[2] is None for row in rows)
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_corrections_of_the_topics(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = duckdb_result(sql.REENRICHMENT_JOB, folder)
    assert len(expected)
    assert not compare_frames(enrichment.reenrichment_job(spark, folder).toPandas(), expected)
