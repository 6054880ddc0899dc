import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions import curves, geo
from rivulet.operators import enrich

UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


@pytest.fixture
def unit_updates(spark):
    rows = [(1, "s1", ts(100), "unit", "A"), (2, "s1", ts(200), "unit", "B"), (3, "s1", ts(300), "unit", "C"),
            (4, "s1", ts(300), "firmware", "x")]
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, parameter string, value string")


def _readings(spark, times):
    rows = [(10 + i, "s1", ts(t), 1.0) for i, t in enumerate(times)] + [(99, "s2", ts(500), 1.0)]
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, raw_value double")


TIMES = [350, 300, 250, 200, 150, 50]


@pytest.mark.parametrize("slice_seconds", [3600, 60, 1])
def test_asof_takes_newest_strictly_before(spark, unit_updates, slice_seconds):
    out = enrich.asof_attributes(_readings(spark, TIMES), unit_updates, slice_seconds=slice_seconds).collect()
    got = {(r["sensor_id"], r["ts"].timestamp()): r["unit"] for r in out}
    assert [got[("s1", t)] for t in TIMES] == ["C", "B", "B", "A", "A", None]
    assert got[("s2", 500)] is None


def test_two_version_rule(spark, unit_updates):
    versions = enrich.attribute_versions(unit_updates)
    out = enrich.asof_two_version(_readings(spark, TIMES), versions).collect()
    got = {(r["sensor_id"], r["ts"].timestamp()): r["unit"] for r in out}
    assert [got[("s1", t)] for t in TIMES] == ["C", "B", "B", "C", "C", "C"]


def test_equal_time_updates_largest_seq_wins(spark):
    rows = [(5, "s1", ts(100), "type", "late-arrival"), (3, "s1", ts(100), "type", "early-arrival")]
    updates = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, parameter string, value string")
    out = enrich.asof_attributes(_readings(spark, [101]), updates).filter("sensor_id = 's1'").collect()
    assert out[0]["type"] == "late-arrival"


def test_defaults_without_updates(spark, unit_updates):
    values = enrich.asof_attributes(_readings(spark, TIMES), enrich.parsed_updates(unit_updates))
    out = enrich.apply_attributes(values).filter("sensor_id = 's2'").collect()[0]
    assert (out["location"], out["type"], out["unit"], out["con_value"], out["grid_cell"]) == ("UNKNOWN", "UNKNOWN", "UNKNOWN", -99.0, 999)


@pytest.mark.parametrize("raw,expected", [(-1, -99), (0, 0), (5, 50), (10, 100), (15, 125), (20, 150), (21, -99)])
def test_calibration(spark, raw, expected):
    df = spark.createDataFrame([(float(raw), "[(0, 0), (10, 100), (20, 150)]")], "v double, c string")
    got = curves.add_calibration(df, "v", "c", "out").collect()[0]["out"]
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("curve", ["0.42", "[(1, 1)]", "[(2, 0), (1, 5)]", "[(1, 1), (1, 2)]"])
def test_invalid_curves_give_no_conversion(spark, curve):
    df = spark.createDataFrame([(1.5, curve)], "v double, c string")
    assert curves.add_calibration(df, "v", "c", "out").collect()[0]["out"] == -99.0


def test_curve_exponents(spark):
    df = spark.createDataFrame([("[(1.2e+02, -1), ( 1.3E2 , +2.5)]",)], "c string")
    knots = df.select(curves.parse_curve(F.col("c")).alias("k")).collect()[0]["k"]
    assert [(k["x"], k["y"]) for k in knots] == [(120.0, -1.0), (130.0, 2.5)]


def test_cell_choice_order(spark):
    rows = [("52.5,13.4", "123"), ("UNKNOWN", "123"), ("95.0,13.4", "-7"), (None, "12a"), (None, None)]
    df = spark.createDataFrame(rows, "geolocation string, cell string")
    out = enrich.add_cell_choice(df).collect()
    assert [r["cell_source"] for r in out] == ["location", "cell", "cell", "none", "none"]
    assert [r["grid_cell"] for r in out][1:] == [123, -7, 999, 999]


def test_hex_cells_equal_positions_share_and_far_positions_do_not(spark):
    points = [(52.5, 13.4), (52.5, 13.4), (52.5, 13.43), (52.52, 13.4), (-33.9, 151.2), (70.0, 179.9), (70.0, -179.9),
              (89.99, 0.0), (89.99, 90.0)]
    df = spark.createDataFrame(points, "lat double, lon double")
    cells = [r["c"] for r in geo.add_hex_cell(df, "lat", "lon", "c").collect()]
    assert cells[0] == cells[1]
    assert len(set(cells[2:])) == len(cells[2:]) and cells[0] not in cells[2:]


def test_hex_cell_diameter_is_bounded(spark):
    # A dense lattice of points around several latitudes: points sharing a cell are never more than 1 km apart.
    import math

    pts = [(lat + i * 0.001, lon + j * 0.001) for lat, lon in [(0.0, 0.0), (52.5, 13.4), (60.0, 100.0), (-45.0, -70.0)]
           for i in range(30) for j in range(30)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rows = geo.add_hex_cell(df, "lat", "lon", "c").collect()
    by_cell = {}
    for r in rows:
        by_cell.setdefault(r["c"], []).append((r["lat"], r["lon"]))

    def km(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dl = math.radians(b[1] - a[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    for members in by_cell.values():
        far = max(km(members[0], m) for m in members)
        assert far < 1.0
    assert 20 < len(by_cell) < len(rows)


def test_seeds_split_at_last_at(spark):
    rows = [("s1", "type", "a@b@1000"), ("s1", "unit", "no-time"), ("s1", "cell", "x@12z"), (None, "unit", "cm@0")]
    initial = spark.createDataFrame(rows, "sensor_id string, parameter string, value string")
    got = sorted((r["sensor_id"], r["parameter"], r["value"], r["ts"].timestamp()) for r in enrich.seeds_from_table(initial).collect()
                 if r["sensor_id"])
    assert got == [("s1", "type", "a@b", 1.0)]


def test_snapshot_round_trips_into_seeds(spark, unit_updates):
    snap = enrich.attribute_snapshot(unit_updates)
    seeds = enrich.seeds_from_snapshot(snap).collect()
    assert sorted((r["parameter"], r["value"], r["ts"].timestamp()) for r in seeds) == [("firmware", "x", 300.0), ("unit", "C", 300.0)]


def test_curves_and_cells_are_parsed_before_the_join(spark, small_dir):
    """No pattern is left above the as-of step, where it would run once per reading."""
    from rivulet.plans import enrichment

    plan = enrichment.enrichment_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Union")]
    assert "regexp_extract" in plan and "regexp_extract" not in above and "RLIKE" not in above
