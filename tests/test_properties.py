"""Properties: results equal a brute-force statement and do not depend on partitioning."""

import datetime as dt
import random

import pytest

from rivulet.operators import enrich
from rivulet.operators import neighbourhood as nb
from rivulet.plans import neighbourhood
from rivulet.testing import compare_frames

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
NAMES = ["geolocation", "cell", "type", "unit", "conversion"]


def brute_asof(readings, updates):
    out = {}
    for seq, sensor, ts in readings:
        row = {}
        for name in NAMES:
            before = [(u[2], u[0], u[4]) for u in updates if u[1] == sensor and u[3] == name and u[2] < ts]
            row[name] = max(before)[2] if before else None
        out[(seq, sensor)] = row
    return out


@pytest.mark.parametrize("seed,slice_seconds", [(1, 60), (2, 600), (3, 3600), (4, 7)])
def test_asof_matches_brute_force(spark, seed, slice_seconds):
    rnd = random.Random(seed)
    sensors = ["a", "b", "C", "c"]
    updates = [(i + 1, rnd.choice(sensors), T0 + dt.timedelta(seconds=rnd.randint(0, 7200)),
                rnd.choice(NAMES + ["firmware"]), f"v{i}") for i in range(120)]
    # Some updates share a time, so the larger seq must win.
    updates += [(500 + i, u[1], u[2], u[3], f"tie{i}") for i, u in enumerate(updates[:10])]
    readings = [(1000 + i, rnd.choice(sensors), T0 + dt.timedelta(seconds=rnd.randint(0, 7500))) for i in range(300)]
    readings += [(2000 + i, u[1], u[2]) for i, u in enumerate(updates[:15])]
    r_df = spark.createDataFrame(readings, "seq long, sensor_id string, ts timestamp")
    u_df = spark.createDataFrame(updates, "seq long, sensor_id string, ts timestamp, parameter string, value string")
    got = {(r["seq"], r["sensor_id"]): {n: r[n] for n in NAMES}
           for r in enrich.asof_attributes(r_df, u_df, slice_seconds=slice_seconds).collect()}
    assert got == brute_asof(readings, updates)


def test_alerts_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(neighbourhood.neighbor_job(spark, small_dir).toPandas())
        assert not compare_frames(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ewma_does_not_depend_on_chunking(spark, small_dir):
    rows = neighbourhood.rich_readings(spark, small_dir, distinct=False)
    a = nb.neighborhood_ewma(rows, chunk_seconds=60).toPandas()
    b = nb.neighborhood_ewma(rows, chunk_seconds=86400 * 365).toPandas()
    assert not compare_frames(a, b, rel=1e-10)


@pytest.mark.parametrize("seq_chunk", [1, 3, 1 << 20])
def test_watermark_scan_matches_brute_force_across_chunks(spark, seq_chunk):
    from rivulet.operators import audits

    rnd = random.Random(seq_chunk)
    rows = [(seq, rnd.randint(0, 2), f"s{seq % 4}", T0 + dt.timedelta(seconds=rnd.randint(0, 600))) for seq in range(1, 80)]
    df = spark.createDataFrame(rows, "seq long, broker_partition int, sensor_id string, ts timestamp")
    got = {r["seq"]: (r["late"], r["lateness"]) for r in audits.late_readings(df, seq_chunk=seq_chunk).collect()}
    for seq, part, _, ts in rows:
        earlier = [t for s, p, _, t in rows if p == part and s < seq]
        mark = max(earlier) - dt.timedelta(seconds=60) if earlier else None
        late = mark is not None and ts <= mark
        assert got[seq][0] == late
        if late:
            assert got[seq][1] == pytest.approx((mark - ts).total_seconds())


@pytest.mark.parametrize("seed", [11, 12])
def test_calibration_matches_brute_force(spark, seed):
    from rivulet.functions import curves

    rnd = random.Random(seed)
    rows = []
    for _ in range(60):
        xs = sorted(rnd.sample(range(-50, 200), rnd.randint(1, 5)))
        if rnd.random() < 0.2:
            xs = xs[::-1]
        knots = [(x, rnd.uniform(-10, 10)) for x in xs]
        text = "[" + ", ".join(f"({x}, {y!r})" for x, y in knots) + "]"
        value = float(rnd.choice(xs)) if rnd.random() < 0.3 else rnd.uniform(-60, 210)
        rows.append((text, value, knots))
    df = spark.createDataFrame([(t, v) for t, v, _ in rows], "curve string, v double")
    got = [r["out"] for r in curves.add_calibration(df, "v", "curve", "out").collect()]

    def expected(knots, v):
        xs = [k[0] for k in knots]
        if len(knots) < 2 or any(b <= a for a, b in zip(xs, xs[1:])) or v < xs[0] or v > xs[-1]:
            return -99.0
        i = min(max(sum(x <= v for x in xs), 1), len(xs) - 1) - 1
        (x0, y0), (x1, y1) = knots[i], knots[i + 1]
        return y0 + (y1 - y0) / (x1 - x0) * (v - x0)

    assert got == pytest.approx([expected(k, v) for _, v, k in rows])
