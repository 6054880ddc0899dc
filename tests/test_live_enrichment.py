"""Continuous enrichment and archiving: every record counts once, however the topics are cut and however often a job restarts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from rivulet.plans import archive, enrichment, streams
from rivulet.plans import duckdb_sql as sql
from rivulet.schemas import TOPIC_LOG
from rivulet.streaming import enrichment as live
from rivulet.streaming import seen
from rivulet.testing import compare_frames, duckdb_result

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
EPOCH = int(START.timestamp())


def _topic(spark, *payloads):
    """Made-up records (seq, JSON members)."""
    return spark.createDataFrame([(seq, 0, START, text if isinstance(text, str) else json.dumps(text)) for seq, text in payloads], TOPIC_LOG)


def _update(minute, name, value):
    return {"n": "a1", "t": EPOCH + 60 * minute, "p": name, "v": value}


def _reading(minute):
    return {"n": "A1", "t": EPOCH + 60 * minute, "v": 5.0}


def test_readings_take_the_values_received_so_far(spark, tmp_path):
    root = str(tmp_path)
    first = _topic(spark, (1, _reading(10)), (2, _reading(30)), (2, _reading(30)), (3, "no packet"))
    second = _topic(spark, (2, _reading(30)), (4, _reading(30)), (5, _reading(50)))
    early = _topic(spark, (1, _update(5, "type", "level")), (2, _update(20, "conversion", "[(0, 0), (10, 100)]")))
    late = _topic(spark, (3, _update(25, "type", "flow")), (4, _update(40, "geolocation", "52.5,13.4")), (5, _update(45, "cell", "77")))
    for again in range(2):  # a micro-batch that runs again repeats nothing
        live.process_batch(first, early, root, 0)
    for again in range(2):
        live.process_batch(second, late, root, 1)
    rows = {row["seq"]: row for row in live.enriched_readings(spark, root).collect()}
    assert {seq: (row["type"], row["con_value"], row["location"]) for seq, row in rows.items()} == {
        1: ("level", -99.0, "UNKNOWN"), 2: ("level", 50.0, "UNKNOWN"), 4: ("flow", 50.0, "UNKNOWN"), 5: ("flow", 50.0, "52.5,13.4")}
    assert rows[5]["grid_cell"] not in (77, 999) and rows[4]["grid_cell"] == 999
    assert sorted(tuple(row) for row in live.packet_accounts(spark, root).collect()) == [(1, 0, 1, 0), (2, 0, 1, 0), (3, 0, 0, 1), (4, 0, 1, 0), (5, 0, 1, 0)]


@pytest.mark.parametrize("increments", [1, 3])
def test_every_packet_is_accounted_for(spark, small_dir, increments):
    expected = duckdb_result(sql.LIVE_ENRICHMENT_JOB, small_dir)
    assert not compare_frames(streams.live_enrichment_job(spark, small_dir, increments=increments).toPandas(), expected)


def test_one_increment_gives_the_values_of_the_batch_job(spark, small_dir):
    got = streams.enrichment_stream(spark, small_dir, increments=1).toPandas()
    assert not compare_frames(got, enrichment.enrichment_job(spark, small_dir).toPandas())


def test_live_enrichment_starts_after_saved_positions(spark, small_dir):
    saved = spark.createDataFrame([(0, 10**9), (1, 500)], "broker_partition int, last_seq long")
    got = streams.live_enrichment_job(spark, small_dir, mode="latest", start_time=dt.datetime(2026, 3, 4), saved=saved, increments=1)
    raw = spark.read.parquet(f"{small_dir}/raw_packets.parquet").select("seq", "broker_partition", "arrival_ts").distinct()
    expected = raw.filter("broker_partition = 1 and seq > 500 or broker_partition > 1 and arrival_ts > timestamp '2026-03-04'")
    assert {row["seq"] for row in got.collect()} == {row["seq"] for row in expected.collect()}


def test_live_archive_equals_the_batch_tables(spark, small_dir):
    got = streams.live_archive_job(spark, small_dir, increments=3)
    for table, batch, value in (("measurements", archive.archive_measurements, "raw_value"), ("parameters", archive.archive_parameters, "value"), ("alarms", archive.archive_alarms, "message")):
        content = "raw_value" if table == "measurements" else "content"
        rows = got.filter(F.col("archive_table") == table).select("sensor_id", "ts", F.col(content).alias(value)).toPandas()
        assert not compare_frames(rows, batch(spark, small_dir).select("sensor_id", "ts", value).toPandas())


def test_seen_ranges_stay_few_and_know_every_record(spark):
    numbers = list(range(200_000))
    pick = random.Random(1)
    held_back = set(pick.sample(numbers, 5))
    known, ranges = set(), spark.createDataFrame([], seen.RANGES)
    for part in (numbers[:70_000], numbers[60_000:], sorted(held_back)):
        batch = [n for n in part if n not in held_back or len(part) == 5]
        records = spark.createDataFrame([(n,) for n in batch + batch[:100]], "seq long")
        got = [row["seq"] for row in seen.unseen(records, ranges).collect()]
        assert sorted(got) == sorted(set(batch) - known)
        known |= set(batch)
        ranges = spark.createDataFrame(seen.extended(ranges, records).collect(), seen.RANGES)
        assert ranges.count() <= 6
    assert [tuple(row) for row in ranges.collect()] == [(0, 199_999)]
