import datetime as dt
import json

from rivulet.sources import topics

UTC = dt.timezone.utc


def test_kafka_rows_become_a_topic_log(spark):
    rows = [(None, b'{"n":"a","t":1,"v":2}', "rich", 3, 41, dt.datetime(2026, 3, 2, tzinfo=UTC))]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    log = topics.from_kafka_records(kafka).collect()[0]
    assert (log["seq"], log["broker_partition"], log["payload"]) == (41, 3, '{"n":"a","t":1,"v":2}')
    back = topics.to_kafka_records(topics.from_kafka_records(kafka)).collect()[0]
    assert back["key"] is None and bytes(back["value"]) == rows[0][1]


def test_starting_offsets_resume_after_saved_positions():
    assert topics.kafka_starting_offsets("rich") == "earliest"
    assert json.loads(topics.kafka_starting_offsets("rich", "latest", {0: 10, 2: 5})) == {"rich": {"0": 11, "2": 6}}
    got = json.loads(topics.kafka_starting_offsets("rich", "earliest", {1: 7}, partitions=3))
    assert got == {"rich": {"0": -2, "1": 8, "2": -2}}


def test_start_position_modes(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(i, i % 2, base + dt.timedelta(minutes=i), f"p{i}") for i in range(10)]
    log = spark.createDataFrame(rows, "seq long, broker_partition int, arrival_ts timestamp, payload string")
    assert topics.start_position(log).count() == 10
    assert topics.start_position(log, "latest", base + dt.timedelta(minutes=6)).count() == 3
    saved = spark.createDataFrame([(0, 4)], "broker_partition int, last_seq long")
    got = sorted(r["seq"] for r in topics.start_position(log, "latest", base + dt.timedelta(minutes=6), saved).collect())
    assert got == [6, 7, 8, 9]
