import datetime as dt

from conftest import topic
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import alerts as AF
from rivulet.operators import codecs

UTC = dt.timezone.utc

# All payloads in this module are made up for the tests; some are malformed on purpose.


def test_reading_defaults_and_cells(spark):
    payloads = ['{"n":"A1","t":1772410162256,"v":1.5,"r":"612489549322387631","ty":"flow"}',
                '{"n":"A1","t":1772410162256,"v":2,"g":"1,2","r":12,"u":"l/s","c":"3"}',
                '{"n":"A1","t":1772410162256}', '{"n":"A1","t":1.5,"v":1}', '{"n":"A1","t":1772410162256,"v":1,"r":"12x"}']
    rows = sorted(codecs.decoded_readings(topic(spark, payloads)).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == [1, 2, 5]
    assert (rows[0]["sensor_id"], rows[0]["location"], rows[0]["type"], rows[0]["con_value"], rows[0]["grid_cell"]) == \
        ("A1", "UNKNOWN", "flow", -99.0, 612489549322387631)
    assert (rows[1]["grid_cell"], rows[1]["con_value"], rows[1]["unit"]) == (12, -99.0, "l/s")
    assert rows[2]["grid_cell"] == 999


def test_update_decoding_is_strict(spark):
    payloads = ['{ "n" : "Ab-C" , "t" : 100, "p" : "unit", "v" : "cm", "src":"x"}', '{"n":5,"t":100,"p":"unit","v":"cm"}',
                '{"n":"a","t ":100,"p":"unit","v":"cm"}', '{"n":"a","t":100,"p":"unit"}', '{"n":"a","t":100,"p":"unit","v":5}',
                '{"n":"a","t":100,"p":"unit","v":"c']
    rows = sorted(codecs.decoded_updates(topic(spark, payloads)).collect(), key=lambda r: r["seq"])
    assert [(r["seq"], r["sensor_id"]) for r in rows] == [(1, "Ab-C"), (2, "5")]


def test_alert_trailing_comma(spark):
    payloads = ['{"n":"s","t":1000,"v":1.5,"min":1.0,"max":2.0,}', '{"n":"s","t":1000,"v":1.5,"min":1.0}',
                '{"n":"s","t":1000,"v":1.5,"min":1.0,"max":2.0,,}']
    rows = codecs.decoded_alerts(topic(spark, payloads)).collect()
    assert [(r["seq"], r["upper"]) for r in rows] == [(1, 2.0)]


def _alarm_texts(spark, rows):
    df = spark.createDataFrame(rows, "value double, lower double, upper double")
    return [r[0] for r in df.select(AF.alarm_message(F.col("value"), F.col("lower"), F.col("upper"))).collect()]


def test_alarm_text_uses_java_double_format(spark):
    texts = _alarm_texts(spark, [(150.0, 95.0, 115.0), (1e7, 0.0, 1.0), (5.0, 5.0, 5.0), (6.0, 5.0, 5.0), (0.5, 0.0, 1.0)])
    assert texts == ["Value 150.0 outside of confidence interval by 1.75",
                     "Value 1.0E7 outside of confidence interval by 9999999.0",
                     "Value 5.0 outside of confidence interval by NaN",
                     "Value 6.0 outside of confidence interval by Infinity",
                     "Value 0.5 outside of confidence interval by -0.5"]


def test_severity_null_for_zero_width(spark):
    df = spark.createDataFrame([(5.0, 5.0, 5.0), (3.0, 4.0, 6.0)], "value double, lower double, upper double")
    got = [r[0] for r in df.select(AF.severity(F.col("value"), F.col("lower"), F.col("upper"))).collect()]
    assert got == [None, 0.5]


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
ids = st.text(st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ids, st.integers(0, 4_000_000_000_000), finite, ids, finite, st.integers(-2**63, 2**63 - 1)),
                min_size=1, max_size=8))
def test_readings_round_trip(spark, rows):
    data = [(i + 1, n, dt.datetime.fromtimestamp(t / 1000, UTC), v, g, "ty", "u", c, r)
            for i, (n, t, v, g, c, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts timestamp, raw_value double, location string, type string, "
                                     "unit string, con_value double, grid_cell long")
    encoded = codecs.encode_readings(df).withColumn("broker_partition", F.lit(0)).withColumn("arrival_ts", F.current_timestamp())
    back = codecs.decoded_readings(encoded).orderBy("seq").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("seq").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ids, st.integers(0, 4_000_000_000), ids, st.text(max_size=30)), min_size=1, max_size=8))
def test_updates_round_trip(spark, rows):
    data = [(i + 1, n, dt.datetime.fromtimestamp(t, UTC), p, v) for i, (n, t, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts timestamp, parameter string, value string")
    encoded = codecs.encode_updates(df).withColumn("broker_partition", F.lit(0)).withColumn("arrival_ts", F.current_timestamp())
    back = codecs.decoded_updates(encoded).orderBy("seq").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("seq").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ids, st.integers(0, 4_000_000_000_000), finite, finite, finite), min_size=1, max_size=8))
def test_alerts_round_trip(spark, rows):
    data = [(i + 1, n, dt.datetime.fromtimestamp(t / 1000, UTC), v, lo, hi) for i, (n, t, v, lo, hi) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts timestamp, value double, lower double, upper double")
    encoded = codecs.encode_alerts(df).withColumn("broker_partition", F.lit(0)).withColumn("arrival_ts", F.current_timestamp())
    back = codecs.decoded_alerts(encoded).orderBy("seq").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("seq").collect()]
