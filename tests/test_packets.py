import datetime as dt

from conftest import topic

from rivulet.operators import packets

T = '"2024-01-01T00:00:00.250Z"'

# All payloads in this module are made up for the tests; some are malformed on purpose.
BASE = dt.datetime(2024, 1, 1)


def _readings(spark, payloads):
    rows = packets.parse_packets(topic(spark, payloads)).collect()
    return sorted((r["sensor_id"], r["ts"], r["raw_value"]) for r in rows)


def _rejects(spark, payloads):
    rows = packets.rejected_packets(packets.parse_all(topic(spark, payloads))).collect()
    return sorted((r["seq"], r["reason"], r["channel"]) for r in rows)


def test_senml_numeric_id_and_quoted_value(spark):
    got = _readings(spark, ['{"n":"AB1","t":1704067200,"v":1.5}', '{"n":7,"t":1704067200,"v":"2.5"}'])
    assert got == [("7", BASE, 2.5), ("ab1", BASE, 1.5)]


def test_atlas_skips_interrupt_status_and_keeps_channel_case(spark):
    got = _readings(spark, ['{"externalDeviceId":"D1","timestamp":' + T + ',"decoded":{"Temp":4,"Interrupt_status":1}}'])
    assert got == [("d1-Temp", BASE + dt.timedelta(milliseconds=250), 4.0)]


def test_ttn_keeps_every_field(spark):
    got = _readings(spark, ['{"hardware_serial":"FF","timestamp":' + T + ',"payload_fields":{"lvl":3,"Interrupt_status":1}}'])
    assert [g[0] for g in got] == ["ff-Interrupt_status", "ff-lvl"]


def test_bad_channel_is_quarantined_alone(spark):
    payload = '{"hardware_serial":"FF","timestamp":' + T + ',"payload_fields":{"a":1,"b":true,"c":3}}'
    assert [g[0] for g in _readings(spark, [payload])] == ["ff-a", "ff-c"]
    assert _rejects(spark, [payload]) == [(1, "bad_channel", "b")]


def test_first_key_wins_and_rejects(spark):
    payloads = ['{"n":"x","t":1,"v":1,"hardware_serial":"FF"}', '{"n":1,"t ":1704067200,"v":0.5}', '{"foo":1}', "[1]", "{bad",
                '{"externalDeviceId":"D1","timestamp":"2024-01-01T00:00:00Z","decoded":{"a":1}}']
    assert [g[0] for g in _readings(spark, payloads)] == ["x"]
    assert _rejects(spark, payloads) == [(2, "bad_packet", None), (3, "unknown_format", None), (4, "not_json_object", None),
                                         (5, "not_json_object", None), (6, "bad_packet", None)]


def test_formats(spark):
    payloads = ['{"n":"a","t":1,"v":1}', '{"externalDeviceId":"x"}', '{"hardware_serial":"y"}', '{"deviceId":"z"}', "[]"]
    rows = packets.detect_packet_format(topic(spark, payloads)).collect()
    assert sorted((r["seq"], r["format"]) for r in rows) == [(1, "senml"), (2, "atlas"), (3, "ttn"), (4, "unknown"), (5, "invalid")]


def test_repeated_channel_last_member_wins(spark):
    payload = '{"hardware_serial":"FF","timestamp":' + T + ',"payload_fields":{"a":1,"a":2}}'
    assert _readings(spark, [payload]) == [("ff-a", BASE + dt.timedelta(milliseconds=250), 2.0)]


def test_copies_of_a_record_count_once(spark):
    rows = topic(spark, ['{"n":"a","t":1,"v":1}'])
    doubled = rows.unionByName(rows)
    assert packets.parse_packets(doubled).count() == 1
