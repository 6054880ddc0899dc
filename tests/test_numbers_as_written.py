"""Ids and texts that a record gives as JSON numbers keep every character they are written with."""

import pytest
from conftest import topic

from rivulet.operators import codecs, packets

NUMBERS = ["12.50", "1e3", "-0", "12345678901234567890.10", "-1.50E-2"]


def _around(number, rest):
    """The number under "n", beside members made up to look like it: nested, inside a text, and escaped."""
    return [f'{{"x": {{"n": 1}}, "n": {number}, {rest}}}', f'{{"x": "\\"n\\": 3, \\\\", "y": [{{"n": 4}}], {rest}, "\\u006e" :{number} }}']


def _ids(rows, column="sensor_id"):
    return [row[column] for row in rows.orderBy("seq").collect()]


@pytest.mark.parametrize(("decode", "rest"), [
    (codecs.decode_readings, '"t": 1772409600000, "v": 2.0'),
    (codecs.decode_updates, '"t": 1772409600, "p": "type", "v": "level"'),
    (codecs.decode_alerts, '"t": 1772409600000, "v": 2.0, "min": 1, "max": 3'),
])
def test_decoders(spark, decode, rest):
    records = topic(spark, [text for number in NUMBERS for text in _around(number, rest)])
    assert _ids(codecs.good(decode(records))) == [number for number in NUMBERS for _ in range(2)]


def test_packets(spark):
    records = topic(spark, [text for number in NUMBERS for text in _around(number, '"t": 1772409600, "v": 2.0')])
    assert _ids(packets.parse_packets(records)) == [number.lower() for number in NUMBERS for _ in range(2)]
    device = topic(spark, ['{"externalDeviceId": 7.10, "timestamp": "2026-03-02T00:00:00.000Z", "decoded": {"lvl": 1}}'])
    assert _ids(packets.parse_packets(device)) == ["7.10-lvl"]


def test_update_view(spark, tmp_path):
    from rivulet.plans import streams

    topic(spark, ['{"n": 12.50, "t": 1, "p": 1e3, "v": -0}', '{"n": true, "t": 1.5, "p": "a", "v": {"v": 1}}']).write.parquet(f"{tmp_path}/update_messages.parquet")
    rows = streams.update_stream_copy(spark, str(tmp_path)).orderBy("seq").collect()
    assert [tuple(row)[1:] for row in rows] == [("12.50", 1, "1e3", "-0"), (None, None, "a", None)]
