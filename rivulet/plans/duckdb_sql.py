"""DuckDB statements that state what some queries return, used as their tests.

Each statement runs over the input tables registered as views under their own
names.  They are written for clarity, not speed; the Spark plans are the
product.  Shared steps are kept as common-table-expression prefixes.
"""

# Distinct rich-topic records decoded with defaults (t in epoch milliseconds).
DECODED_RICH_READINGS = r"""
src AS (SELECT DISTINCT seq, payload FROM rich_messages),
obj AS (
  SELECT seq, CAST(payload AS JSON) AS j FROM src
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND NOT regexp_matches(payload, ',\s*[}\]]')
),
typed AS (
  SELECT seq, j,
         json_type(j, '$.n') AS nk, json_type(j, '$.t') AS tk, json_type(j, '$.v') AS vk,
         json_type(j, '$.c') AS ck, json_type(j, '$.r') AS rk
  FROM obj
),
rich AS (
  SELECT seq,
         j->>'$.n' AS sensor_id,
         make_timestamp(TRY_CAST(j->>'$.t' AS BIGINT) * 1000) AS ts,
         CAST(j->>'$.v' AS DOUBLE) AS raw_value,
         coalesce(j->>'$.g', 'UNKNOWN') AS location,
         coalesce(j->>'$.ty', 'UNKNOWN') AS type,
         coalesce(j->>'$.u', 'UNKNOWN') AS unit,
         CASE WHEN ck IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.c' AS DOUBLE) ELSE -99.0 END AS con_value,
         coalesce(CASE WHEN rk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.r' AS BIGINT)
                       WHEN rk = 'VARCHAR' AND regexp_full_match(j->>'$.r', '[+-]?[0-9]+') THEN TRY_CAST(j->>'$.r' AS BIGINT)
                  END, 999) AS grid_cell
  FROM typed
  WHERE nk IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND tk IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) IS NOT NULL AND vk IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
"""

# Moving average per (grid_cell, type) as a recursive fold in (ts, seq) order.
AVERAGED_RICH_READINGS = DECODED_RICH_READINGS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY grid_cell, type ORDER BY ts, seq) AS rn FROM rich
),
fold AS (
  SELECT grid_cell, type, rn, raw_value AS average FROM ranked WHERE rn = 1
  UNION ALL
  SELECT r.grid_cell, r.type, r.rn, f.average + (r.raw_value - f.average) * 0.1
  FROM fold f JOIN ranked r ON r.grid_cell = f.grid_cell AND r.type = f.type AND r.rn = f.rn + 1
),
averaged AS (
  SELECT r.seq, r.sensor_id, r.ts, r.grid_cell, r.type, r.raw_value, f.average
  FROM ranked r JOIN fold f USING (grid_cell, type, rn)
)
"""

NEIGHBORHOOD_EWMA = "WITH RECURSIVE " + AVERAGED_RICH_READINGS + """
SELECT seq, sensor_id, ts, grid_cell, type, raw_value, average FROM averaged
"""

DEVIATING_READINGS = "WITH RECURSIVE " + AVERAGED_RICH_READINGS + """
SELECT *, abs(raw_value - average) AS deviation FROM averaged WHERE abs(raw_value - average) > 10
"""

_PAIRS = AVERAGED_RICH_READINGS + """,
deviating AS (SELECT *, abs(raw_value - average) AS deviation FROM averaged WHERE abs(raw_value - average) > 10),
paired AS (
  SELECT *, lead(seq) OVER w AS second_seq, lead(ts) OVER w AS second_ts, lead(deviation) OVER w AS second_deviation
  FROM deviating WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)
),
pairs AS (
  SELECT * FROM paired WHERE second_seq IS NOT NULL AND second_ts < ts + INTERVAL 15 MINUTE
)
"""

DEVIATION_PAIRS = "WITH RECURSIVE " + _PAIRS + """
SELECT sensor_id, seq AS first_seq, ts AS first_ts, deviation AS first_deviation,
       second_seq, second_ts, second_deviation, second_deviation > deviation AS rising
FROM pairs
"""

NEIGHBOR_JOB = "WITH RECURSIVE " + _PAIRS + """
SELECT seq, sensor_id, ts, raw_value AS value, average - 10 AS lower, average + 10 AS upper
FROM pairs WHERE second_deviation > deviation
"""

ALERTS_WITHOUT_POOLED_CELL = NEIGHBOR_JOB.replace(
    "FROM src)", "FROM src)").replace(
    "SELECT *, row_number() OVER (PARTITION BY grid_cell, type ORDER BY ts, seq) AS rn FROM rich",
    "SELECT *, row_number() OVER (PARTITION BY grid_cell, type ORDER BY ts, seq) AS rn FROM rich WHERE grid_cell <> 999")

SENSOR_ALERT_SUMMARY = "WITH RECURSIVE " + _PAIRS + """,
alerts AS (SELECT seq, sensor_id, ts FROM pairs WHERE second_deviation > deviation),
r AS (SELECT sensor_id, count(*) AS readings FROM averaged GROUP BY sensor_id),
d AS (SELECT sensor_id, count(*) AS deviations, max(deviation) AS max_deviation FROM deviating GROUP BY sensor_id),
a AS (SELECT sensor_id, count(*) AS alerts, min(ts) AS first_alert, max(ts) AS last_alert FROM alerts GROUP BY sensor_id)
SELECT r.sensor_id, r.readings, coalesce(d.deviations, 0) AS deviations, coalesce(a.alerts, 0) AS alerts,
       a.first_alert, a.last_alert, d.max_deviation
FROM r LEFT JOIN d USING (sensor_id) LEFT JOIN a USING (sensor_id)
"""

DECODE_READINGS = "WITH " + DECODED_RICH_READINGS + """
SELECT seq, sensor_id, ts, raw_value, location, type, unit, con_value, grid_cell FROM rich
"""

# ------------------------------------------------------------------ device packets

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PACKET_OUTCOMES = r"""
psrc AS (SELECT DISTINCT seq, payload FROM raw_packets),
pobj AS (
  SELECT seq, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND NOT regexp_matches(payload, ',\s*[}\]]')
              THEN CAST(payload AS JSON) END AS j
  FROM psrc
),
pfmt AS (
  SELECT seq, payload, j,
         CASE WHEN j IS NULL THEN 'invalid'
              WHEN json_type(j, '$.n') IS NOT NULL THEN 'senml'
              WHEN json_type(j, '$.externalDeviceId') IS NOT NULL THEN 'atlas'
              WHEN json_type(j, '$.hardware_serial') IS NOT NULL THEN 'ttn'
              ELSE 'unknown' END AS format
  FROM pobj
),
senml AS (
  SELECT seq, payload, format,
         CASE WHEN json_type(j, '$.n') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(j->>'$.n') END AS sensor_id,
         CASE WHEN json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(TRY_CAST(j->>'$.t' AS BIGINT) * 1000000) END AS ts,
         CASE WHEN json_type(j, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.v' AS DOUBLE)
              WHEN json_type(j, '$.v') = 'VARCHAR' AND regexp_full_match(trim(j->>'$.v'), '""" + _NUMBER + r"""')
              THEN TRY_CAST(trim(j->>'$.v') AS DOUBLE) END AS raw_value
  FROM pfmt WHERE format = 'senml'
),
multi AS (
  SELECT seq, payload, format,
         CASE WHEN format = 'atlas' THEN j->'$.externalDeviceId' ELSE j->'$.hardware_serial' END AS dev,
         j->'$.timestamp' AS stamp,
         CASE WHEN format = 'atlas' THEN j->'$.decoded' ELSE j->'$.payload_fields' END AS chans
  FROM pfmt WHERE format IN ('atlas', 'ttn')
),
multi_typed AS (
  SELECT seq, payload, format, chans,
         CASE WHEN json_type(dev) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(dev->>'$') END AS device,
         CASE WHEN json_type(stamp) = 'VARCHAR' AND regexp_full_match(stamp->>'$', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
              THEN TRY_CAST(left(stamp->>'$', 23) AS TIMESTAMP) END AS ts,
         json_type(chans) = 'OBJECT' AS chans_ok
  FROM multi
),
channels AS (
  SELECT seq, payload, format, device, ts, key AS channel, chans->('$."' || key || '"') AS val
  FROM (SELECT *, unnest(json_keys(chans)) AS key FROM multi_typed
        WHERE device IS NOT NULL AND ts IS NOT NULL AND chans_ok)
  WHERE NOT (format = 'atlas' AND key = 'Interrupt_status')
),
outcomes AS (
  SELECT seq, payload, format, sensor_id, ts, raw_value, NULL AS channel,
         CASE WHEN sensor_id IS NULL OR ts IS NULL OR raw_value IS NULL THEN 'bad_packet' END AS reason
  FROM senml
  UNION ALL
  SELECT seq, payload, format, NULL, NULL, NULL, NULL, 'bad_packet'
  FROM multi_typed WHERE device IS NULL OR ts IS NULL OR NOT coalesce(chans_ok, false)
  UNION ALL
  SELECT seq, payload, format, device || '-' || channel, ts,
         CASE WHEN json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(val->>'$' AS DOUBLE) END,
         channel,
         CASE WHEN json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL ELSE 'bad_channel' END
  FROM channels
  UNION ALL
  SELECT seq, payload, format, NULL, NULL, NULL, NULL,
         CASE WHEN format = 'invalid' THEN 'not_json_object' ELSE 'unknown_format' END
  FROM pfmt WHERE format IN ('invalid', 'unknown')
),
packet_readings AS (
  SELECT DISTINCT seq, sensor_id, ts, raw_value, format FROM outcomes WHERE reason IS NULL
)
"""

VALID_JSON_OBJECTS = "WITH " + PACKET_OUTCOMES + "SELECT seq, payload FROM pfmt WHERE format <> 'invalid'"
DETECT_PACKET_FORMAT = "WITH " + PACKET_OUTCOMES + "SELECT seq, format FROM pfmt"
PARSE_SENML = "WITH " + PACKET_OUTCOMES + "SELECT seq, sensor_id, ts, raw_value FROM packet_readings WHERE format = 'senml'"
PARSE_ATLAS = "WITH " + PACKET_OUTCOMES + "SELECT seq, sensor_id, ts, raw_value FROM packet_readings WHERE format = 'atlas'"
PARSE_TTN = "WITH " + PACKET_OUTCOMES + "SELECT seq, sensor_id, ts, raw_value FROM packet_readings WHERE format = 'ttn'"
PARSE_PACKETS = "WITH " + PACKET_OUTCOMES + "SELECT seq, sensor_id, ts, raw_value, format FROM packet_readings"
REJECTED_PACKETS = "WITH " + PACKET_OUTCOMES + """
SELECT DISTINCT seq, reason, CASE WHEN reason = 'bad_channel' THEN channel END AS channel, payload
FROM outcomes WHERE reason IS NOT NULL
"""

# ------------------------------------------------------------------ updates and alerts

DECODED_UPDATES = r"""
usrc AS (SELECT DISTINCT seq, payload FROM update_messages),
uobj AS (
  SELECT seq, CAST(payload AS JSON) AS j FROM usrc
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND NOT regexp_matches(payload, ',\s*[}\]]')
),
updates AS (
  SELECT seq, j->>'$.n' AS sensor_id, make_timestamp(TRY_CAST(j->>'$.t' AS BIGINT) * 1000000) AS ts,
         j->>'$.p' AS parameter, j->>'$.v' AS value
  FROM uobj
  WHERE json_type(j, '$.n') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) BETWEEN -62135596800 AND 253402300799
    AND json_type(j, '$.p') = 'VARCHAR' AND json_type(j, '$.v') = 'VARCHAR'
)
"""

DECODE_UPDATES = "WITH " + DECODED_UPDATES + "SELECT seq, sensor_id, ts, parameter, value FROM updates"

DECODED_ALERTS = r"""
asrc AS (SELECT DISTINCT seq, regexp_replace(payload, ',\}(\s*)$', '}\1') AS payload FROM alert_messages),
aobj AS (
  SELECT seq, CAST(payload AS JSON) AS j FROM asrc
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND NOT regexp_matches(payload, ',\s*[}\]]')
),
alerts AS (
  SELECT seq, j->>'$.n' AS sensor_id, make_timestamp(TRY_CAST(j->>'$.t' AS BIGINT) * 1000) AS ts,
         CAST(j->>'$.v' AS DOUBLE) AS value, CAST(j->>'$.min' AS DOUBLE) AS lower, CAST(j->>'$.max' AS DOUBLE) AS upper
  FROM aobj
  WHERE json_type(j, '$.n') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) IS NOT NULL
    AND json_type(j, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
"""

DECODE_ALERTS = "WITH " + DECODED_ALERTS + "SELECT seq, sensor_id, ts, value, lower, upper FROM alerts"

ALERT_SEVERITY = "WITH " + DECODED_ALERTS + """
SELECT seq, sensor_id, ts,
       CASE WHEN upper = lower THEN NULL
            WHEN value < lower THEN (lower - value) / (upper - lower)
            ELSE (value - upper) / (upper - lower) END AS severity
FROM alerts
"""

CONSTANT_ENRICH = "WITH " + DECODED_RICH_READINGS + """
SELECT seq, sensor_id, ts, raw_value, 'HERE' AS location, 'WGS_DEV' AS type, unit, raw_value AS con_value, grid_cell FROM rich
"""

# ------------------------------------------------------------------ enrichment

_ATTRS = ["geolocation", "cell", "type", "unit", "conversion"]


def _asof_select(source: str) -> str:
    """Readings joined as-of to the newest (ts, then priority) value of each attribute strictly before them."""
    joins, cols = [], []
    for i, name in enumerate(_ATTRS):
        joins.append(f"ASOF LEFT JOIN (SELECT * FROM {source} WHERE parameter = '{name}') a{i} "
                     f"ON r.sensor_id = a{i}.sensor_id AND r.ts > a{i}.ts")
        cols.append(f"a{i}.value AS {name}")
    return "SELECT r.seq, r.sensor_id, r.ts, r.raw_value, " + ", ".join(cols) + " FROM packet_readings r " + " ".join(joins)


ASOF_VALUES = PACKET_OUTCOMES + "," + DECODED_UPDATES + """,
latest_updates AS (
  SELECT sensor_id, parameter, ts, arg_max(value, seq) AS value FROM updates GROUP BY ALL
),
with_values AS (""" + _asof_select("latest_updates") + ")\n"

ASOF_ATTRIBUTES = "WITH " + ASOF_VALUES + """
SELECT seq, sensor_id, ts, geolocation, cell, type, unit, conversion FROM with_values
"""

def _value_before_reading(arrived: str) -> str:
    """The newest update of each reading and attribute strictly before the reading, among those that ``arrived`` admits."""
    return f"""
  SELECT r.seq, r.sensor_id, u.parameter, max(r.arrival_ts) AS reading_arrival,
         arg_max({{'value': u.value, 'seq': u.seq, 'arrival_ts': u.arrival_ts}}, (u.ts, u.seq)) AS newest
  FROM timed_readings r JOIN timed_updates u ON u.sensor_id = r.sensor_id AND u.ts < r.ts AND {arrived}
  GROUP BY ALL"""


REENRICHMENT_JOB = "WITH " + PACKET_OUTCOMES + "," + DECODED_UPDATES + """,
timed_readings AS (
  SELECT DISTINCT p.seq, p.sensor_id, p.ts, m.arrival_ts FROM packet_readings p JOIN raw_packets m USING (seq)
),
timed_updates AS (
  SELECT DISTINCT u.*, m.arrival_ts FROM updates u JOIN update_messages m USING (seq)
  WHERE u.parameter IN ('geolocation', 'cell', 'type', 'unit', 'conversion')
),
after_all AS (""" + _value_before_reading("true") + """),
on_arrival AS (""" + _value_before_reading("u.arrival_ts <= r.arrival_ts") + """)
SELECT seq, sensor_id, r.ts, parameter, o.newest.value AS old_value, n.newest.value AS new_value, n.newest.seq AS update_seq,
       epoch_us(n.newest.arrival_ts) / 1e6 - epoch_us(n.reading_arrival) / 1e6 AS delay
FROM after_all n LEFT JOIN on_arrival o USING (seq, sensor_id, parameter) JOIN timed_readings r USING (seq, sensor_id)
WHERE o.newest.value IS DISTINCT FROM n.newest.value
"""

LIVE_ENRICHMENT_JOB = "WITH " + PACKET_OUTCOMES + """,
quarantine AS (""" + REJECTED_PACKETS.removeprefix("WITH " + PACKET_OUTCOMES) + """),
written AS (SELECT seq, 1 AS published, 0 AS quarantined FROM packet_readings UNION ALL SELECT seq, 0, 1 FROM quarantine)
SELECT seq, any_value(broker_partition) AS broker_partition, coalesce(any_value(published), 0)::BIGINT AS published,
       coalesce(any_value(quarantined), 0)::BIGINT AS quarantined
FROM raw_packets LEFT JOIN (SELECT seq, sum(published) AS published, sum(quarantined) AS quarantined FROM written GROUP BY seq) USING (seq)
GROUP BY seq
"""

SEED_ATTRIBUTES = "WITH " + PACKET_OUTCOMES + "," + DECODED_UPDATES + r""",
seeds AS (
  SELECT sensor_id, parameter,
         regexp_extract(value, '^([\s\S]*)@([+-]?[0-9]+)$', 1) AS value,
         make_timestamp(TRY_CAST(regexp_extract(value, '^([\s\S]*)@([+-]?[0-9]+)$', 2) AS BIGINT) * 1000) AS ts
  FROM initial_attributes
  WHERE regexp_full_match(value, '[\s\S]*@[+-]?[0-9]+')
),
merged AS (
  SELECT sensor_id, parameter, ts, value, 0 AS priority, seq FROM updates
  UNION ALL
  SELECT sensor_id, parameter, ts, value, 1, 0 FROM seeds WHERE sensor_id IS NOT NULL
),
latest_updates AS (
  SELECT sensor_id, parameter, ts, arg_max(value, (priority, seq)) AS value FROM merged GROUP BY ALL
),
asof_values AS (""" + _asof_select("latest_updates") + """),
global_seeds AS (SELECT parameter, value, ts FROM seeds WHERE sensor_id IS NULL)
SELECT seq, sensor_id, asof_values.ts,
""" + ",\n".join(
    f"       coalesce(asof_values.{n}, (SELECT g.value FROM global_seeds g WHERE g.parameter = '{n}' AND g.ts < asof_values.ts)) AS {n}"
    for n in _ATTRS) + """
FROM asof_values
"""

ATTRIBUTE_VERSIONS = "WITH " + DECODED_UPDATES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, parameter ORDER BY seq DESC) AS rk FROM updates)
SELECT sensor_id, parameter,
       max(ts) FILTER (WHERE rk = 1) AS current_ts, max(value) FILTER (WHERE rk = 1) AS current_value,
       max(ts) FILTER (WHERE rk = 2) AS previous_ts, max(value) FILTER (WHERE rk = 2) AS previous_value
FROM ranked WHERE rk <= 2 GROUP BY sensor_id, parameter
"""

ASOF_TWO_VERSION = "WITH " + PACKET_OUTCOMES + "," + ATTRIBUTE_VERSIONS.replace("WITH ", "", 1).replace(
    "SELECT sensor_id, parameter,\n       max(ts)", ",\nattr_versions AS (SELECT sensor_id, parameter,\n       max(ts)").replace(
    "GROUP BY sensor_id, parameter\n", "GROUP BY sensor_id, parameter)\n") + "SELECT r.seq, r.sensor_id, r.ts, " + ", ".join(
    f"CASE WHEN v{i}.current_ts < r.ts THEN v{i}.current_value WHEN v{i}.previous_ts < r.ts THEN v{i}.previous_value "
    f"ELSE v{i}.current_value END AS {n}" for i, n in enumerate(_ATTRS)) + " FROM packet_readings r " + " ".join(
    f"LEFT JOIN attr_versions v{i} ON v{i}.sensor_id = r.sensor_id AND v{i}.parameter = '{n}'" for i, n in enumerate(_ATTRS))

MERGE_TIMELINE = "WITH " + PACKET_OUTCOMES + "," + DECODED_UPDATES + """
SELECT 'reading' AS side, seq, sensor_id, ts, raw_value, NULL::VARCHAR AS parameter, NULL::VARCHAR AS value FROM packet_readings
UNION ALL
SELECT 'update', seq, sensor_id, ts, NULL::DOUBLE, parameter, value FROM updates
"""

_KNOT = r"\(\s*(" + r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?" + r")\s*,\s*(" + \
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?" + r")\s*\)"

CALIBRATED = ASOF_VALUES + r""",
knotted AS (
  SELECT *, list_transform(regexp_extract_all(conversion, '""" + _KNOT + r"""', 1), lambda x: CAST(x AS DOUBLE)) AS xs,
            list_transform(regexp_extract_all(conversion, '""" + _KNOT + r"""', 2), lambda y: CAST(y AS DOUBLE)) AS ys
  FROM with_values
),
checked AS (
  SELECT *, coalesce(len(xs) >= 2 AND len(list_filter(range(2, len(xs) + 1), lambda i: xs[i] <= xs[i - 1])) = 0, false) AS valid,
         least(greatest(len(list_filter(xs, lambda x: x <= raw_value)), 1), len(xs) - 1) AS i
  FROM knotted
),
calibrated AS (
  SELECT *, CASE WHEN conversion IS NOT NULL AND valid AND raw_value >= xs[1] AND raw_value <= xs[len(xs)]
                 THEN ys[i] + (ys[i + 1] - ys[i]) / (xs[i + 1] - xs[i]) * (raw_value - xs[i]) ELSE -99.0 END AS con_value
  FROM checked
)
"""

CALIBRATED_VALUES = "WITH " + CALIBRATED + """
SELECT seq, sensor_id, ts, raw_value, conversion AS curve, con_value FROM calibrated
"""

APPLY_ATTRIBUTES = "WITH " + CALIBRATED + """
SELECT seq, sensor_id, ts, raw_value, coalesce(geolocation, 'UNKNOWN') AS location, coalesce(type, 'UNKNOWN') AS type,
       coalesce(unit, 'UNKNOWN') AS unit, con_value FROM calibrated
"""

UNCALIBRATED_READINGS = "WITH " + CALIBRATED + """,
flags AS (
  SELECT sensor_id, conversion IS NULL AS no_curve, conversion IS NOT NULL AND NOT valid AS invalid_curve,
         conversion IS NOT NULL AND valid AND (raw_value < xs[1] OR raw_value > xs[len(xs)]) AS out_of_range
  FROM calibrated
)
SELECT sensor_id, count(*) AS readings, sum(no_curve::BIGINT) AS no_curve, sum(invalid_curve::BIGINT) AS invalid_curve,
       sum(out_of_range::BIGINT) AS out_of_range,
       count(*) - sum(no_curve::BIGINT) - sum(invalid_curve::BIGINT) - sum(out_of_range::BIGINT) AS calibrated
FROM flags GROUP BY sensor_id
"""

PARSE_CURVES = "WITH " + DECODED_UPDATES + r""",
conv AS (
  SELECT *, list_transform(regexp_extract_all(value, '""" + _KNOT + r"""', 1), lambda x: CAST(x AS DOUBLE)) AS xs,
            list_transform(regexp_extract_all(value, '""" + _KNOT + r"""', 2), lambda y: CAST(y AS DOUBLE)) AS ys
  FROM updates WHERE parameter = 'conversion'
)
SELECT seq, sensor_id, ts, value, list_transform(range(1, len(xs) + 1), lambda i: {'x': xs[i], 'y': ys[i]}) AS knots,
       coalesce(len(xs) >= 2 AND len(list_filter(range(2, len(xs) + 1), lambda i: xs[i] <= xs[i - 1])) = 0, false) AS valid
FROM conv
"""

# ------------------------------------------------------------------ archive, history, audits

_MEAS = "sensor_id, ts, type, unit, location, raw_value, con_value"

ARCHIVE_MEASUREMENTS = "WITH " + DECODED_RICH_READINGS + """,
firsts AS (SELECT * FROM rich QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq) = 1),
stored AS (SELECT """ + _MEAS + """ FROM stored_measurements)
SELECT """ + _MEAS + """ FROM stored
UNION ALL
SELECT """ + _MEAS + """ FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.sensor_id = f.sensor_id AND s.ts = f.ts)
"""

UPSERT_MEASUREMENTS = "WITH " + DECODED_RICH_READINGS + """,
lasts AS (SELECT * FROM rich QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) = 1)
SELECT """ + _MEAS + """ FROM stored_measurements s WHERE NOT EXISTS (SELECT 1 FROM lasts l WHERE l.sensor_id = s.sensor_id AND l.ts = s.ts)
UNION ALL
SELECT """ + _MEAS + """ FROM lasts
"""

PASSTHROUGH_JOB = UPSERT_MEASUREMENTS.replace(
    "lasts AS (SELECT * FROM rich QUALIFY",
    "stamped AS (SELECT seq, sensor_id, ts, raw_value, 'HERE' AS location, 'WGS_DEV' AS type, unit, raw_value AS con_value FROM rich),\n"
    "lasts AS (SELECT * FROM stamped QUALIFY")

ARCHIVE_PARAMETERS = "WITH " + DECODED_UPDATES + """,
firsts AS (SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY sensor_id, parameter, ts ORDER BY seq) = 1)
SELECT sensor_id, ts, parameter, value FROM stored_parameters
UNION ALL
SELECT sensor_id, ts, parameter, value FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_parameters s WHERE s.sensor_id = f.sensor_id AND s.parameter = f.parameter AND s.ts = f.ts)
"""

FIRST_PER_KEY = "WITH " + DECODED_RICH_READINGS + """
SELECT sensor_id, ts, seq, raw_value, location, type, unit, con_value, grid_cell, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY sensor_id, ts) AS copies,
         row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq) AS rk FROM rich) WHERE rk = 1
"""

CONFLICTING_DUPLICATES = "WITH " + DECODED_RICH_READINGS + """
SELECT sensor_id, ts, count(*) AS copies, count(DISTINCT raw_value) AS "values",
       arg_min(raw_value, seq) AS first_value, arg_max(raw_value, seq) AS last_value
FROM rich GROUP BY sensor_id, ts HAVING count(DISTINCT raw_value) >= 2
"""

SENSOR_HISTORY = """
SELECT sensor_id, ts, rank, type, unit, location, raw_value, con_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS INTEGER) AS rank FROM stored_measurements)
WHERE rank <= 100
"""

ALARM_HISTORY = """
SELECT sensor_id, ts, rank, message FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS INTEGER) AS rank FROM stored_alarms)
WHERE rank <= 100
"""

ATTRIBUTE_HISTORY = """
SELECT sensor_id, parameter, ts, rank, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id, parameter ORDER BY ts DESC) AS INTEGER) AS rank FROM stored_parameters)
WHERE rank <= 10
"""

LATE_READINGS = "WITH " + DECODED_RICH_READINGS.replace(
    "src AS (SELECT DISTINCT seq, payload FROM rich_messages)",
    "src AS (SELECT DISTINCT seq, payload, broker_partition FROM rich_messages)").replace(
    "SELECT seq, CAST(payload AS JSON) AS j FROM src", "SELECT seq, broker_partition, CAST(payload AS JSON) AS j FROM src").replace(
    "SELECT seq, j,\n", "SELECT seq, broker_partition, j,\n").replace(
    "SELECT seq,\n         j->>'$.n' AS sensor_id", "SELECT seq, broker_partition,\n         j->>'$.n' AS sensor_id") + """,
marked AS (
  SELECT seq, broker_partition, sensor_id, ts,
         max(ts) OVER (PARTITION BY broker_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 60 SECOND AS watermark
  FROM rich
)
SELECT seq, broker_partition, sensor_id, ts, watermark, coalesce(ts <= watermark, false) AS late,
       CASE WHEN ts <= watermark THEN epoch_us(watermark - ts) / 1e6 END AS lateness
FROM marked
"""

UNLOCATED_SENSORS = "WITH " + DECODED_RICH_READINGS + """
SELECT sensor_id, count(*) FILTER (WHERE grid_cell = 999) AS readings,
       min(ts) FILTER (WHERE grid_cell = 999) AS first_ts, max(ts) FILTER (WHERE grid_cell = 999) AS last_ts,
       count(*) FILTER (WHERE grid_cell <> 999) AS located
FROM rich GROUP BY sensor_id HAVING count(*) FILTER (WHERE grid_cell = 999) > 0
"""

START_POSITION = "SELECT DISTINCT seq, broker_partition, arrival_ts, payload FROM rich_messages"

# ------------------------------------------------------------------ monitoring metrics
# NaN test: DuckDB's isnan misses some NaN bit patterns, so NaN is "neither finite nor infinite".

SELECT_SERIES = """
SELECT metric, labels, ts, value FROM metric_samples
WHERE metric = 'taskmanager_cpu_load'
  AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 30 MINUTE AND ts <= (SELECT max(ts) FROM metric_samples)
"""

HEAP_USAGE_RATIO = """
WITH h AS (
  SELECT metric, labels['instance'] AS instance, ts, value, CAST(floor(epoch_us(ts) / 15e6) AS BIGINT) AS step
  FROM metric_samples WHERE metric IN ('taskmanager_heap_used', 'taskmanager_heap_committed')
),
per_step AS (
  SELECT instance, step,
         (max({'ts': ts, 'v': value}) FILTER (WHERE metric = 'taskmanager_heap_used')).v AS used,
         (max({'ts': ts, 'v': value}) FILTER (WHERE metric = 'taskmanager_heap_committed')).v AS committed
  FROM h GROUP BY instance, step
),
ratios AS (
  SELECT instance, CASE WHEN (isfinite(used) OR isinf(used)) AND (isfinite(committed) OR isinf(committed)) AND committed <> 0 THEN used / committed END AS ratio
  FROM per_step
)
SELECT instance, count(ratio) AS steps, avg(ratio) AS mean_ratio FROM ratios GROUP BY instance
"""

_SERIES = "array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',')"
_STEP = "make_timestamp(CAST(floor(epoch_us(ts) / 60e6) AS BIGINT) * 60000000)"


def _rates(metrics: list[str]) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"""
s AS (
  SELECT metric, labels, {_SERIES} AS series, ts, value FROM metric_samples
  WHERE metric IN ({names}) AND (isfinite(value) OR isinf(value))
),
d AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN NULL WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w
                 ELSE value END AS delta
  FROM s WINDOW w AS (PARTITION BY metric, series ORDER BY ts, value)
),
r AS (
  SELECT metric, labels, series, ts, sum(delta) OVER f AS total, first_value(delta) OVER f AS first_delta,
         count(*) OVER f AS n, min(ts) OVER f AS first_ts
  FROM d WINDOW f AS (PARTITION BY metric, series ORDER BY ts
                      RANGE BETWEEN INTERVAL '119999999 microseconds' PRECEDING AND CURRENT ROW)
),
rates AS (
  SELECT metric, labels, series, ts,
         CASE WHEN n >= 2 AND epoch_us(ts) - epoch_us(first_ts) > 0
              THEN (total - coalesce(first_delta, 0)) / ((epoch_us(ts) - epoch_us(first_ts)) / 1e6) END AS rate
  FROM r
)
"""


COUNTER_RATE = "WITH " + _rates(["taskmanager_cpu_time", "broker_messages_in_total", "task_records_in_total",
                                 "operator_records_out_total"]) + "SELECT metric, series, ts, rate FROM rates"


def _summed_rates(metric: str, label: str) -> str:
    return "WITH " + _rates([metric]) + f""",
last AS (
  SELECT series, labels['{label}'] AS {label}, {_STEP} AS step, max({{'ts': ts, 'rate': rate}}).rate AS rate
  FROM rates GROUP BY ALL
)
SELECT {label}, step, sum(rate) AS rate FROM last WHERE rate IS NOT NULL GROUP BY {label}, step
"""


THROUGHPUT_BY_TOPIC = _summed_rates("broker_messages_in_total", "topic")
RECORDS_IN_BY_JOB = _summed_rates("task_records_in_total", "job_name")
RECORDS_OUT_BY_OPERATOR = _summed_rates("operator_records_out_total", "operator_name")


def _mean_by_label(metric: str, label: str, out: str, condition: str = "TRUE") -> str:
    return f"""
WITH last AS (
  SELECT {_SERIES} AS series, labels['{label}'] AS {label}, {_STEP} AS step, max({{'ts': ts, 'v': value}}).v AS v
  FROM metric_samples WHERE metric = '{metric}' AND (isfinite(value) OR isinf(value)) AND {condition}
  GROUP BY ALL
)
SELECT {label}, step, avg(v) AS {out} FROM last GROUP BY {label}, step
"""


LATENCY_BY_OPERATOR = _mean_by_label("operator_latency_ms", "operator_id", "latency", "labels['quantile'] = '0.95'")
LATENCY_BY_QUANTILE = _mean_by_label("operator_latency_ms", "quantile", "latency")
BACKPRESSURE_BY_TASK = _mean_by_label("task_backpressured", "task_name", "backpressure")

MISSING_TASKMANAGER_ALERT = """
WITH b AS (SELECT CAST(floor(epoch_us(min(ts)) / 15e6) AS BIGINT) * 15000000 AS t0, epoch_us(max(ts)) AS hi FROM metric_samples),
grid AS (SELECT t0, unnest(range(0, (hi - t0) // 15000000 + 1)) AS k FROM b),
cpu AS (SELECT DISTINCT """ + _SERIES + """ AS series, epoch_us(ts) AS us FROM metric_samples WHERE metric = 'taskmanager_cpu_time'),
counts AS (
  SELECT g.k, g.t0, (SELECT count(DISTINCT c.series) FROM cpu c
                     WHERE c.us > g.t0 + g.k * 15000000 - 60000000 AND c.us <= g.t0 + g.k * 15000000) AS cnt
  FROM grid g
),
lows AS (SELECT k, t0, cnt, k - row_number() OVER (ORDER BY k) AS grp FROM counts WHERE cnt < 2),
runs AS (SELECT min(k) AS k0, max(k) AS k1, min(cnt) AS min_count, any_value(t0) AS t0 FROM lows GROUP BY grp)
SELECT make_timestamp(t0 + k0 * 15000000) AS start, make_timestamp(t0 + k1 * 15000000) AS "end",
       make_timestamp(t0 + k0 * 15000000) + INTERVAL 60 SECOND AS fires_at, CAST(min_count AS BIGINT) AS min_count
FROM runs WHERE (k1 - k0) * 15 >= 60
"""

# ------------------------------------------------------------------ quarantined topic records


def _rejects(topic: str, checks: list[tuple[str, str]]) -> str:
    cases = "\n".join(f"       WHEN NOT coalesce({cond}, false) THEN '{reason}'" for cond, reason in checks)
    return f"""
WITH src AS (SELECT DISTINCT seq, payload FROM {topic}),
o AS (
  SELECT seq, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND NOT regexp_matches(payload, ',\\s*[}}\\]]')
              THEN CAST(payload AS JSON) END AS j
  FROM src
)
SELECT seq, reason, payload FROM (
  SELECT seq, payload, CASE WHEN j IS NULL THEN 'not_json_object'
{cases}
       END AS reason
  FROM o)
WHERE reason IS NOT NULL
"""


_ID_OK = "json_type(j, '$.n') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

REJECTED_READINGS = _rejects("rich_messages", [
    (_ID_OK, "bad_sensor_id"),
    ("json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) BETWEEN -62135596800000 AND 253402300799999",
     "bad_time"),
    (f"json_type(j, '$.v') IN {_NUM}", "bad_value"),
])

REJECTED_UPDATES = _rejects("update_messages", [
    (_ID_OK, "bad_sensor_id"),
    ("json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.t' AS BIGINT) BETWEEN -62135596800 AND 253402300799",
     "bad_time"),
    ("json_type(j, '$.p') = 'VARCHAR'", "bad_parameter"),
    ("json_type(j, '$.v') = 'VARCHAR'", "bad_value"),
])

# ------------------------------------------------------------------ sensors among their neighbours

def _levels(seconds: int) -> str:
    return f"""levels AS (
  SELECT lower(sensor_id) AS sensor_id, grid_cell, type, CAST(floor(epoch_us(ts) / {seconds}e6) AS BIGINT) AS slice, avg(raw_value) AS level
  FROM rich WHERE grid_cell <> 999 GROUP BY ALL
)"""


SENSOR_DRIFT_JOB = "WITH " + DECODED_RICH_READINGS + "," + _levels(3600) + """,
differences AS (
  SELECT a.sensor_id, a.grid_cell, a.type, a.slice, any_value(a.level) - median(b.level) AS difference
  FROM levels a JOIN levels b ON a.grid_cell = b.grid_cell AND a.type = b.type AND a.slice = b.slice AND a.sensor_id <> b.sensor_id
  GROUP BY ALL
),
days AS (
  SELECT sensor_id, grid_cell, type, DATE '1970-01-01' + CAST(floor(slice / 24) AS INTEGER) AS day, count(*) AS hours, median(difference) AS bias
  FROM differences GROUP BY ALL
)
SELECT d.*, d.bias - p.bias AS drift
FROM days d LEFT JOIN days p ON p.sensor_id = d.sensor_id AND p.grid_cell = d.grid_cell AND p.type = d.type AND p.day = d.day - 1
"""

EVENT_RESPONSE_JOB = "WITH " + DECODED_RICH_READINGS + "," + _levels(900) + """,
changes AS (
  SELECT l.*, p.level AS previous_level, l.level - p.level AS change
  FROM levels l JOIN levels p ON p.sensor_id = l.sensor_id AND p.grid_cell = l.grid_cell AND p.type = l.type AND p.slice = l.slice - 1
),
cells AS (SELECT grid_cell, type, slice, median(change) AS cell_change, count(*) AS sensors FROM changes GROUP BY ALL)
SELECT sensor_id, grid_cell, type, make_timestamp(slice * 900000000) AS window_start, previous_level, level, cell_change, sensors
FROM changes JOIN cells USING (grid_cell, type, slice) WHERE abs(change - cell_change) > 10
"""

ATTRIBUTE_EFFECT_JOB = "WITH " + PACKET_OUTCOMES + "," + DECODED_UPDATES + """,
effective AS (SELECT DISTINCT * FROM updates WHERE parameter IN ('geolocation', 'cell', 'type', 'unit', 'conversion')),
readings AS (SELECT DISTINCT seq, sensor_id, ts FROM packet_readings),
governing AS (
  SELECT r.seq AS reading, r.sensor_id, r.ts, u.parameter, arg_max(u.seq, (u.ts, u.seq)) AS seq
  FROM readings r JOIN effective u ON u.sensor_id = r.sensor_id AND u.ts < r.ts GROUP BY ALL
),
effects AS (SELECT seq, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts FROM governing GROUP BY seq)
SELECT u.seq, u.sensor_id, u.ts, u.parameter, coalesce(e.readings, 0) AS readings, e.first_ts, e.last_ts,
       CASE WHEN e.readings > 0 THEN NULL
            WHEN lower(u.sensor_id) NOT IN (SELECT lower(sensor_id) FROM readings) THEN 'unknown_sensor'
            WHEN u.sensor_id NOT IN (SELECT sensor_id FROM readings) THEN 'other_case'
            WHEN NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = u.sensor_id AND r.ts > u.ts) THEN 'no_later_reading'
            ELSE 'superseded' END AS cause
FROM effective u LEFT JOIN effects e USING (seq)
"""
