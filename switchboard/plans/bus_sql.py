"""Expected-result SQL (DuckDB dialect) for the bus-message jobs in :mod:`switchboard.plans.bus`.

Each constant reads a view named ``call_messages`` and computes what the job of
the same name returns, with DuckDB's own JSON functions; tests compare rows.
"""

from switchboard.plans.history_sql import USABLE_CALLS_CTE, _TIME_RE, _ms

_FIELDS = (
    "call_id", "call_group_id", "call_start_time", "call_queue_start_time", "call_queue_end_time",
    "call_handling_start_time", "call_handling_end_time", "call_end_time",
    "department", "customer_id", "product", "call_reason",
)
_TIMES = _FIELDS[2:8]
_TEXTS = _FIELDS[2:]


def _t(f: str) -> str:
    return f"json_type(j, '$.{f}')"


def _verdicts(topic_filter: str) -> str:
    bad_id = " OR ".join(
        f"({_t(f)} IS NOT NULL AND {_t(f)} <> 'NULL' AND NOT coalesce({_t(f)} IN ('BIGINT','UBIGINT')"
        f" AND TRY_CAST(json_extract_string(j, '$.{f}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))"
        for f in ("call_id", "call_group_id")
    )
    bad_text = " OR ".join(f"coalesce({_t(f)} IN ('OBJECT','ARRAY','BOOLEAN'), false)" for f in _TEXTS)
    missing = " OR ".join(f"{_t(f)} IS NULL OR {_t(f)} = 'NULL'" for f in _FIELDS)
    bad_time = " OR ".join(f"{_ms(f'json_extract_string(j, {chr(39)}$.{f}{chr(39)})')} IS NULL" for f in _TIMES)
    fields = ",\n    ".join(
        [f"TRY_CAST(json_extract_string(j, '$.{f}') AS INT) AS {f}" for f in ("call_id", "call_group_id")]
        + [f"json_extract_string(j, '$.{f}') AS {f}" for f in _TEXTS]
    )
    return f"""
m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM call_messages {topic_filter}
),
p AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM m
),
v AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
    CASE
      WHEN value IS NULL OR regexp_matches(value, '^\\s*$') THEN 'empty_message'
      WHEN j IS NULL OR {bad_id} OR {bad_text} THEN 'malformed_record'
      WHEN {missing} THEN 'missing_field'
      WHEN {bad_time} THEN 'bad_timestamp'
    END AS reason,
    {fields}
  FROM p
)"""


MAIN_TOPICS = "WHERE topic IN ('callcentre.calls', 'callcentre.calls.overflow')"
VERDICTS_CTE = _verdicts(MAIN_TOPICS)
ALL_VERDICTS_CTE = _verdicts("")

_ENRICHED = f"""
e AS (
  SELECT *, {_ms('call_end_time')} AS end_ms,
    {_ms('call_end_time')} - {_ms('call_start_time')} AS total_call_duration,
    {_ms('call_queue_end_time')} - {_ms('call_queue_start_time')} AS total_queue_duration,
    {_ms('call_handling_end_time')} - {_ms('call_handling_start_time')} AS total_handling_duration
  FROM v WHERE reason IS NULL
)"""

DECODE_CALLS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT {", ".join(_FIELDS)}, kafka_ts AS arrival_time FROM v WHERE reason IS NULL"""

VALIDATE_CALLS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT topic, kafka_partition, kafka_offset, reason, value FROM v"""

ENRICHED_MESSAGES_SQL = f"""
WITH {VERDICTS_CTE}, {_ENRICHED}
SELECT CAST(call_id AS VARCHAR) AS key,
  to_json({{'call_id': call_id, 'call_end_time': call_end_time, 'call_reason': call_reason,
    'customer_id': customer_id, 'product': product, 'department': department,
    'total_call_duration': total_call_duration, 'total_queue_duration': total_queue_duration,
    'total_handling_duration': total_handling_duration,
    'call_disconnected': CAST(total_handling_duration <= 0 AS INT),
    'repeat_call_counter': 0, 'Anomalous_call': 0}})::VARCHAR AS value
FROM e"""

DUPLICATE_CALL_IDS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT call_id, count(*) AS messages, count(DISTINCT value) AS payloads,
  min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM v WHERE reason IS NULL GROUP BY call_id HAVING count(*) >= 2"""

REJECT_SUMMARY_SQL = f"""
WITH {ALL_VERDICTS_CTE},
h AS (SELECT topic, date_trunc('hour', kafka_ts) AS hour, reason FROM v)
SELECT topic, hour, reason, count(*) AS rejects,
  (SELECT count(*) FROM h h2 WHERE h2.topic = h.topic AND h2.hour = h.hour) AS messages
FROM h WHERE reason IS NOT NULL GROUP BY topic, hour, reason"""

LATE_ARRIVALS_SQL = f"""
WITH {VERDICTS_CTE}, {_ENRICHED}
SELECT topic, kafka_partition, kafka_offset, call_id, call_end_time, kafka_ts AS arrival_time,
  epoch_ms(kafka_ts) - end_ms AS lateness_ms
FROM e WHERE epoch_ms(kafka_ts) - end_ms > 30000"""

ARRIVAL_WINDOWS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT topic, kafka_partition, kafka_offset, call_id,
  (floor(epoch_ms(kafka_ts) / 10000)::BIGINT - r.i) * 10000 AS period_start_time,
  (floor(epoch_ms(kafka_ts) / 10000)::BIGINT - r.i) * 10000 + 60000 AS period_end_time
FROM v CROSS JOIN range(6) AS r(i) WHERE reason IS NULL"""

CALL_HISTORY_MERGE_SQL = f"""
WITH {VERDICTS_CTE},
records AS (
  SELECT {", ".join(_FIELDS)}, arrival_time FROM call_archive
  UNION ALL
  SELECT {", ".join(_FIELDS)}, kafka_ts FROM v WHERE reason IS NULL
)
SELECT {", ".join(_FIELDS)}, min(arrival_time) AS arrival_time FROM records GROUP BY ALL"""

REASON_SURGES_SQL = f"""
WITH {VERDICTS_CTE}, {USABLE_CALLS_CTE},
live AS (
  SELECT epoch_ms(kafka_ts) // 3600000 * 3600000 AS hour_start, call_reason, count(*) AS calls FROM v WHERE reason IS NULL GROUP BY ALL
),
shares AS (SELECT call_reason, count(*) / sum(count(*)) OVER () AS share FROM usable GROUP BY ALL),
e AS (
  SELECT hour_start, call_reason, calls, (sum(calls) OVER (PARTITION BY hour_start) * coalesce(share, 0))::DOUBLE AS expected_calls
  FROM live LEFT JOIN shares USING (call_reason)
)
SELECT *, (calls - expected_calls) / sqrt(greatest(expected_calls, 1)) AS surge_score,
  CAST((calls - expected_calls) / sqrt(greatest(expected_calls, 1)) > 3 AS INT) AS is_surge
FROM e"""

# Repairs made in the text of the message, then judged as any other message.
QUARANTINE_REPAIR_SQL = f"""
WITH {VERDICTS_CTE},
quotes AS (
  SELECT * REPLACE (CASE WHEN contains(value, '"') THEN value ELSE replace(value, chr(39), '"') END AS value) FROM v WHERE reason IS NOT NULL
),
objects AS (
  SELECT * REPLACE (CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' AND json_array_length(value) = 1
    AND json_type(value, '$[0]') = 'OBJECT' THEN regexp_extract(value, '^\\s*\\[(.*)\\]\\s*$', 1, 's') ELSE value END AS value) FROM quotes
),
ids AS (
  SELECT * REPLACE (regexp_replace(value, '"(call_id|call_group_id)"(\\s*:\\s*)"0*([0-9]+)"', '"\\1"\\2\\3', 'g') AS value) FROM objects
),
spaces AS (
  SELECT * REPLACE (regexp_replace(value, '"(call_\\w*time)"(\\s*:\\s*)"(\\d+-\\d+-\\d+)T', '"\\1"\\2"\\3 ', 'g') AS value) FROM ids
),
clear AS (
  SELECT * REPLACE (regexp_replace(value, '"(call_\\w*time)"(\\s*:\\s*)"(\\d+-\\d+-\\d+ \\d+:\\d+:\\d+)"', '"\\1"\\2"\\3.0"', 'g') AS value) FROM spaces
),
again AS (WITH {_verdicts("").replace("FROM call_messages", "FROM clear")}, {_ENRICHED} SELECT * FROM e)
SELECT topic, kafka_partition, kafka_offset, clear.reason, CAST(again.topic IS NOT NULL AS INT) AS repaired,
  again.call_id, again.call_end_time, again.call_reason, again.customer_id, again.product, again.department,
  total_call_duration, total_queue_duration, total_handling_duration,
  CAST(total_handling_duration <= 0 AS INT) AS call_disconnected,
  CASE WHEN again.topic IS NOT NULL THEN 0 END AS repeat_call_counter, CASE WHEN again.topic IS NOT NULL THEN 0 END AS Anomalous_call
FROM clear LEFT JOIN again USING (topic, kafka_partition, kafka_offset)"""
