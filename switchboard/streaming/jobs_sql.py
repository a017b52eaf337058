"""Expected-result SQL (DuckDB dialect) for the final tables of the streaming jobs in
:mod:`switchboard.streaming.jobs`, computed in one batch over the same
messages; tests run the stream to the end of its input and compare rows.
"""

from switchboard.plans.bus_sql import ALL_VERDICTS_CTE, VERDICTS_CTE, _ENRICHED
from switchboard.plans.history_sql import FLAGGED_CTE, LATEST_PRODUCTS_CTE, USABLE_CALLS_CTE

_ARRIVED = f"""{VERDICTS_CTE}, {_ENRICHED},
a AS (
  SELECT e.*, epoch_ms(kafka_ts) AS arr_ms, CAST(total_handling_duration <= 0 AS INT) AS call_disconnected
  FROM e
)"""


def _arrival_windows(size_ms: int = 60_000, slide_ms: int = 10_000, source: str = "a") -> str:
    return f"""
aw AS (
  SELECT s.*, (floor(arr_ms / {slide_ms})::BIGINT - r.i) * {slide_ms} AS period_start_time,
    (floor(arr_ms / {slide_ms})::BIGINT - r.i) * {slide_ms} + {size_ms} AS period_end_time
  FROM {source} s CROSS JOIN range({size_ms // slide_ms}) AS r(i)
)"""


_ENRICHED_SELECT = """call_id, call_end_time, call_reason, customer_id, product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected"""

CALL_MESSAGE_LANDING_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
  topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts AS arrival_time
FROM call_messages WHERE topic IN ('callcentre.calls', 'callcentre.calls.overflow')"""

ENRICHED_CALL_STREAM_SQL = f"""
WITH {_ARRIVED}
SELECT CAST(call_id AS VARCHAR) AS key, {_ENRICHED_SELECT}, 0 AS repeat_call_counter, 0 AS Anomalous_call
FROM a"""

ENRICHED_CALL_UPSERT_SQL = f"""
WITH {_ARRIVED}
SELECT {_ENRICHED_SELECT}, 0 AS repeat_call_counter, 0 AS Anomalous_call, kafka_ts AS arrival_time
FROM a
QUALIFY row_number() OVER (PARTITION BY call_id
  ORDER BY kafka_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1"""

PRODUCT_JOIN_STREAM_SQL = f"""
WITH {_ARRIVED}, {LATEST_PRODUCTS_CTE}
SELECT call_id, call_end_time, call_reason, customer_id, a.product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  0 AS repeat_call_counter, 0 AS Anomalous_call, p.product_name, p.product_line, p.brand, p.unit_price
FROM a LEFT JOIN latest_products p ON a.product = p.product"""

_STREAM_FLAGS = f"""
{USABLE_CALLS_CTE}, {FLAGGED_CTE}, {_ARRIVED},
af AS (
  SELECT a.*, CAST(total_call_duration < 0 OR total_queue_duration < 0 OR total_handling_duration < 0
      OR total_queue_duration + total_handling_duration > total_call_duration
      OR coalesce(total_call_duration > b.m + 3 * b.s, false) AS INT) AS Anomalous_call
  FROM a LEFT JOIN baseline b USING (department)
)"""

ANOMALY_FLAG_STREAM_SQL = f"""
WITH {_STREAM_FLAGS}
SELECT {_ENRICHED_SELECT}, 0 AS repeat_call_counter, Anomalous_call FROM af"""

WINDOW_ANOMALY_STREAM_SQL = f"""
WITH {_STREAM_FLAGS}, {_arrival_windows(source="af")}
SELECT period_start_time, period_end_time, count(*) AS total_calls,
  CAST(sum(Anomalous_call) AS BIGINT) AS total_anamolus_calls
FROM aw GROUP BY ALL"""

REPEAT_COUNTER_STREAM_SQL = f"""
WITH {_ARRIVED}
SELECT call_id, call_end_time, call_reason, customer_id, product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  CAST((SELECT count(*) FROM a b WHERE b.customer_id = a.customer_id
     AND b.end_ms >= a.end_ms - 60000 AND b.end_ms < a.end_ms
     AND (b.kafka_ts, b.topic, b.kafka_partition, b.kafka_offset)
       < (a.kafka_ts, a.topic, a.kafka_partition, a.kafka_offset)) AS INT) AS repeat_call_counter,
  0 AS Anomalous_call
FROM a"""


def _metrics(size_ms: int) -> str:
    return f"""
WITH {_ARRIVED}, {_arrival_windows(size_ms)},
pc AS (
  SELECT period_start_time, period_end_time, customer_id, sum(total_call_duration) AS d_call,
    sum(total_queue_duration) AS d_queue, sum(total_handling_duration) AS d_handling,
    sum(call_disconnected) AS disc, count(*) AS n
  FROM aw GROUP BY ALL
)
SELECT period_start_time, period_end_time,
  CAST(sum(d_call) AS BIGINT) AS total_call_duration, CAST(sum(d_queue) AS BIGINT) AS total_queue_duration,
  CAST(sum(d_handling) AS BIGINT) AS total_handling_duration, CAST(sum(disc) AS BIGINT) AS call_disconnected,
  CAST(sum(n) AS BIGINT) AS total_calls, CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS indRepeatCustomers,
  CAST(0 AS BIGINT) AS total_anamolus_calls
FROM pc GROUP BY ALL"""


WINDOW_METRICS_STREAM_SQL = _metrics(60_000)
TEN_MINUTE_METRICS_STREAM_SQL = _metrics(600_000)

REPEAT_CUSTOMERS_STREAM_SQL = f"""
WITH {_ARRIVED}, {_arrival_windows()}
SELECT period_start_time, period_end_time, customer_id,
  CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration,
  CAST(sum(total_queue_duration) AS BIGINT) AS total_queue_duration,
  CAST(sum(total_handling_duration) AS BIGINT) AS total_handling_duration,
  CAST(sum(call_disconnected) AS BIGINT) AS call_disconnected, count(*) AS total_calls,
  CAST(count(*) >= 5 AS INT) AS indRepeatCustomers
FROM aw GROUP BY ALL"""

REASON_COUNTS_STREAM_SQL = f"""
WITH {_ARRIVED}, {_arrival_windows()}
SELECT period_start_time, period_end_time, call_reason, count(*) AS total_calls FROM aw GROUP BY ALL"""

TOP_REASON_STREAM_SQL = f"""
WITH {_ARRIVED}, {_arrival_windows()},
c AS (SELECT period_start_time, period_end_time, call_reason, count(*) AS total_calls FROM aw GROUP BY ALL)
SELECT period_start_time, period_end_time, call_reason, total_calls,
  CAST(row_number() OVER (PARTITION BY period_start_time ORDER BY total_calls DESC, call_reason) AS INT) AS rank
FROM c QUALIFY rank <= 5"""

WINDOW_AVERAGES_STREAM_SQL = f"""
WITH {_ARRIVED}, {_arrival_windows()}
SELECT period_start_time, period_end_time, count(*) AS total_calls,
  sum(total_call_duration) / count(*) AS avg_call_duration,
  sum(total_queue_duration) / count(*) AS avg_queue_duration,
  sum(total_handling_duration) / count(*) AS avg_handling_duration
FROM aw GROUP BY ALL"""

DASHBOARD_FEED_STREAM_SQL = f"""
WITH {_ARRIVED}, {_arrival_windows()},
pc AS (
  SELECT period_start_time, period_end_time, customer_id, sum(total_call_duration) AS d_call,
    sum(total_queue_duration) AS d_queue, sum(total_handling_duration) AS d_handling,
    sum(call_disconnected) AS disc, count(*) AS n
  FROM aw GROUP BY ALL
),
wm AS (
  SELECT period_start_time, period_end_time, CAST(sum(n) AS BIGINT) AS total_calls,
    CAST(sum(disc) AS BIGINT) AS call_disconnected,
    CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS indRepeatCustomers,
    sum(d_call) / sum(n) AS avg_call_duration, sum(d_queue) / sum(n) AS avg_queue_duration,
    sum(d_handling) / sum(n) AS avg_handling_duration
  FROM pc GROUP BY ALL
),
c AS (SELECT period_start_time, call_reason, count(*) AS reason_calls FROM aw GROUP BY ALL),
t AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period_start_time
    ORDER BY reason_calls DESC, call_reason) AS INT) AS rank
  FROM c QUALIFY rank <= 5
)
SELECT wm.period_start_time, wm.period_end_time, t.rank, t.call_reason, t.reason_calls, wm.total_calls,
  wm.call_disconnected, wm.indRepeatCustomers, wm.avg_call_duration, wm.avg_queue_duration,
  wm.avg_handling_duration
FROM t JOIN wm USING (period_start_time)"""

REJECT_MONITOR_STREAM_SQL = f"""
WITH {ALL_VERDICTS_CTE},
mm AS (SELECT topic, date_trunc('minute', kafka_ts) AS minute_start, reason FROM v)
SELECT topic, minute_start, reason, count(*) AS rejects,
  (SELECT count(*) FROM mm m2 WHERE m2.topic = mm.topic AND m2.minute_start = mm.minute_start) AS messages
FROM mm WHERE reason IS NOT NULL GROUP BY topic, minute_start, reason"""

# Window metrics by call end time over the valid messages; the event-time
# stream emits a subset of these windows (those its watermark has closed).
EVENT_TIME_METRICS_SQL = f"""
WITH {VERDICTS_CTE}, {_ENRICHED},
a AS (SELECT e.*, CAST(total_handling_duration <= 0 AS INT) AS call_disconnected FROM e),
aw AS (
  SELECT a.*, (floor(end_ms / 10000)::BIGINT - r.i) * 10000 AS period_start_time,
    (floor(end_ms / 10000)::BIGINT - r.i) * 10000 + 60000 AS period_end_time
  FROM a CROSS JOIN range(6) AS r(i)
),
pc AS (
  SELECT period_start_time, period_end_time, customer_id, sum(total_call_duration) AS d_call,
    sum(total_queue_duration) AS d_queue, sum(total_handling_duration) AS d_handling,
    sum(call_disconnected) AS disc, count(*) AS n
  FROM aw GROUP BY ALL
)
SELECT period_start_time, period_end_time,
  CAST(sum(d_call) AS BIGINT) AS total_call_duration, CAST(sum(d_queue) AS BIGINT) AS total_queue_duration,
  CAST(sum(d_handling) AS BIGINT) AS total_handling_duration, CAST(sum(disc) AS BIGINT) AS call_disconnected,
  CAST(sum(n) AS BIGINT) AS total_calls, CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS indRepeatCustomers,
  CAST(0 AS BIGINT) AS total_anamolus_calls
FROM pc GROUP BY ALL"""
