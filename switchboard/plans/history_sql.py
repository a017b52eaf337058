"""Expected-result SQL (DuckDB dialect) for the call-history jobs in :mod:`switchboard.plans.history`.

Each constant computes, over a view named ``call_archive``, what the job of the
same name returns; tests run both and compare rows. The SQL is written
independently of the Spark code: times are parsed with ``strptime``, windows are
enumerated with a ``range`` join, and ranks come from SQL window functions.
"""

# Epoch milliseconds of a call time text under the millisecond-count reading.
_TIME_RE = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]+)Z?$'"


def _ms(col: str) -> str:
    return (
        f"(epoch_ms(try_strptime(regexp_extract({col}, {_TIME_RE}, 1), '%Y-%m-%d %H:%M:%S'))"
        f" + try_cast(nullif(regexp_extract({col}, {_TIME_RE}, 2), '') AS BIGINT))"
    )


USABLE_CALLS_CTE = f"""
parsed AS (
  SELECT *,
    {_ms('call_start_time')} AS start_ms,
    {_ms('call_queue_start_time')} AS queue_start_ms,
    {_ms('call_queue_end_time')} AS queue_end_ms,
    {_ms('call_handling_start_time')} AS handling_start_ms,
    {_ms('call_handling_end_time')} AS handling_end_ms,
    {_ms('call_end_time')} AS end_ms
  FROM call_archive
),
usable AS (
  SELECT call_id, call_end_time, call_reason, customer_id, product, department, end_ms,
    end_ms - start_ms AS total_call_duration,
    queue_end_ms - queue_start_ms AS total_queue_duration,
    handling_end_ms - handling_start_ms AS total_handling_duration,
    CAST(handling_end_ms - handling_start_ms <= 0 AS INT) AS call_disconnected
  FROM parsed
  WHERE call_id IS NOT NULL AND call_group_id IS NOT NULL AND call_start_time IS NOT NULL
    AND call_queue_start_time IS NOT NULL AND call_queue_end_time IS NOT NULL
    AND call_handling_start_time IS NOT NULL AND call_handling_end_time IS NOT NULL
    AND call_end_time IS NOT NULL AND department IS NOT NULL AND customer_id IS NOT NULL
    AND product IS NOT NULL AND call_reason IS NOT NULL
    AND start_ms IS NOT NULL AND queue_start_ms IS NOT NULL AND queue_end_ms IS NOT NULL
    AND handling_start_ms IS NOT NULL AND handling_end_ms IS NOT NULL AND end_ms IS NOT NULL
)"""


# Anomaly flags: impossible timeline, or longer than the department mean plus 3 population deviations.
FLAGGED_CTE = """
baseline AS (
  SELECT department, avg(total_call_duration) AS m, stddev_pop(total_call_duration) AS s
  FROM usable GROUP BY department
),
flagged AS (
  SELECT u.*, CAST(total_call_duration < 0 OR total_queue_duration < 0 OR total_handling_duration < 0
      OR total_queue_duration + total_handling_duration > total_call_duration
      OR coalesce(total_call_duration > m + 3 * s, false) AS INT) AS Anomalous_call
  FROM usable u LEFT JOIN baseline b USING (department)
)"""


def _windowed(size_ms: int = 60_000, slide_ms: int = 10_000, source: str = "usable") -> str:
    n = size_ms // slide_ms
    return f"""
windowed AS (
  SELECT u.*, (floor(end_ms / {slide_ms})::BIGINT - r.i) * {slide_ms} AS period_start_time,
         (floor(end_ms / {slide_ms})::BIGINT - r.i) * {slide_ms} + {size_ms} AS period_end_time
  FROM {source} u CROSS JOIN range({n}) AS r(i)
)"""


WINDOWED_CTE = _windowed()

ENRICH_CALLS_SQL = f"""
WITH {USABLE_CALLS_CTE}
SELECT call_id, call_end_time, call_reason, customer_id, product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  0 AS repeat_call_counter, 0 AS Anomalous_call
FROM usable"""

CALL_DURATIONS_SQL = f"""
WITH {USABLE_CALLS_CTE}
SELECT call_id, customer_id, department, total_call_duration, total_queue_duration, total_handling_duration
FROM usable"""

FLAG_DISCONNECTED_SQL = f"""
WITH {USABLE_CALLS_CTE}
SELECT call_id, total_handling_duration, call_disconnected FROM usable"""

EVENT_TIME_WINDOWS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE}
SELECT call_id, customer_id, call_end_time, period_start_time, period_end_time FROM windowed"""

CUSTOMER_WINDOW_TOTALS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE}
SELECT period_start_time, period_end_time, customer_id,
  CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration,
  CAST(sum(total_queue_duration) AS BIGINT) AS total_queue_duration,
  CAST(sum(total_handling_duration) AS BIGINT) AS total_handling_duration,
  CAST(sum(call_disconnected) AS BIGINT) AS call_disconnected,
  count(*) AS total_calls
FROM windowed GROUP BY ALL"""

REPEAT_CUSTOMERS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE}
SELECT period_start_time, period_end_time, customer_id, count(*) AS total_calls,
  CAST(count(*) >= 5 AS INT) AS indRepeatCustomers
FROM windowed GROUP BY ALL"""


def _window_metrics_sql(windowed_cte: str, by: str = "", anomalies: bool = False) -> str:
    by_sel = f"{by}, " if by else ""
    ctes = f"{USABLE_CALLS_CTE}, {FLAGGED_CTE}" if anomalies else USABLE_CALLS_CTE
    anomalous = "sum(Anomalous_call)" if anomalies else "0"
    return f"""
WITH {ctes}, {windowed_cte},
per_customer AS (
  SELECT period_start_time, period_end_time, {by_sel}customer_id,
    sum(total_call_duration) AS d_call, sum(total_queue_duration) AS d_queue,
    sum(total_handling_duration) AS d_handling, sum(call_disconnected) AS disc, count(*) AS n,
    {anomalous} AS anomalous
  FROM windowed GROUP BY ALL
)
SELECT period_start_time, period_end_time, {by_sel}
  CAST(sum(d_call) AS BIGINT) AS total_call_duration,
  CAST(sum(d_queue) AS BIGINT) AS total_queue_duration,
  CAST(sum(d_handling) AS BIGINT) AS total_handling_duration,
  CAST(sum(disc) AS BIGINT) AS call_disconnected,
  CAST(sum(n) AS BIGINT) AS total_calls,
  CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS indRepeatCustomers,
  CAST(sum(anomalous) AS BIGINT) AS total_anamolus_calls
FROM per_customer GROUP BY ALL"""


WINDOW_METRICS_SQL = _window_metrics_sql(WINDOWED_CTE)
TEN_MINUTE_WINDOW_METRICS_SQL = _window_metrics_sql(_windowed(600_000, 10_000))
WINDOW_METRICS_BY_DEPARTMENT_SQL = _window_metrics_sql(WINDOWED_CTE, by="department")

WINDOW_AVERAGES_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE}
SELECT period_start_time, period_end_time, count(*) AS total_calls,
  sum(total_call_duration) / count(*) AS avg_call_duration,
  sum(total_queue_duration) / count(*) AS avg_queue_duration,
  sum(total_handling_duration) / count(*) AS avg_handling_duration
FROM windowed GROUP BY ALL"""

REASON_COUNTS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE}
SELECT period_start_time, period_end_time, call_reason, count(*) AS total_calls
FROM windowed GROUP BY ALL"""

TOP_CALL_REASONS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE},
counts AS (
  SELECT period_start_time, period_end_time, call_reason, count(*) AS total_calls
  FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period_start_time
      ORDER BY total_calls DESC, call_reason ASC) AS INT) AS rank
  FROM counts
)
SELECT period_start_time, period_end_time, call_reason, total_calls, rank FROM ranked WHERE rank <= 5"""

REASON_SHARE_BY_WINDOW_SQL = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE},
counts AS (
  SELECT period_start_time, period_end_time, call_reason, count(*) AS reason_calls
  FROM windowed GROUP BY ALL
)
SELECT period_start_time, period_end_time, call_reason, reason_calls,
  CAST(sum(reason_calls) OVER (PARTITION BY period_start_time) AS BIGINT) AS total_calls,
  reason_calls / sum(reason_calls) OVER (PARTITION BY period_start_time) AS share
FROM counts"""

DEPARTMENT_TOP_REASONS_SQL = f"""
WITH {USABLE_CALLS_CTE},
counts AS (
  SELECT department, CAST(make_timestamp(end_ms * 1000) AS DATE) AS day, call_reason,
    count(*) AS total_calls
  FROM usable GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department, day
      ORDER BY total_calls DESC, call_reason ASC) AS INT) AS rank
  FROM counts
)
SELECT department, day, call_reason, total_calls, rank FROM ranked WHERE rank <= 5"""

LEGACY_FRACTION_DURATIONS_SQL = f"""
WITH t AS (
  SELECT call_id, call_start_time, call_end_time,
    {_ms('call_start_time')} AS s_ms, {_ms('call_end_time')} AS e_ms,
    epoch_ms(try_strptime(regexp_extract(call_start_time, {_TIME_RE}, 1), '%Y-%m-%d %H:%M:%S'))
      * 1000 + CASE WHEN length(regexp_extract(call_start_time, {_TIME_RE}, 2)) BETWEEN 1 AND 6
        THEN CAST(rpad(regexp_extract(call_start_time, {_TIME_RE}, 2), 6, '0') AS BIGINT) END AS s_us,
    epoch_ms(try_strptime(regexp_extract(call_end_time, {_TIME_RE}, 1), '%Y-%m-%d %H:%M:%S'))
      * 1000 + CASE WHEN length(regexp_extract(call_end_time, {_TIME_RE}, 2)) BETWEEN 1 AND 6
        THEN CAST(rpad(regexp_extract(call_end_time, {_TIME_RE}, 2), 6, '0') AS BIGINT) END AS e_us
  FROM call_archive
)
SELECT call_id, call_start_time, call_end_time, e_ms - s_ms AS duration_millis,
  floor(e_us / 1000)::BIGINT - floor(s_us / 1000)::BIGINT AS duration_decimal
FROM t
WHERE s_ms IS NOT NULL AND e_ms IS NOT NULL AND s_us IS NOT NULL AND e_us IS NOT NULL
  AND e_ms - s_ms <> floor(e_us / 1000)::BIGINT - floor(s_us / 1000)::BIGINT"""


def _instant(col: str) -> str:
    return f"make_timestamp({_ms(col)} * 1000)"


PARSE_CALL_TIMES_SQL = f"""
SELECT call_id,
  {_instant('call_start_time')} AS start_ts,
  {_instant('call_queue_start_time')} AS queue_start_ts,
  {_instant('call_queue_end_time')} AS queue_end_ts,
  {_instant('call_handling_start_time')} AS handling_start_ts,
  {_instant('call_handling_end_time')} AS handling_end_ts,
  {_instant('call_end_time')} AS end_ts
FROM call_archive"""


REPEAT_CALL_COUNTER_SQL = f"""
WITH {USABLE_CALLS_CTE}
SELECT call_id, customer_id, call_end_time,
  CAST(count(*) OVER (PARTITION BY customer_id ORDER BY end_ms
    RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING) AS INT) AS repeat_call_counter
FROM usable"""

DEPARTMENT_BASELINE_SQL = f"""
WITH {USABLE_CALLS_CTE}
SELECT department, count(*) AS calls, avg(total_call_duration) AS mean_call_duration,
  stddev_pop(total_call_duration) AS std_call_duration
FROM usable GROUP BY department"""

ANOMALOUS_CALLS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {FLAGGED_CTE}
SELECT call_id, call_end_time, call_reason, customer_id, product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  0 AS repeat_call_counter, Anomalous_call
FROM flagged"""

WINDOW_ANOMALY_COUNTS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {FLAGGED_CTE}, {_windowed(source="flagged")}
SELECT period_start_time, period_end_time, count(*) AS total_calls,
  CAST(sum(Anomalous_call) AS BIGINT) AS total_anamolus_calls
FROM windowed GROUP BY ALL"""

WINDOW_METRICS_FULL_SQL = _window_metrics_sql(_windowed(source="flagged"), anomalies=True)

FULL_ENRICHED_CALLS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {FLAGGED_CTE}
SELECT call_id, call_end_time, call_reason, customer_id, product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  CAST(count(*) OVER (PARTITION BY customer_id ORDER BY end_ms
    RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING) AS INT) AS repeat_call_counter,
  Anomalous_call
FROM flagged"""

REPEAT_CUSTOMER_CALLS_SQL = f"""
WITH {USABLE_CALLS_CTE},
numbered AS (SELECT *, row_number() OVER () AS rid FROM usable),
{_windowed(source="numbered")},
counts AS (SELECT period_start_time, customer_id, count(*) AS n FROM windowed GROUP BY ALL)
SELECT any_value(w.call_id) AS call_id, any_value(w.customer_id) AS customer_id,
  any_value(w.call_end_time) AS call_end_time, max(c.n) AS max_window_calls
FROM windowed w JOIN counts c USING (period_start_time, customer_id)
GROUP BY w.rid HAVING max(c.n) >= 5"""

_DASHBOARD_BODY = f"""
WITH {USABLE_CALLS_CTE}, {WINDOWED_CTE},
per_customer AS (
  SELECT period_start_time, period_end_time, customer_id, sum(total_call_duration) AS d_call,
    sum(total_queue_duration) AS d_queue, sum(total_handling_duration) AS d_handling,
    sum(call_disconnected) AS disc, count(*) AS n
  FROM windowed GROUP BY ALL
),
m AS (
  SELECT period_start_time, period_end_time, CAST(sum(n) AS BIGINT) AS total_calls,
    CAST(sum(disc) AS BIGINT) AS call_disconnected,
    CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS indRepeatCustomers,
    sum(d_call) / sum(n) AS avg_call_duration, sum(d_queue) / sum(n) AS avg_queue_duration,
    sum(d_handling) / sum(n) AS avg_handling_duration
  FROM per_customer GROUP BY ALL
),
counts AS (
  SELECT period_start_time, call_reason, count(*) AS reason_calls FROM windowed GROUP BY ALL
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period_start_time
      ORDER BY reason_calls DESC, call_reason) AS INT) AS rank
  FROM counts QUALIFY rank <= 5
),
dash AS (
  SELECT m.period_start_time, m.period_end_time, top.rank, top.call_reason, top.reason_calls,
    m.total_calls, m.call_disconnected, m.indRepeatCustomers,
    m.avg_call_duration, m.avg_queue_duration, m.avg_handling_duration
  FROM top JOIN m USING (period_start_time)
)"""

DASHBOARD_ROWS_SQL = _DASHBOARD_BODY + "\nSELECT * FROM dash"

LATEST_DASHBOARD_WINDOW_SQL = (
    _DASHBOARD_BODY + "\nSELECT * FROM dash WHERE period_start_time = (SELECT max(period_start_time) FROM dash)"
)

APPROX_FREQUENT_REASONS_SQL = f"""
WITH {USABLE_CALLS_CTE},
c AS (
  SELECT CAST(make_timestamp(end_ms * 1000) AS DATE) AS day, call_reason, count(*) AS approx_count
  FROM usable GROUP BY ALL
),
d AS (SELECT *, CAST(sum(approx_count) OVER (PARTITION BY day) AS BIGINT) AS calls FROM c)
SELECT day, call_reason, calls, approx_count FROM d WHERE approx_count >= 0.01 * calls"""

# The product file reduced to one row per code: exact copies once, then the latest row.
LATEST_PRODUCTS_CTE = """
distinct_products AS (SELECT DISTINCT * FROM products),
latest_products AS (
  SELECT * FROM distinct_products
  QUALIFY updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY product)
)"""

JOIN_PRODUCTS_SQL = f"""
WITH {USABLE_CALLS_CTE}, {LATEST_PRODUCTS_CTE}
SELECT call_id, call_end_time, call_reason, customer_id, u.product, department,
  total_call_duration, total_queue_duration, total_handling_duration, call_disconnected,
  0 AS repeat_call_counter, 0 AS Anomalous_call,
  p.product_name, p.product_line, p.brand, p.unit_price
FROM usable u LEFT JOIN latest_products p ON u.product = p.product"""

PRODUCT_FILE_CHECK_SQL = f"""
WITH {LATEST_PRODUCTS_CTE},
d AS (SELECT product, count(*) AS distinct_rows FROM distinct_products GROUP BY product)
SELECT product, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows, max(updated_at) AS latest_update
FROM products JOIN d USING (product)
GROUP BY product HAVING count(*) >= 2"""

PRODUCT_DISCONNECT_RATES_SQL = f"""
WITH {USABLE_CALLS_CTE}, {LATEST_PRODUCTS_CTE},
c AS (
  SELECT product, count(*) AS calls, CAST(sum(call_disconnected) AS BIGINT) AS disconnected
  FROM usable GROUP BY product
)
SELECT c.product, p.product_line, c.calls, c.disconnected, c.disconnected / c.calls AS disconnect_rate
FROM c LEFT JOIN latest_products p USING (product)"""

METRICS_MESSAGES_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
  to_json({{'period_start_time': period_start_time, 'period_end_time': period_end_time,
    'metrics': {{'total_call_duration': total_call_duration, 'total_queue_duration': total_queue_duration,
      'total_handling_duration': total_handling_duration, 'call_disconnected': call_disconnected,
      'total_calls': total_calls, 'indRepeatCustomers': indRepeatCustomers,
      'total_anamolus_calls': total_anamolus_calls}}}})::VARCHAR AS value
FROM ({WINDOW_METRICS_SQL}) w"""

TOP_REASON_MESSAGES_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
  to_json({{'period_start_time': period_start_time, 'period_end_time': period_end_time,
    'call_reason': call_reason, 'total_calls': total_calls, 'rank': rank}})::VARCHAR AS value
FROM ({TOP_CALL_REASONS_SQL}) t"""

# Usable calls with all instants, equal rows once.
_DISTINCT_CALLS_CTE = USABLE_CALLS_CTE.replace(
    "FROM call_archive", "FROM (SELECT DISTINCT * EXCLUDE (arrival_time) FROM call_archive)"
).replace("department, end_ms,", "department, end_ms, start_ms, call_group_id, queue_start_ms, queue_end_ms, handling_start_ms, handling_end_ms,")

DROPPED_CALL_RECOVERY_SQL = f"""
WITH {_DISTINCT_CALLS_CTE}
SELECT d.call_id, d.customer_id, d.department, d.call_end_time, min(s.handling_start_ms) - any_value(d.end_ms) AS served_after_ms
FROM (SELECT *, row_number() OVER () AS n FROM usable WHERE call_disconnected = 1) d
LEFT JOIN usable s ON s.customer_id = d.customer_id AND s.call_disconnected = 0 AND s.handling_start_ms >= d.end_ms
GROUP BY d.n, d.call_id, d.customer_id, d.department, d.call_end_time"""

DEPARTMENT_LOAD_SQL = f"""
WITH {_DISTINCT_CALLS_CTE},
spans AS (
  SELECT department, 'w' AS kind, queue_start_ms AS s, queue_end_ms AS e FROM usable WHERE queue_end_ms > queue_start_ms
  UNION ALL
  SELECT department, 'h', handling_start_ms, handling_end_ms FROM usable WHERE handling_end_ms > handling_start_ms
),
cut AS (
  SELECT *, 600000 * unnest(range(s // 600000, (e - 1) // 600000 + 1)) AS slot_start FROM spans
),
levels AS (
  SELECT a.department, a.kind, a.slot_start, greatest(a.s, a.slot_start) AS at, count(*) AS n
  FROM (SELECT DISTINCT department, kind, slot_start, greatest(s, slot_start) AS s FROM cut) a
  JOIN spans b ON a.department = b.department AND a.kind = b.kind AND b.s <= greatest(a.s, a.slot_start) AND b.e > greatest(a.s, a.slot_start)
  GROUP BY ALL
),
peaks AS (
  SELECT department, slot_start, coalesce(max(n) FILTER (kind = 'w'), 0) AS peak_waiting, coalesce(max(n) FILTER (kind = 'h'), 0) AS peak_handling
  FROM levels GROUP BY ALL
),
times AS (
  SELECT department, slot_start,
    coalesce(sum(least(e, slot_start + 600000) - greatest(s, slot_start)) FILTER (kind = 'w'), 0)::BIGINT AS waiting_ms,
    coalesce(sum(least(e, slot_start + 600000) - greatest(s, slot_start)) FILTER (kind = 'h'), 0)::BIGINT AS handling_ms
  FROM cut GROUP BY ALL
)
SELECT * FROM peaks JOIN times USING (department, slot_start)"""

CALL_JOURNEYS_SQL = f"""
WITH {_DISTINCT_CALLS_CTE}
SELECT call_group_id, count(*) AS legs, string_agg(department, '>' ORDER BY start_ms, call_id, department) AS department_path,
  max(end_ms) - min(start_ms) AS journey_ms, sum(total_queue_duration)::BIGINT AS queue_ms,
  sum(total_handling_duration)::BIGINT AS handling_ms, sum(call_disconnected)::BIGINT AS disconnected_legs
FROM usable GROUP BY call_group_id"""

FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH {_DISTINCT_CALLS_CTE},
known AS (SELECT *, row_number() OVER () AS n FROM usable WHERE customer_id <> 'CU0000000000'),
judged AS (
  SELECT * FROM known WHERE total_handling_duration > 0 AND end_ms + 604800000 <= (SELECT max(start_ms) FROM known)
),
again AS (
  SELECT DISTINCT j.n FROM judged j JOIN known o USING (customer_id, call_reason)
  WHERE o.n <> j.n AND o.start_ms BETWEEN j.end_ms AND j.end_ms + 604800000
)
SELECT department, call_reason, count(*) AS judged_calls, count(*) - count(a.n) AS resolved_calls,
  (count(*) - count(a.n)) / count(*) AS resolution_rate
FROM judged LEFT JOIN again a USING (n) GROUP BY department, call_reason"""

# Waiting by the Erlang C formula as it is usually written, with every term times exp(-a).
STAFFING_PLAN_SQL = f"""
WITH {_DISTINCT_CALLS_CTE},
loads AS (
  SELECT department, CAST(queue_start_ms % 86400000 // 1800000 AS INT) AS slot,
    count(*) / (SELECT count(DISTINCT queue_start_ms // 86400000) FROM usable) AS calls_per_day
  FROM usable GROUP BY ALL
),
means AS (
  SELECT department, avg(total_handling_duration) FILTER (total_handling_duration > 0) AS mean_handling_ms
  FROM usable GROUP BY ALL
),
plan AS (SELECT *, calls_per_day * mean_handling_ms / 1800000 AS a FROM loads JOIN means USING (department)),
sizes AS (
  SELECT department, slot, a, mean_handling_ms AS h, unnest(range(floor(a)::BIGINT + 1, (a + mean_handling_ms / 10000)::BIGINT + 3)) AS n
  FROM plan
),
waits AS (
  SELECT *, exp(n * ln(a) - lgamma(n + 1) - a) * n / (n - a) AS p,
    list_sum(list_transform(range(n), lambda k: exp(k * ln(a) - lgamma(k + 1) - a))) AS s
  FROM sizes
),
enough AS (
  SELECT department, slot, min(n) AS agents_needed FROM waits
  WHERE 1 - p / (p + s) * exp(-(n - a) * 20000 / h) >= 0.8 GROUP BY ALL
)
SELECT department, slot, calls_per_day, mean_handling_ms, agents_needed FROM plan LEFT JOIN enough USING (department, slot)"""
