"""Approximate aggregates within their bounds, and encoded messages as parsed JSON."""

from __future__ import annotations

import json
import math

import pytest

from switchboard.plans import history, history_sql
from tests.conftest import duck, rows_of, tables_dir


@pytest.mark.parametrize("method", ["exact", "hll"])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_approx_window_customers_within_bound(spark, data, method):
    _, got = rows_of(history.approx_window_customers(spark, tables_dir(data), method=method))
    sql = f"""WITH {history_sql.USABLE_CALLS_CTE}, {history_sql.WINDOWED_CTE}
      SELECT period_start_time, count(*), count(DISTINCT customer_id) FROM windowed GROUP BY 1"""
    exact = {r[0]: (r[1], r[2]) for r in duck(data).execute(sql).fetchall()}
    assert len(got) == len(exact)
    for start, end, calls, approx in got:
        n, d = exact[start]
        assert end == start + 60_000 and calls == n
        assert abs(approx - d) <= (1 if d < 20 else 0.05 * d), (start, approx, d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_approx_duration_quantiles_within_rank_bound(spark, data):
    _, got = rows_of(history.approx_duration_quantiles(spark, tables_dir(data)))
    sql = f"""WITH {history_sql.USABLE_CALLS_CTE}
      SELECT department, list(total_call_duration ORDER BY total_call_duration),
             list(total_handling_duration ORDER BY total_handling_duration) FROM usable GROUP BY 1"""
    exact = {r[0]: (r[1], r[2]) for r in duck(data).execute(sql).fetchall()}
    assert len(got) == len(exact)
    for dept, calls, p50c, p90c, p50h, p90h in got:
        call_sorted, handling_sorted = exact[dept]
        assert calls == len(call_sorted)
        slack = max(1, math.floor(0.01 * calls))
        for q, value, values in ((0.5, p50c, call_sorted), (0.9, p90c, call_sorted),
                                 (0.5, p50h, handling_sorted), (0.9, p90h, handling_sorted)):
            target = math.ceil(q * calls)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (dept, q, value)


def _json_rows(rows):
    return sorted((k, json.dumps(json.loads(v), sort_keys=True)) for k, v in rows)


@pytest.mark.parametrize("data", ["sf0.001"])
def test_metrics_messages(spark, data):
    _, got = rows_of(history.metrics_messages(spark, tables_dir(data)))
    cols = ["total_call_duration", "total_queue_duration", "total_handling_duration", "call_disconnected",
            "total_calls", "indRepeatCustomers", "total_anamolus_calls"]
    want = []
    for r in duck(data).execute(history_sql.WINDOW_METRICS_SQL).fetchall():
        body = {"period_start_time": r[0], "period_end_time": r[1], "metrics": dict(zip(cols, r[2:]))}
        want.append((None, json.dumps(body)))
    assert _json_rows(got) == _json_rows(want)


@pytest.mark.parametrize("data", ["sf0.001"])
def test_top_reason_messages(spark, data):
    _, got = rows_of(history.top_reason_messages(spark, tables_dir(data)))
    keys = ["period_start_time", "period_end_time", "call_reason", "total_calls", "rank"]
    want = [(None, json.dumps(dict(zip(keys, r)))) for r in duck(data).execute(history_sql.TOP_CALL_REASONS_SQL).fetchall()]
    assert _json_rows(got) == _json_rows(want)
