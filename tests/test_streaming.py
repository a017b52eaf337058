"""Streaming jobs: the final table after the input ends equals the batch answer,
and a restart on the same checkpoint neither loses nor repeats output."""

from __future__ import annotations

import json
import tempfile

import pytest

from switchboard.plans import bus_sql
from switchboard.streaming import calls, jobs, jobs_sql
from tests.conftest import assert_same_rows, duck, rows_of, tables_dir

CASES = [
    ("call_message_landing", jobs.call_message_landing, jobs_sql.CALL_MESSAGE_LANDING_SQL),
    ("call_decode_quarantine", jobs.call_decode_quarantine, bus_sql.DECODE_CALLS_SQL),
    ("enriched_call_stream", jobs.enriched_call_stream, jobs_sql.ENRICHED_CALL_STREAM_SQL),
    ("enriched_call_upsert", jobs.enriched_call_upsert, jobs_sql.ENRICHED_CALL_UPSERT_SQL),
    ("product_join_stream", jobs.product_join_stream, jobs_sql.PRODUCT_JOIN_STREAM_SQL),
    ("anomaly_flag_stream", jobs.anomaly_flag_stream, jobs_sql.ANOMALY_FLAG_STREAM_SQL),
    ("window_anomaly_stream", jobs.window_anomaly_stream, jobs_sql.WINDOW_ANOMALY_STREAM_SQL),
    ("window_metrics_stream", jobs.window_metrics_stream, jobs_sql.WINDOW_METRICS_STREAM_SQL),
    ("ten_minute_metrics_stream", jobs.ten_minute_metrics_stream, jobs_sql.TEN_MINUTE_METRICS_STREAM_SQL),
    ("repeat_customers_stream", jobs.repeat_customers_stream, jobs_sql.REPEAT_CUSTOMERS_STREAM_SQL),
    ("reason_counts_stream", jobs.reason_counts_stream, jobs_sql.REASON_COUNTS_STREAM_SQL),
    ("top_reason_stream", jobs.top_reason_stream, jobs_sql.TOP_REASON_STREAM_SQL),
    ("window_averages_stream", jobs.window_averages_stream, jobs_sql.WINDOW_AVERAGES_STREAM_SQL),
    ("dashboard_feed_stream", jobs.dashboard_feed_stream, jobs_sql.DASHBOARD_FEED_STREAM_SQL),
    ("reject_monitor_stream", jobs.reject_monitor_stream, jobs_sql.REJECT_MONITOR_STREAM_SQL),
    ("repeat_counter_stream", jobs.repeat_counter_stream, jobs_sql.REPEAT_COUNTER_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, name, job, sql):
    data = "sf0.001"
    assert_same_rows(job(spark, tables_dir(data)), duck(data), sql)


DIRTY = ("call_decode_quarantine", "enriched_call_upsert", "window_metrics_stream", "top_reason_stream",
         "reject_monitor_stream", "repeat_counter_stream", "product_join_stream")


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in DIRTY], ids=[c[0] for c in CASES if c[0] in DIRTY])
def test_stream_matches_batch_on_dirty_tables(spark, name, job, sql):
    assert_same_rows(job(spark, tables_dir("odd")), duck("odd"), sql)


def test_restart_neither_loses_nor_repeats(spark):
    out = tempfile.mkdtemp(prefix="stream-restart-")
    first = rows_of(jobs.window_metrics_stream(spark, tables_dir("sf0.001"), out_dir=out))[1]
    again = rows_of(jobs.window_metrics_stream(spark, tables_dir("sf0.001"), out_dir=out))[1]
    assert sorted(first) == sorted(again)
    assert_same_rows(jobs.window_metrics_stream(spark, tables_dir("sf0.001"), out_dir=out),
                     duck("sf0.001"), jobs_sql.WINDOW_METRICS_STREAM_SQL)


def test_call_analytics_app_publishes_three_topics(spark):
    # The table set replays as one micro-batch of data, so every window is
    # published exactly once and each topic equals the batch answer.
    _, rows = rows_of(jobs.call_analytics_app(spark, tables_dir("sf0.001")))
    by_topic = {}
    for topic, key, value in rows:
        by_topic.setdefault(topic, []).append((key, json.loads(value)))
    con = duck("sf0.001")

    enriched_cols = ["call_id", "call_end_time", "call_reason", "customer_id", "product", "department",
                     "total_call_duration", "total_queue_duration", "total_handling_duration",
                     "call_disconnected", "repeat_call_counter", "Anomalous_call"]
    want = sorted((r[0], json.dumps(dict(zip(enriched_cols, r[1:])), sort_keys=True))
                  for r in con.execute(jobs_sql.ENRICHED_CALL_STREAM_SQL).fetchall())
    got = sorted((k, json.dumps(v, sort_keys=True)) for k, v in by_topic["call_enriched"])
    assert got == want

    metric_cols = ["total_call_duration", "total_queue_duration", "total_handling_duration", "call_disconnected",
                   "total_calls", "indRepeatCustomers", "total_anamolus_calls"]
    want = sorted(json.dumps({"period_start_time": r[0], "period_end_time": r[1], "metrics": dict(zip(metric_cols, r[2:]))},
                             sort_keys=True) for r in con.execute(jobs_sql.WINDOW_METRICS_STREAM_SQL).fetchall())
    assert all(k is None for k, _ in by_topic["call_metrics"])
    assert sorted(json.dumps(v, sort_keys=True) for _, v in by_topic["call_metrics"]) == want

    top_cols = ["period_start_time", "period_end_time", "call_reason", "total_calls", "rank"]
    want = sorted(json.dumps(dict(zip(top_cols, r)), sort_keys=True)
                  for r in con.execute(jobs_sql.TOP_REASON_STREAM_SQL).fetchall())
    assert sorted(json.dumps(v, sort_keys=True) for _, v in by_topic["top_5_call_reason"]) == want


def test_event_time_stream_emits_closed_windows_equal_to_batch(spark):
    _, got = rows_of(jobs.event_time_metrics_stream(spark, tables_dir("sf0.001")))
    want = {r[0]: tuple(r) for r in duck("sf0.001").execute(jobs_sql.EVENT_TIME_METRICS_SQL).fetchall()}
    assert got, "the watermark closes all but the newest windows"
    assert len(got) < len(want)
    for row in got:
        assert tuple(row) == want[row[0]]


def test_only_rejects_keep_their_text(spark, tmp_path):
    found = []
    kept = calls.verdict_stream(spark, tables_dir("sf0.001"), keep=("value",))
    query = kept.writeStream.foreachBatch(lambda batch, _: found.extend(batch.select("reason", "value").collect()))
    query.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert any(r.reason for r in found) and not all(r.reason for r in found)
    assert all(r.value is None for r in found if r.reason is None)
    assert any(r.value for r in found if r.reason == "malformed_record")
