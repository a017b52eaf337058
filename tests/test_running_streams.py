"""Jobs that keep running: output from the start, each window sent once, and the event-time watermark."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import pytest

from switchboard.functions.messages import TIME_FIELDS
from switchboard.streaming import jobs
from switchboard.streaming.sources import Kafka
from tests.conftest import tables_dir

START = datetime.datetime(2026, 3, 2, 10, tzinfo=datetime.timezone.utc)
SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"


@pytest.fixture
def bus(spark, tmp_path):
    """A folder of tables and a function that lands calls made up for the test as one more file.

    A call is (seconds after the start, fraction digits of its end).
    """
    for name in ("call_archive", "products"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables_dir('sf0.001')}/{name}.parquet")
    sent = []

    def land(*calls: tuple[int, str]) -> None:
        rows = []
        for second, digits in calls:
            at = START + datetime.timedelta(seconds=second)
            call = {"call_id": len(sent), "call_group_id": len(sent), **{f: f"{at:%Y-%m-%d %H:%M:%S}.{digits}" for f in TIME_FIELDS},
                    "department": "billing", "customer_id": f"CU{second % 3}", "product": "PRD-10000", "call_reason": f"r{second % 2}"}
            rows.append(("callcentre.calls", 0, len(sent), at + datetime.timedelta(seconds=1), None, json.dumps(call)))
            sent.append(call)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "call_messages.parquet"))

    land((0, "0"))
    return str(tmp_path), land


RUNNING = [
    jobs.call_message_landing, jobs.call_decode_quarantine, jobs.enriched_call_stream, jobs.enriched_call_upsert,
    jobs.product_join_stream, jobs.anomaly_flag_stream, jobs.repeat_counter_stream,
]


@pytest.mark.parametrize("job", RUNNING)
def test_running_job_shows_new_calls(spark, bus, tmp_path, job):
    tables, land = bus
    running = job(spark, tables, out_dir=str(tmp_path / "out"), trigger="0 seconds")
    try:
        assert running.output().count() <= 1
        land((20, "0"), (30, "0"))
        running.catch_up()
        assert running.output().count() == 3
    finally:
        running.stop()


@pytest.mark.parametrize("job,rows", [
    (jobs.call_message_landing, 1), (jobs.enriched_call_upsert, 1), (jobs.repeat_counter_stream, 1), (jobs.window_metrics_stream, 6),
    (jobs.dashboard_feed_stream, 6),
])
def test_calls_months_late_count_once(spark, bus, tmp_path, job, rows):
    tables, land = bus
    out, messages = str(tmp_path / "out"), f"{tables}/call_messages.parquet"
    assert job(spark, tables, out_dir=out).count() == rows
    land((-60 * 86400, "0"))
    assert job(spark, tables, out_dir=out).count() == 2 * rows
    # Everything is delivered again.
    spark.createDataFrame(spark.read.parquet(messages).collect(), SCHEMA).write.mode("append").parquet(messages)
    assert job(spark, tables, out_dir=out).count() == 2 * rows


def test_dashboard_can_be_read_while_it_changes(spark, bus, tmp_path):
    tables, land = bus
    out = str(tmp_path / "out")
    running = jobs.dashboard_feed_stream(spark, tables, out_dir=out, trigger="0 seconds")
    try:
        for second in (2, 4, 64):
            running.catch_up()
            rows = jobs.read_dashboard(spark, out).collect()
            assert len({(r.period_start_time, r.rank) for r in rows}) == len(rows) > 0
            land((second, "0"))
        running.catch_up()
        newest = {r.period_start_time: r.total_calls for r in jobs.read_dashboard(spark, out).collect()}
    finally:
        running.stop()
    assert newest[int(START.timestamp()) * 1000] == 3


@pytest.mark.parametrize("bounded", [True, False])
def test_each_window_is_sent_once(spark, bus, tmp_path, bounded):
    tables, land = bus
    out = str(tmp_path / "out")
    running = None if bounded else jobs.call_analytics_app(spark, tables, out_dir=out, trigger="0 seconds")
    try:
        for batch in ([(65, "0"), (70, "0")], [(140, "0"), (141, "0")], [(300, "0")]):
            if running:
                running.catch_up()
            land(*batch)
        if running:
            running.catch_up()
        published = (running.output() if running else jobs.call_analytics_app(spark, tables, out_dir=out)).collect()
    finally:
        if running:
            running.stop()
    sent = [json.loads(r.value) for r in published if r.topic == "call_metrics"]
    starts = Counter(m["period_start_time"] for m in sent)
    arrivals = [1, 66, 71, 141, 142, 301]
    begin = int(START.timestamp())
    windows = Counter((begin + a - a % 10 - 10 * i) * 1000 for a in arrivals for i in range(6))
    newest = (begin + 300) * 1000
    expected = {w: n for w, n in windows.items() if bounded or w + 60_000 <= newest}
    assert set(starts) == set(expected) and set(starts.values()) == {1}
    assert {m["period_start_time"]: m["metrics"]["total_calls"] for m in sent} == expected
    ranked = Counter((m["period_start_time"], m["rank"]) for m in (json.loads(r.value) for r in published if r.topic == "top_5_call_reason"))
    assert {w for w, _ in ranked} == set(expected) and set(ranked.values()) == {1}


def test_impossible_end_does_not_close_windows_of_calls_on_time(spark, bus, tmp_path):
    tables, land = bus
    out = str(tmp_path / "out")
    land((10, "999999"))
    jobs.event_time_metrics_stream(spark, tables, out_dir=out)
    land(*[(20 + i, "0") for i in range(20)])
    jobs.event_time_metrics_stream(spark, tables, out_dir=out)
    land((3000, "0"))
    jobs.event_time_metrics_stream(spark, tables, out_dir=out)
    land((25, "0"))
    rows = jobs.event_time_metrics_stream(spark, tables, out_dir=out).collect()
    calls = {r.period_start_time: r.total_calls for r in rows}
    assert len(calls) == len(rows)
    assert calls[int(START.timestamp()) * 1000] == 21


def test_kafka_settings_reach_the_source():
    kafka = Kafka("broker:9092", "latest", 500, {"kafka.security.protocol": "SSL"})
    assert kafka.source_options(["a", "b"]) == {
        "kafka.security.protocol": "SSL", "kafka.bootstrap.servers": "broker:9092", "startingOffsets": "latest",
        "subscribe": "a,b", "maxOffsetsPerTrigger": "500",
    }
    assert Kafka.of("broker:9092").source_options(None)["subscribePattern"] == ".*"
