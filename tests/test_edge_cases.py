"""Hand-worked cases: time readings, message verdicts, and ten calls whose
windows, ranks and counters were worked out by hand. All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from switchboard.functions.times import time_millis
from switchboard.operators import decode, enrich, metrics, reasons, windows
from switchboard.operators.repeats import with_repeat_counter

BASE = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


@pytest.mark.parametrize(
    "text,millis,decimal",
    [
        ("2024-01-01 00:00:00.0", 0, 0),
        ("2024-01-01 00:00:00.5", 5, 500),
        ("2024-01-01 00:00:00.05", 5, 50),
        ("2024-01-01 00:00:00.123", 123, 123),
        ("2024-01-01 00:00:00.123456", 123456, 123),
        ("2024-01-01 00:00:00.123Z", 123, 123),
        ("2024-01-01 00:00:00.1234567", 1234567, None),
        ("2024-01-01 00:00:00", None, None),
        ("2024-01-01T00:00:00.000", None, None),
        ("2024-01-32 00:00:00.000", None, None),
        ("2023-02-29 00:00:00.000", None, None),
        ("2024-02-29 00:00:00.000", 59 * 86_400_000, 59 * 86_400_000),
        ("2024-01-01 24:00:00.000", None, None),
        ("2024-01-01 00:00:00.000\n", None, None),
        (" 2024-01-01 00:00:00.000", None, None),
        ("2024-01-01 00:00:00.１２３", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_time_readings(spark, text, millis, decimal):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(time_millis("t").alias("m"), time_millis("t", "decimal").alias("d")).first()
    assert row.m == (None if millis is None else BASE + millis)
    assert row.d == (None if decimal is None else BASE + decimal)


GOOD = {
    "call_id": 1, "call_group_id": 1,
    "call_start_time": "2023-12-31 23:58:49.000", "call_queue_start_time": "2023-12-31 23:58:49.000",
    "call_queue_end_time": "2023-12-31 23:58:59.000", "call_handling_start_time": "2023-12-31 23:58:59.000",
    "call_handling_end_time": "2023-12-31 23:59:59.000", "call_end_time": "2024-01-01 00:00:01.000",
    "department": "D0", "customer_id": "C1", "product": "P1", "call_reason": "billing",
}


def variant(**changes):
    body = {**GOOD, **changes}
    return json.dumps({k: v for k, v in body.items() if v is not ...})


# Made-up messages: each is the good call with one change.
MESSAGES = [
    (None, "empty_message"),
    ("", "empty_message"),
    ("   \t", "empty_message"),
    (json.dumps(GOOD)[:-5], "malformed_record"),
    (json.dumps(GOOD).replace('"', "'"), "malformed_record"),
    ("[" + json.dumps(GOOD) + "]", "malformed_record"),
    (json.dumps(GOOD) + " trailing", "malformed_record"),
    (json.dumps(GOOD) + "]", "malformed_record"),
    (variant(call_id="1"), "malformed_record"),
    (variant(call_id=1.5), "malformed_record"),
    (variant(call_id=3000000000), "malformed_record"),
    (variant(call_group_id="7"), "malformed_record"),
    (variant(department={"x": 1}), "malformed_record"),
    (variant(product=[1]), "malformed_record"),
    (variant(call_reason=True), "malformed_record"),
    (variant(call_group_id=...), "missing_field"),
    (variant(customer_id=None), "missing_field"),
    (variant(call_id=None), "missing_field"),
    (variant(call_end_time="2024-01-01 00:00:01"), "bad_timestamp"),
    (variant(call_start_time="2024-01-32 00:00:00.000"), "bad_timestamp"),
    (variant(call_start_time=5), "bad_timestamp"),
    (variant(agent_id="A9"), None),
    (variant(customer_id=7), None),
    (variant(call_end_time="2024-01-01 00:00:01.5"), None),
    (variant(call_reason="ｂｉｌｌｉｎｇ "), None),
    ("  " + json.dumps(GOOD) + "\n", None),
]


def test_verdicts(spark):
    rows = [("callcentre.calls", 0, i, None, None, v) for i, (v, _) in enumerate(MESSAGES)]
    rows.append(("callcentre.calls.qa", 0, 0, None, None, json.dumps(GOOD)))
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
    verdicts = decode.message_verdicts(spark.createDataFrame(rows, schema))
    got = {r.kafka_offset: r for r in verdicts.collect()}
    assert len(got) == len(MESSAGES)
    for i, (value, reason) in enumerate(MESSAGES):
        assert got[i].reason == reason, (i, value, got[i].reason)
    assert got[len(MESSAGES) - 4].customer_id == "7"
    assert got[len(MESSAGES) - 2].call_reason == "ｂｉｌｌｉｎｇ "


def test_repeated_positions_count_once_and_repeated_values_twice(spark):
    same = json.dumps(GOOD)
    rows = [("callcentre.calls", 0, 1, None, None, same)] * 3 + [("callcentre.calls", 1, 1, None, None, same)]
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
    calls = decode.valid_calls(decode.message_verdicts(spark.createDataFrame(rows, schema)))
    assert calls.count() == 2


# Ten made-up calls: (call_id, end, customer, reason, product, queue, handling).
TEN = [
    (1, 1000, "C1", "billing", "P1", 10000, 60000),
    (2, 2000, "C1", "billing", "P1", 5000, 0),
    (3, 3000, "C1", "billing", "P2", 0, 30000),
    (4, 4000, "C1", "outage", "P2", 20000, 1),
    (5, 5000, "C2", "outage", "P1", 1000, 40000),
    (6, 6000, "C2", "cancel", "P1", 2000, -1000),
    (7, 7000, "C2", "delivery", "P2", 3000, 50000),
    (8, 7000, "C2", "refund", "unlisted", 4000, 20000),
    (9, 9999, "C3", "upgrade", "P1", 5000, 10000),
    (10, 10000, "C1", "upgrade", "P2", 10000, 90000),
]


def ten_calls(spark):
    def text(ms):
        return spark.createDataFrame([(0,)], "x int").select(
            F.date_format(F.timestamp_millis(F.lit(BASE + ms)), "yyyy-MM-dd HH:mm:ss.SSS")).first()[0]
    rows = []
    for cid, end, cust, reason, product, queue, handling in TEN:
        hend = end - 2000
        hstart = hend - handling
        qstart = hstart - queue
        rows.append((cid, 1, text(qstart), text(qstart), text(hstart), text(hstart), text(hend), text(end),
                     "D0", cust, product, reason))
    cols = ["call_id", "call_group_id", "call_start_time", "call_queue_start_time", "call_queue_end_time",
            "call_handling_start_time", "call_handling_end_time", "call_end_time",
            "department", "customer_id", "product", "call_reason"]
    return enrich.enrich_calls(enrich.usable_calls(spark.createDataFrame(rows, cols)))


def test_ten_calls_windows(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    calls = ten_calls(spark)
    windowed = windows.with_window(calls, windows.event_time())
    per_window = windows.with_period_bounds(metrics.window_metrics(metrics.customer_window_totals(windowed)))
    got = {r.period_start_time - BASE: r for r in per_window.collect()}
    assert sorted(got) == [-50000, -40000, -30000, -20000, -10000, 0, 10000]
    first = got[-50000]
    assert (first.total_call_duration, first.total_queue_duration, first.total_handling_duration) == (277001, 50000, 209001)
    assert (first.call_disconnected, first.total_calls, first.indRepeatCustomers) == (2, 9, 0)
    for start in (-40000, -30000, -20000, -10000, 0):
        r = got[start]
        assert (r.total_call_duration, r.total_queue_duration, r.total_handling_duration) == (379001, 60000, 299001)
        assert (r.call_disconnected, r.total_calls, r.indRepeatCustomers) == (2, 10, 1)
    last = got[10000]
    assert (last.total_call_duration, last.total_calls, last.indRepeatCustomers) == (102000, 1, 0)

    top = windows.with_period_bounds(reasons.top_reasons(reasons.reason_counts(windowed), 5))
    ranked = {}
    for r in top.collect():
        ranked.setdefault(r.period_start_time - BASE, []).append((r.rank, r.call_reason, r.total_calls))
    assert sorted(ranked[-50000]) == [(1, "billing", 3), (2, "outage", 2), (3, "cancel", 1),
                                      (4, "delivery", 1), (5, "refund", 1)]
    assert sorted(ranked[0]) == [(1, "billing", 3), (2, "outage", 2), (3, "upgrade", 2),
                                 (4, "cancel", 1), (5, "delivery", 1)]
    assert sorted(ranked[10000]) == [(1, "upgrade", 1)]


def test_ten_calls_repeat_counter(spark):
    counted = with_repeat_counter(ten_calls(spark).select("call_id", "customer_id", "end_ms"))
    got = dict(counted.select("call_id", "repeat_call_counter").collect())
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 0, 6: 1, 7: 2, 8: 2, 9: 0, 10: 4}


def test_repeat_counter_on_a_hot_customer_matches_brute_force(spark):
    # Made-up burst: one customer holds most calls, many in the same millisecond and across buckets.
    import random

    rng = random.Random(7)
    rows = [(i, "HOT" if rng.random() < 0.6 else f"C{rng.randint(1, 5)}", rng.randint(0, 400_000) // 7 * 7)
            for i in range(600)]
    rows += [(1000 + i, "HOT", 120_000) for i in range(5)]
    counted = with_repeat_counter(spark.createDataFrame(rows, "call_id int, customer_id string, end_ms bigint"))
    got = dict(counted.select("call_id", "repeat_call_counter").collect())
    for cid, cust, end in rows:
        want = sum(1 for _, c, e in rows if c == cust and end - 60_000 <= e < end)
        assert got[cid] == want
