"""Settled matters with one customer who dominates, staffing by hand-worked loads, and repaired
messages. All calls and damaged messages here are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from switchboard.operators import resolution, staffing
from switchboard.plans import repair
from switchboard.streaming import sinks

DAY_MS = 86_400_000
CALL = {
    "call_id": 7, "call_group_id": 7, "call_start_time": "2026-03-02 10:00:00.000", "call_queue_start_time": "2026-03-02 10:00:01.000",
    "call_queue_end_time": "2026-03-02 10:00:02.000", "call_handling_start_time": "2026-03-02 10:00:02.000",
    "call_handling_end_time": "2026-03-02 10:00:09.000", "call_end_time": "2026-03-02 10:00:10.000",
    "department": "care", "customer_id": "c1", "product": "p", "call_reason": "it's late",
}


def test_resolution_equals_all_pairs(spark):
    rng = random.Random(3)
    calls = []
    for n in range(1200):
        start = rng.choice([rng.randrange(40) * 1000, rng.randrange(20 * DAY_MS)])
        end = start + rng.choice([0, 0, 1000, 600_000, -1000, -700_000, -3 * DAY_MS])
        calls.append((rng.choice(["shared", f"c{rng.randrange(300)}"]), rng.choice("ab"), f"d{n}", start, end, 0, rng.choice([-1, 0, 5, 5, 5])))
    schema = "customer_id string, call_reason string, department string, start_ms long, end_ms long, handling_start_ms long, handling_end_ms long"
    span, until = 2 * DAY_MS, max(c[3] for c in calls)
    want = {
        c[2]: not any(o is not c and o[:2] == c[:2] and c[4] <= o[3] <= c[4] + span for o in calls)
        for c in calls if c[6] > 0 and c[4] + span <= until
    }
    found = resolution.judged_calls(spark.createDataFrame(calls, schema), span, until).collect()
    assert len(found) == len(want) and {r.department: r.resolved for r in found} == want
    assert 100 < sum(want.values()) < len(want) - 100


def test_agents_for_known_loads(spark):
    """Published Erlang C results: 10 calls at once of 3 minutes each need 14 agents for 80% in 20 seconds."""
    loads = spark.createDataFrame([(10.0, 180_000.0), (0.001, 60_000.0), (2000.0, 180_000.0), (None, None)], "load double, h double")
    agents = [r[0] for r in loads.select(staffing.agents_needed(F.col("load"), F.col("h"))).collect()]
    assert agents[:2] == [14, 1] and 2000 < agents[2] < 2060 and agents[3] is None


def test_staffing_averages_over_all_days(spark):
    calls = [("a", 1_000, 0, 60_000), ("a", 2_000, 0, 0), ("a", DAY_MS + 1_800_000, 0, 120_000), ("b", 5 * DAY_MS, 0, -1)]
    plan = staffing.staffing_plan(spark.createDataFrame(calls, "department string, queue_start_ms long, handling_start_ms long, handling_end_ms long"))
    rows = {(r.department, r.slot): (round(r.calls_per_day * 3, 9), r.mean_handling_ms, r.agents_needed) for r in plan.collect()}
    assert rows == {("a", 0): (2, 90_000, 1), ("a", 1): (1, 90_000, 1), ("b", 0): (1, None, None)}


def test_only_clear_messages_are_repaired(spark, tmp_path):
    plain = {**CALL, "call_reason": "late"}
    text = json.dumps(CALL)
    cases = [
        (json.dumps(plain).replace('"', "'"), 1, None), (text.replace('"', "'"), 0, None),
        (f" [{text}]\n", 1, None), (f"[{text},{text}]", 0, None), ("[]", 0, None), (f"[[{text}]]", 0, None),
        (json.dumps({**CALL, "call_id": "0007", "call_group_id": "7"}), 1, None),
        (json.dumps({**CALL, "call_id": "7.0"}), 0, None), (json.dumps({**CALL, "call_id": "99999999999"}), 0, None),
        (json.dumps({**CALL, "call_end_time": "2026-03-02T10:00:10"}), 1, "2026-03-02 10:00:10.0"),
        (json.dumps({**CALL, "call_end_time": "2026-03-02T10:00:10.25Z"}), 1, "2026-03-02 10:00:10.25Z"),
        (json.dumps({**CALL, "call_end_time": "2026-03-32 10:00:10"}), 0, None), (json.dumps({**CALL, "call_end_time": "2026-03-02 10:00:10Z"}), 0, None),
        (json.dumps({**CALL, "product": None}), 0, None), (text[:-5], 0, None), ("", 0, None), (None, 0, None),
    ]
    rows = [("callcentre.calls", 0, n, datetime(2026, 3, 2), None, value) for n, (value, _, _) in enumerate([*cases, (text, 0, None)])]
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"
    spark.createDataFrame(rows + rows[:3], schema).write.parquet(str(tmp_path / "call_messages.parquet"))
    for _ in range(2):  # the second run adds no call again
        found = repair.quarantine_repair(spark, str(tmp_path), out_dir=str(tmp_path / "out")).orderBy("kafka_offset").collect()
        assert [r.repaired for r in found] == [want for _, want, _ in cases]
        assert all((r.call_id, r.total_handling_duration) == ((7, 7000) if r.repaired else (None, None)) for r in found)
        assert all(r.call_end_time == (end or CALL["call_end_time"]) for r, (_, ok, end) in zip(found, cases) if ok)
        assert sinks.read_epochs(spark, str(tmp_path / "out/enriched")).count() == sum(ok for _, ok, _ in cases)
