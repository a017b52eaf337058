"""Merging the call history, recovery from dropped calls and department load, with one
customer or department that dominates. All calls here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchboard.operators import load, recovery
from switchboard.plans import bus_sql, merge
from tests.conftest import assert_same_rows, duck, rows_of, tables_dir

DAY_MS = 86_400_000


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merged_history_matches_sql(spark, data):
    assert_same_rows(merge.call_history_merge(spark, tables_dir(data)), duck(data), bus_sql.CALL_HISTORY_MERGE_SQL)


def test_merging_again_or_in_portions_changes_nothing(spark, tmp_path):
    source = tables_dir("sf0.001")
    (tmp_path / "call_archive.parquet").symlink_to(f"{source}/call_archive.parquet")
    messages, out = spark.read.parquet(f"{source}/call_messages.parquet"), str(tmp_path / "out")
    for portion in (0, 1, 0):
        messages.where(F.col("kafka_offset") % 2 == portion).write.mode("overwrite").parquet(str(tmp_path / "call_messages.parquet"))
        merged = merge.call_history_merge(spark, str(tmp_path), out_dir=out)
    assert_same_rows(merged, duck("sf0.001"), bus_sql.CALL_HISTORY_MERGE_SQL)
    before = set(merged.inputFiles())
    one = messages.where("topic = 'callcentre.calls'").limit(1)
    one.write.mode("overwrite").parquet(str(tmp_path / "call_messages.parquet"))
    after = set(merge.call_history_merge(spark, str(tmp_path), out_dir=out).inputFiles())
    assert len(after - before) <= 1 < len(after & before)


def test_recovery_with_one_dominant_customer(spark):
    rng = random.Random(8)
    calls = []
    for n in range(1500):
        at = rng.choice([rng.randrange(3_000_000), rng.randrange(9 * DAY_MS) // 1000 * 1000])
        calls.append((n, rng.choice(["shared", "shared", f"c{rng.randrange(200)}"]), at, at - rng.choice([0, 0, 500]), at + rng.choice([-5, 0, 0, 1000])))
    schema = "call_id int, customer_id string, handling_start_ms long, end_ms long, handling_end_ms long"
    want = {}
    for n, customer, start, end, stop in calls:
        if stop <= start:
            want[n] = min((c[2] - end for c in calls if c[1] == customer and c[4] > c[2] >= end), default=None)
    found = recovery.served_after(spark.createDataFrame(calls, schema)).collect()
    assert len(found) == len(want) and {r.call_id: r.served_after_ms for r in found} == want


def test_load_with_one_dominant_department(spark):
    rng = random.Random(8)
    slot = 10_000
    calls = []
    for _ in range(400):
        begin = rng.randrange(-20, 40) * 1000
        wait, handle = rng.choice([-1, 0, 1, 3, 45]) * 1000, rng.choice([-2, 0, 2, 5, 70]) * 1000
        calls.append((rng.choice(["busy", "busy", "calm"]), begin, begin + wait, begin + max(wait, 0), begin + max(wait, 0) + handle))
    want: dict = {}
    for kind, (a, b) in enumerate(((1, 2), (3, 4))):
        for department in ("busy", "calm"):
            spans = [(c[a], c[b]) for c in calls if c[0] == department and c[b] > c[a]]
            level = Counter(t for s, e in spans for t in range(s, e, 1000))
            for t, n in level.items():
                row = want.setdefault((department, t // slot * slot), [0, 0, 0, 0])
                row[kind] = max(row[kind], n)
                row[2 + kind] += 1000 * n
    schema = "department string, queue_start_ms long, queue_end_ms long, handling_start_ms long, handling_end_ms long"
    _, rows = rows_of(load.department_load(spark.createDataFrame(calls, schema), slot_s=10))
    assert {r[:2]: list(r[2:]) for r in rows} == want
