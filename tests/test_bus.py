"""Bus-message jobs against their expected-result SQL."""

from __future__ import annotations

import json

import pytest

from switchboard.plans import bus, bus_sql, history, history_sql
from tests.conftest import assert_same_rows, duck, rows_of, tables_dir

CASES = [
    ("decode_calls", bus.decode_calls, bus_sql.DECODE_CALLS_SQL),
    ("validate_calls", bus.validate_calls, bus_sql.VALIDATE_CALLS_SQL),
    ("duplicate_call_ids", bus.duplicate_call_ids, bus_sql.DUPLICATE_CALL_IDS_SQL),
    ("reject_summary", bus.reject_summary, bus_sql.REJECT_SUMMARY_SQL),
    ("late_arrivals", bus.late_arrivals, bus_sql.LATE_ARRIVALS_SQL),
    ("arrival_windows", bus.arrival_windows, bus_sql.ARRIVAL_WINDOWS_SQL),
    ("parse_call_times", history.parse_call_times, history_sql.PARSE_CALL_TIMES_SQL),
    ("enriched_messages", bus.enriched_messages, bus_sql.ENRICHED_MESSAGES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, tables_dir(data)), duck(data), sql)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_enriched_messages_match_as_json(spark, data):
    _, got = rows_of(bus.enriched_messages(spark, tables_dir(data)))
    want = duck(data).execute(bus_sql.ENRICHED_MESSAGES_SQL).fetchall()
    norm = lambda rows: sorted((k, json.dumps(json.loads(v), sort_keys=True)) for k, v in rows)
    assert norm(got) == norm(want)
