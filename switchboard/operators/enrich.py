"""From call records to enriched calls.

An enriched call keeps six input fields, adds the signed call, queue and
handling durations in milliseconds (end minus start, never clamped), and a
``call_disconnected`` flag that is 1 when handling lasted zero or negative time.
``repeat_call_counter`` and ``Anomalous_call`` are 0 here; the jobs in
:mod:`switchboard.operators.repeats` and :mod:`switchboard.operators.anomalies`
fill them in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS, TIME_FIELDS
from switchboard.functions.times import time_instant, time_millis

# Epoch-millisecond helper column for each of the six time texts.
TIME_MS = {
    "call_start_time": "start_ms",
    "call_queue_start_time": "queue_start_ms",
    "call_queue_end_time": "queue_end_ms",
    "call_handling_start_time": "handling_start_ms",
    "call_handling_end_time": "handling_end_ms",
    "call_end_time": "end_ms",
}

# TIMESTAMP column name for each of the six time texts.
TIME_TS = {
    "call_start_time": "start_ts",
    "call_queue_start_time": "queue_start_ts",
    "call_queue_end_time": "queue_end_ts",
    "call_handling_start_time": "handling_start_ts",
    "call_handling_end_time": "handling_end_ts",
    "call_end_time": "end_ts",
}

# The enriched call record, in its published field order.
ENRICHED_COLUMNS = (
    "call_id",
    "call_end_time",
    "call_reason",
    "customer_id",
    "product",
    "department",
    "total_call_duration",
    "total_queue_duration",
    "total_handling_duration",
    "call_disconnected",
    "repeat_call_counter",
    "Anomalous_call",
)


def call_instants(calls: DataFrame, fraction: str = "millis") -> DataFrame:
    """``call_id`` and the six times as TIMESTAMPs (null when a text does not parse)."""
    return calls.select(
        "call_id", *[time_instant(F.col(t), fraction).alias(TIME_TS[t]) for t in TIME_FIELDS]
    )


def with_time_millis(calls: DataFrame, fraction: str = "millis") -> DataFrame:
    """Add the six epoch-millisecond helper columns.

    They come out of a one-row ``inline`` generator so that a later filter on
    them (such as :func:`usable_calls`) is not pushed beneath the parsing and
    the six texts are parsed once, not once for the filter and again for use.
    """
    parsed = F.struct(*[time_millis(F.col(t), fraction).alias(TIME_MS[t]) for t in TIME_FIELDS])
    return calls.select("*", F.inline(F.array(parsed)))


def usable_calls(archive: DataFrame, fraction: str = "millis") -> DataFrame:
    """Archive rows with all 12 call fields non-null and six parsing times.

    Exact repeats and reused ids are kept: every usable row is a call.
    """
    timed = with_time_millis(archive, fraction)
    ok = F.lit(True)
    for c in CALL_FIELDS:
        ok = ok & F.col(c).isNotNull()
    for c in TIME_MS.values():
        ok = ok & F.col(c).isNotNull()
    return timed.filter(ok)


def durations(calls_ms: DataFrame) -> dict[str, F.Column]:
    return {
        "total_call_duration": F.col("end_ms") - F.col("start_ms"),
        "total_queue_duration": F.col("queue_end_ms") - F.col("queue_start_ms"),
        "total_handling_duration": F.col("handling_end_ms") - F.col("handling_start_ms"),
    }


def enrich_calls(calls_ms: DataFrame, carry: Sequence[str] = ("end_ms",)) -> DataFrame:
    """The 12-field enriched record, plus the helper columns named in ``carry``."""
    d = durations(calls_ms)
    return calls_ms.select(
        "call_id",
        "call_end_time",
        "call_reason",
        "customer_id",
        "product",
        "department",
        d["total_call_duration"].alias("total_call_duration"),
        d["total_queue_duration"].alias("total_queue_duration"),
        d["total_handling_duration"].alias("total_handling_duration"),
        (d["total_handling_duration"] <= 0).cast("int").alias("call_disconnected"),
        F.lit(0).alias("repeat_call_counter"),
        F.lit(0).alias("Anomalous_call"),
        *carry,
    )
