"""The dashboard table: per window and rank, the ranked reason beside the
window's totals and averages.

Metrics carry one row per window and top reasons at most k, so the join on the
window bounds is one-to-few and both inputs are already aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.windows import PERIOD

DASHBOARD_COLUMNS = (
    "period_start_time",
    "period_end_time",
    "rank",
    "call_reason",
    "reason_calls",
    "total_calls",
    "call_disconnected",
    "indRepeatCustomers",
    "avg_call_duration",
    "avg_queue_duration",
    "avg_handling_duration",
)


def dashboard_rows(metrics_with_averages: DataFrame, top_reasons: DataFrame) -> DataFrame:
    """Both inputs carry ``period_start_time`` and ``period_end_time``."""
    m = metrics_with_averages.select(
        *PERIOD, "total_calls", "call_disconnected", "indRepeatCustomers",
        "avg_call_duration", "avg_queue_duration", "avg_handling_duration",
    )
    t = top_reasons.select(*PERIOD, F.col("rank").cast("int"), "call_reason", F.col("total_calls").alias("reason_calls"))
    return t.join(m, list(PERIOD)).select(*DASHBOARD_COLUMNS)
