"""Window metrics of calls.

Per window and customer: three duration sums, disconnected calls and calls. A
customer with at least ``min_calls`` calls in a window is a repeat customer
there. Per window: the same sums over all calls, the number of repeat customers
(customers, not calls), and the number of anomalous calls.

Both stages aggregate partially before their shuffle; the second stage runs on
the per-customer totals, which are already one row per window and customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMED = ("total_call_duration", "total_queue_duration", "total_handling_duration")

# The seven window metrics, in their published order ("anamolus" is the wire spelling).
METRIC_COLUMNS = (
    "total_call_duration",
    "total_queue_duration",
    "total_handling_duration",
    "call_disconnected",
    "total_calls",
    "indRepeatCustomers",
    "total_anamolus_calls",
)


def call_totals(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Duration sums, disconnected calls, anomalous calls and calls per ``keys``."""
    return enriched.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in SUMMED],
        F.sum("call_disconnected").cast("bigint").alias("call_disconnected"),
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("Anomalous_call").cast("bigint").alias("total_anamolus_calls"),
    )


def mark_repeat_customers(totals: DataFrame, min_calls: int = 5) -> DataFrame:
    return totals.withColumn("indRepeatCustomers", (F.col("total_calls") >= min_calls).cast("int"))


def customer_window_totals(windowed: DataFrame, min_calls: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Per window (and ``by`` columns) and customer: totals and the repeat flag."""
    return mark_repeat_customers(call_totals(windowed, ["window", *by, "customer_id"]), min_calls)


def window_metrics(customer_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum per-customer totals to one row per window (and ``by`` columns)."""
    return customer_totals.groupBy("window", *by).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in METRIC_COLUMNS]
    )


def with_averages(metrics: DataFrame) -> DataFrame:
    """Mean call, queue and handling duration over all calls of the window."""
    return metrics.withColumns(
        {
            "avg_call_duration": F.col("total_call_duration") / F.col("total_calls"),
            "avg_queue_duration": F.col("total_queue_duration") / F.col("total_calls"),
            "avg_handling_duration": F.col("total_handling_duration") / F.col("total_calls"),
        }
    )
