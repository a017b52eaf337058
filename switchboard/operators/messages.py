"""Encoding results as bus messages: a text key (or null) and a JSON value.

Enriched calls are keyed by ``call_id``; window metrics and ranked reasons are
unkeyed. Field names are the wire format, including ``Anomalous_call``,
``indRepeatCustomers`` and the spelling ``total_anamolus_calls``. ``to_json``
leaves out null fields, so encode validated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.enrich import ENRICHED_COLUMNS
from switchboard.operators.metrics import METRIC_COLUMNS


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """One message per call, keyed by its call id as decimal text."""
    return enriched.select(
        F.col("call_id").cast("string").alias("key"),
        F.to_json(F.struct(*ENRICHED_COLUMNS)).alias("value"),
    )


def metrics_messages(window_metrics: DataFrame) -> DataFrame:
    """One unkeyed message per window, with the seven metrics nested under ``metrics``."""
    body = F.struct(
        "period_start_time",
        "period_end_time",
        F.struct(*METRIC_COLUMNS).alias("metrics"),
    )
    return window_metrics.select(F.lit(None).cast("string").alias("key"), F.to_json(body).alias("value"))


def top_reason_messages(top_reasons: DataFrame) -> DataFrame:
    """One unkeyed message per ranked reason of a window."""
    body = F.struct("period_start_time", "period_end_time", "call_reason", "total_calls", "rank")
    return top_reasons.select(F.lit(None).cast("string").alias("key"), F.to_json(body).alias("value"))
