"""Sliding windows put together from panes.

A pane is as long as the windows slide, so each window is a run of whole panes and
each call lies in one pane. Calls are summed per pane first; only these sums, not
the calls, are copied into the windows that cover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from switchboard.operators.metrics import METRIC_COLUMNS
from switchboard.operators.windows import PERIOD

PANE = "pane_start"


def pane_start(time_ms: Column, slide_s: int = 10) -> Column:
    """Start of the pane that holds an instant, both in epoch milliseconds."""
    return (time_ms - F.pmod(time_ms, F.lit(slide_s * 1000))).cast("bigint")


def pane_totals(rows: DataFrame, time_ms: Column, keys: Sequence[str], sums: Sequence[Column], slide_s: int = 10) -> DataFrame:
    """``sums`` per pane and ``keys``."""
    return rows.groupBy(pane_start(time_ms, slide_s).alias(PANE), *keys).agg(*sums)


def window_starts(size_s: int = 60, slide_s: int = 10) -> Column:
    """Starts of the windows that cover a pane."""
    if size_s % slide_s:
        raise ValueError("a window must be a whole number of slides long")
    return F.sequence(F.col(PANE) - (size_s - slide_s) * 1000, F.col(PANE), F.lit(slide_s * 1000).cast("bigint"))


def window_totals(panes: DataFrame, keys: Sequence[str] = (), size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Pane sums added up per window and ``keys``."""
    columns = [c for c in panes.columns if c != PANE and c not in keys and not isinstance(panes.schema[c].dataType, StringType)]
    add = [F.sum(c).cast("bigint").alias(c) for c in columns]
    per_pane = panes.groupBy(PANE, *keys).agg(*add)
    spread = per_pane.withColumn(PERIOD[0], F.explode(window_starts(size_s, slide_s)))
    return spread.groupBy(PERIOD[0], (F.col(PERIOD[0]) + size_s * 1000).alias(PERIOD[1]), *keys).agg(*add)


def window_metrics(panes: DataFrame, min_calls: int = 5, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """The seven window metrics from sums per pane and customer (and any further keys).

    Only customers with ``min_calls`` calls around a pane can be repeat callers in a
    window over it; the others are left out before panes are copied.
    """
    totals = window_totals(panes, (), size_s, slide_s)
    reach = (size_s - slide_s) * 1000
    around = Window.partitionBy("customer_id").orderBy(PANE).rangeBetween(-reach, reach)
    calls = panes.groupBy(PANE, "customer_id").agg(F.sum("total_calls").alias("total_calls"))
    busy = calls.withColumn("around", F.sum("total_calls").over(around)).filter(F.col("around") >= min_calls).drop("around")
    repeat = window_totals(busy, ["customer_id"], size_s, slide_s).filter(F.col("total_calls") >= min_calls)
    repeat = repeat.groupBy(PERIOD[0]).agg(F.count(F.lit(1)).alias("indRepeatCustomers"))
    joined = totals.join(repeat, PERIOD[0], "left").withColumn("indRepeatCustomers", F.coalesce("indRepeatCustomers", F.lit(0)).cast("bigint"))
    return joined.select(*PERIOD, *METRIC_COLUMNS)
