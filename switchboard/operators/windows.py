"""Sliding windows.

Windows are ``size`` seconds long and start at every multiple of ``slide``
seconds since the epoch; a window holds rows whose time t has
start <= t < start + size. With size 60 and slide 10 each row lands in six
windows. Windows are labelled with epoch-millisecond bounds
``period_start_time`` and ``period_end_time``.

Two clocks are offered: the call's end time (event time, repeatable on replay)
and its arrival time on the bus (what a live dashboard of arriving calls shows).
Spark's ``window`` expands each row into its windows inside one code-generated
stage, before any shuffle, and the partial aggregation that follows collapses
them per task, so the shuffle carries at most one row per window and key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = ("period_start_time", "period_end_time")


def sliding_window(ts: Column, size_s: int = 60, slide_s: int = 10) -> Column:
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    if size_s == slide_s:
        return F.window(ts, f"{size_s} seconds")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def event_time(end_ms: str = "end_ms") -> Column:
    """TIMESTAMP of the call's end, from its epoch-millisecond column."""
    return F.timestamp_millis(F.col(end_ms))


def with_window(df: DataFrame, ts: Column, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """One row per input row and window covering ``ts``, in a ``window`` column."""
    return df.withColumn("window", sliding_window(ts, size_s, slide_s))


def period_bounds(window: str = "window") -> list[Column]:
    return [
        F.unix_millis(F.col(f"{window}.start")).alias("period_start_time"),
        F.unix_millis(F.col(f"{window}.end")).alias("period_end_time"),
    ]


def with_period_bounds(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace the ``window`` struct by its epoch-millisecond bounds, first in order."""
    rest = [c for c in df.columns if c != window]
    return df.select(*period_bounds(window), *rest)
