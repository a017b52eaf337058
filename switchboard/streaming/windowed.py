"""Windowed aggregates of arriving calls, kept in tables.

Each micro-batch adds its calls to a table of sums per pane (see
:mod:`switchboard.operators.panes`) and extra keys. The results of the windows over
the touched panes are then worked out again and replace those windows in the table
of results. Both tables change by parts of some minutes, so a micro-batch reads and
writes only the time that its calls arrived in, however old that is, and the table
of results always has the current rows, last windows included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.operators.metrics import SUMMED
from switchboard.operators.panes import PANE, pane_totals, window_starts
from switchboard.operators.windows import PERIOD
from switchboard.sources.keyed import KeyedTable
from switchboard.streaming import runner, sinks

#: Length of a part of the tables.
PART_MS = 600_000


def _table(spark: SparkSession, path: str, time: str) -> KeyedTable:
    return KeyedTable(spark, path, F.floor(F.col(time) / PART_MS))


def results(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The table of results: each window's current rows."""
    return _table(spark, f"{out_dir}/results", PERIOD[0])


def call_sums() -> list[Column]:
    """Aggregates of enriched calls kept per window and key."""
    return [
        *[F.sum(c).alias(c) for c in SUMMED],
        F.sum("call_disconnected").cast("bigint").alias("call_disconnected"),
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("Anomalous_call").cast("bigint").alias("total_anamolus_calls"),
    ]


def run_windowed(
    spark: SparkSession,
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[Column],
    derive: Callable[[DataFrame], DataFrame],
    out_dir: str,
    size_s: int = 60,
    slide_s: int = 10,
    send: Callable[[DataFrame, int], None] | None = None,
    trigger: str | None = None,
    time_col: str = "arrival_time",
):
    """Start the query that keeps the results of windows over ``rows``; returns the query.

    ``derive`` gets sums per pane and ``keys`` and returns rows with the window's
    bounds. ``send`` gets the rows of finished windows, see :func:`send_finished`.
    """
    panes, windows = _table(spark, f"{out_dir}/panes", PANE), results(spark, out_dir)
    reach = (size_s - slide_s) * 1000

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.unionByName(new)
        return both.groupBy(PANE, *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in both.columns if c != PANE and c not in keys])

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        changes = pane_totals(batch, F.unix_millis(time_col), keys, sums, slide_s).persist()
        touched = changes.select(F.explode(window_starts(size_s, slide_s)).alias(PERIOD[0])).distinct().persist()
        if epoch_id == sinks.BEFORE_FIRST:
            panes.create(changes)
            current = derive(changes)
            windows.create(current)
        else:
            panes.change(changes, add, epoch_id)
            part = lambda shift: F.floor((F.col(PANE) + shift) / PART_MS)
            near = changes.select(F.explode(F.sequence(part(-reach), part(reach)))).distinct().collect()
            current = derive(panes.read(epoch_id, (r[0] for r in near))).join(touched, PERIOD[0], "left_semi")
            if send is not None:
                current.persist()
            # Each touched window has a row, so its part is known before the rows are worked out.
            windows.change(current, lambda old, new: old.join(touched, PERIOD[0], "left_anti").unionByName(new), epoch_id, windows.parts_of(touched))
        if send is not None:
            send_finished(spark, current, out_dir, epoch_id, send)
        for kept in (current, touched, changes):
            kept.unpersist()

    return runner.start(rows, f"{out_dir}/checkpoints/windows", each_batch=each_batch, trigger=trigger)


# Each window is sent once, when it is over. ``<out>/waiting`` holds, per
# micro-batch, the newest rows of windows not sent before it, with the flag
# ``over``; ``<out>/flushed`` names the micro-batches after which a bounded run
# also sent the windows that were not over. Sends are numbered 2n for
# micro-batch n and 2n + 1 for the flush after it.

def send_finished(
    spark: SparkSession, rows: DataFrame, out_dir: str, epoch_id: int, send: Callable[[DataFrame, int], None]
) -> None:
    """Send the windows that are over: a call has arrived after their end.

    ``rows`` are the windows that the micro-batch changed. A late message
    changes a window that was sent already, which is then sent again.
    """
    waiting, seen = rows, rows.select(*PERIOD)
    before = sinks.read_epoch(spark, f"{out_dir}/waiting", epoch_id - 1)
    if before is not None:
        before = before.filter(~F.col("over")).drop("over")
        seen = seen.union(before.select(*PERIOD))
        if sinks.read_epoch(spark, f"{out_dir}/flushed", epoch_id - 1) is None:
            unchanged = before.join(rows.select(*PERIOD).distinct(), list(PERIOD), "left_anti")
            waiting = rows.unionByName(unchanged)
    newest = seen.agg(F.max("period_start_time")).first()[0]
    over = F.coalesce(F.col("period_end_time") <= F.lit(newest), F.lit(False))
    sinks.write_epoch(waiting.withColumn("over", over), f"{out_dir}/waiting", epoch_id)
    written = sinks.read_epoch(spark, f"{out_dir}/waiting", epoch_id)
    send(written.filter("over").drop("over"), 2 * epoch_id)


def send_unfinished(spark: SparkSession, out_dir: str, send: Callable[[DataFrame, int], None]) -> None:
    """Send the windows that are not over when a bounded run has drained its input."""
    waiting = sinks.read_epochs(spark, f"{out_dir}/waiting").filter(~F.col("over"))
    last = waiting.agg(F.max(sinks.EPOCH)).first()[0]
    if last is None or sinks.read_epoch(spark, f"{out_dir}/flushed", last) is not None:
        return
    rows = sinks.read_epoch(spark, f"{out_dir}/waiting", last).filter(~F.col("over")).drop("over")
    send(rows, 2 * last + 1)
    sinks.write_epoch(rows.select(*PERIOD), f"{out_dir}/flushed", last)


def top_from_reasons(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons per window, from counts per window and reason."""
    order = Window.partitionBy(*PERIOD).orderBy(F.col("total_calls").desc(), F.col("call_reason").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*PERIOD, "call_reason", "total_calls", F.col("rank").cast("int"))


def averages(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "avg_call_duration": F.col("total_call_duration") / F.col("total_calls"),
            "avg_queue_duration": F.col("total_queue_duration") / F.col("total_calls"),
            "avg_handling_duration": F.col("total_handling_duration") / F.col("total_calls"),
        }
    )
