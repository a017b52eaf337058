"""How many calls a department keeps waiting and handles at once.

Each wait and each handling is cut at the bounds of time slots, so a slot knows the
calls that were open when it began. Starts and ends are first summed per millisecond,
which bounds the rows of a slot whatever the number of calls; running sums then give
the number of open calls at every instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def department_load(calls: DataFrame, slot_s: int = 600) -> DataFrame:
    """Per department and slot: ``peak_waiting, peak_handling, waiting_ms, handling_ms``.

    ``calls`` has ``department`` and the bounds of waiting (``queue_*_ms``) and
    handling (``handling_*_ms``). A span holds its start but not its end; one of zero
    or negative length is left out. Slots without any span have no row.
    """
    slot_ms = slot_s * 1000
    kinds = {"waiting": ("queue_start_ms", "queue_end_ms"), "handling": ("handling_start_ms", "handling_end_ms")}
    spans = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(a).alias("start"), F.col(b).alias("end")) for k, (a, b) in kinds.items()])
    spans = calls.select("department", F.inline(spans)).filter(F.col("end") > F.col("start"))
    slot = lambda t: t - F.pmod(t, F.lit(slot_ms))
    slots = F.sequence(slot(F.col("start")), slot(F.col("end") - 1), F.lit(slot_ms).cast("bigint"))
    cut = spans.withColumn("slot_start", F.explode(slots))
    start, end = F.greatest("start", "slot_start"), F.least(F.col("end"), F.col("slot_start") + slot_ms)
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("open"), (end - start).alias("ms")), F.struct(end.alias("at"), F.lit(-1).alias("open"), F.lit(0).cast("bigint").alias("ms")))
    events = cut.select("department", "slot_start", "kind", F.inline(changes))
    of = lambda kind, c: F.sum(F.when(F.col("kind") == kind, F.col(c)).otherwise(0))
    instants = events.groupBy("department", "slot_start", "at").agg(*[of(k, c).alias(f"{c}_{k}") for k in kinds for c in ("open", "ms")])
    so_far = Window.partitionBy("department", "slot_start").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumns({f"now_{k}": F.sum(f"open_{k}").over(so_far) for k in kinds})
    return running.groupBy("department", "slot_start").agg(
        *[F.max(f"now_{k}").alias(f"peak_{k}") for k in kinds], *[F.sum(f"ms_{k}").alias(f"{k}_ms") for k in kinds]
    )
