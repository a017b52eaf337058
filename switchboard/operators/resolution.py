"""Whether a served call settled its matter, or the customer called about it again.

The next call about the same matter can be days away, and a shared account may hold a
large part of all calls. So calls are put in order per customer, reason and bucket of
time; a call whose neighbour lies outside its bucket takes it from the nearest bucket
that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 600_000


def judged_calls(calls: DataFrame, within_ms: int, until_ms: int | None) -> DataFrame:
    """``department, call_reason, resolved`` of the served calls that can be judged.

    ``calls`` has these two columns, ``customer_id``, ``start_ms``, ``end_ms`` and the
    bounds of handling. A call is resolved unless another one with its customer and
    reason starts within ``within_ms`` of its end. It can be judged if its handling has
    a positive length and that time is over at ``until_ms``.
    """
    until = F.col("end_ms") + within_ms
    served = (F.col("handling_end_ms") > F.col("handling_start_ms")) & (until <= F.lit(until_ms).cast("bigint"))
    # A call that ends before it starts can lie in its own span. It is judged by the starts on
    # both sides of its own, and every other call by the first start at or after its end.
    inside = F.col("start_ms").between(F.col("end_ms"), until)
    moments = F.array(
        F.struct(F.col("start_ms").alias("at"), F.col("start_ms").alias("started"), (served & inside).alias("judged")),
        F.struct(F.col("end_ms").alias("at"), F.lit(None).cast("bigint").alias("started"), (served & ~inside).alias("judged")),
    )
    events = calls.select("customer_id", "call_reason", "department", "end_ms", F.inline(moments))
    events = events.where("started is not null or judged").withColumn("bucket", F.floor(F.col("at") / BUCKET_MS))

    key = ["customer_id", "call_reason", "bucket"]
    before = Window.partitionBy(*key[:2]).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key[:2]).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = events.groupBy(*key).agg(F.min("started").alias("first"), F.max("started").alias("last")).select(
        *key, F.max("last").over(before).alias("earlier"), F.min("first").over(after).alias("later")
    )
    near = events.withColumns({"previous": _neighbour("lag", key), "next": _neighbour("lead", key)}).where("judged")
    found = near.join(buckets, key)
    again = F.coalesce("next", "later") <= F.col("end_ms") + within_ms
    again_before = F.col("started").isNotNull() & (F.coalesce("previous", "earlier") >= F.col("end_ms"))
    resolved = ~(F.coalesce(again, F.lit(False)) | F.coalesce(again_before, F.lit(False)))
    return found.select("department", "call_reason", resolved.alias("resolved"))


def _neighbour(side: str, key: list[str]) -> Column:
    """The nearest start before (``lag``) or after (``lead``) a moment. Ends come before starts of the same time."""
    return F.expr(f"{side}(started) IGNORE NULLS OVER (PARTITION BY {', '.join(key)} ORDER BY at, started NULLS FIRST)")
