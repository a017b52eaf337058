"""How long customers wait, after a dropped call, until an agent serves them.

The next served call of a customer can be days away, and a shared account may hold a
large part of all calls. So calls are looked up per customer and bucket of time, and
what no call of the bucket answers is answered by the first served call of the
customer's next bucket that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 600_000


def served_after(calls: DataFrame) -> DataFrame:
    """Disconnected calls with ``served_after_ms``, null if the customer was never served again.

    ``calls`` has ``customer_id, end_ms, handling_start_ms, handling_end_ms``. A call is
    disconnected if its handling lasted zero or negative time. The wait runs from its
    end to the earliest start of a longer handling, at or after that end.
    """
    served = F.col("handling_end_ms") > F.col("handling_start_ms")
    at = F.when(served, F.col("handling_start_ms")).otherwise(F.col("end_ms"))
    timed = calls.withColumns({"_at": at, "_served": F.when(served, at), "_bucket": F.floor(at / BUCKET_MS)})
    key = ["customer_id", "_bucket"]
    first = timed.groupBy(*key).agg(F.min("_served").alias("_first"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    first = first.select(*key, F.min("_first").over(later).alias("_later"))
    onwards = Window.partitionBy(*key).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = timed.withColumn("_next", F.min("_served").over(onwards)).filter(F.col("_served").isNull()).join(first, key, "left")
    wait = F.coalesce("_next", "_later") - F.col("end_ms")
    return found.withColumn("served_after_ms", wait).drop("_at", "_served", "_bucket", "_next", "_later")
