"""Repeat-call counter.

For a call ending at t, count the same customer's calls ending in
[t - lookback, t). Calls ending in the same millisecond do not count each other;
a repeated row counts as another call.

A window function partitioned by customer alone would put every call of a busy
customer (the shared "unidentified caller" account holds a tenth of all calls)
into one task. Instead time is cut into buckets one lookback long: a call in
bucket b can only be preceded, within the lookback, by calls in buckets b - 1
and b. Each call is therefore emitted twice: as a counted row in its own bucket
and as a source-only copy in the next bucket. The range frame then runs per
(customer, bucket), so even the busiest customer is split by time, and the work
is one shuffle of twice the (narrow) rows with no pairs generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_repeat_counter(
    calls: DataFrame,
    lookback_s: float = 60,
    time_ms: str = "end_ms",
    key: str = "customer_id",
    out: str = "repeat_call_counter",
) -> DataFrame:
    lookback = int(round(lookback_s * 1000))
    if lookback <= 0:
        raise ValueError("lookback must be positive")
    bucket = F.floor(F.col(time_ms) / F.lit(lookback)).cast("bigint")
    roles = F.explode(
        F.array(
            F.struct(bucket.alias("bucket"), F.lit(True).alias("counted")),
            F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("counted")),
        )
    )
    others = [c for c in calls.columns if c not in (key, time_ms, out)]
    spread = calls.withColumn("_role", roles).select(
        key,
        time_ms,
        F.col("_role.bucket").alias("_bucket"),
        F.col("_role.counted").alias("_counted"),
        *[F.when(F.col("_role.counted"), F.col(c)).alias(c) for c in others],
    )
    frame = Window.partitionBy(key, "_bucket").orderBy(time_ms).rangeBetween(-lookback, -1)
    counted = spread.withColumn(out, F.count(F.lit(1)).over(frame).cast("int"))
    cols = [c if c != out else F.col(out) for c in calls.columns]
    if out not in calls.columns:
        cols.append(F.col(out))
    return counted.filter(F.col("_counted")).select(*cols)
