"""Anomalous calls.

A call is anomalous when its timeline is impossible (any duration negative, or
queue plus handling longer than the whole call) or when it lasted unusually long
for its department: longer than the department's mean plus ``z`` population
standard deviations of call duration. The baseline is built from history; a
department without a baseline gets only the timeline tests.

The baseline has one row per department. It is joined without a broadcast hint:
Spark broadcasts it when its measured size (file statistics of a written
baseline, or the runtime size of the aggregate under adaptive execution) is
under the broadcast threshold, and otherwise plans a shuffle join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_COLUMNS = ("department", "calls", "mean_call_duration", "std_call_duration")


def department_baseline(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("department").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg(F.col("total_call_duration").cast("double")).alias("mean_call_duration"),
        F.stddev_pop(F.col("total_call_duration").cast("double")).alias("std_call_duration"),
    )


def impossible_timeline() -> F.Column:
    call, queue, handling = (F.col(c) for c in ("total_call_duration", "total_queue_duration", "total_handling_duration"))
    return (call < 0) | (queue < 0) | (handling < 0) | ((queue + handling) > call)


def flag_anomalies(enriched: DataFrame, baseline: DataFrame, z: float = 3.0) -> DataFrame:
    """Set ``Anomalous_call`` from the timeline tests and the department baseline."""
    base = baseline.select(
        "department", F.col("mean_call_duration").alias("_mean"), F.col("std_call_duration").alias("_std")
    )
    long_call = F.col("total_call_duration") > F.col("_mean") + F.lit(z) * F.col("_std")
    flag = (impossible_timeline() | F.coalesce(long_call, F.lit(False))).cast("int")
    cols = [flag.alias("Anomalous_call") if c == "Anomalous_call" else F.col(c) for c in enriched.columns]
    return enriched.join(base, "department", "left").select(*cols)
