"""Repeat-call counter for calls that arrive in micro-batches.

For a call ending at t, count the same customer's calls ending in
[t - lookback, t) that arrived before it: an earlier arrival time, or the same
arrival time and an earlier (topic, partition, offset). A call is counted once,
when it is processed; its count covers the calls processed before it or in the
same micro-batch.

The ends of all calls are kept in a table, in parts by end time, so a call finds its
predecessors however late it arrives. Time is cut into buckets, and customers are
spread over as many groups as the cluster has cores; the busiest customer is split by
time. In a group, calls are sorted once and all counts are taken together.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.decode import POSITION
from switchboard.operators.enrich import ENRICHED_COLUMNS
from switchboard.sources.keyed import KeyedTable

#: Length of a bucket of end times, unless the lookback is longer.
BUCKET_MS = 600_000
SOURCE = ("customer_id", "end_ms", "arrival_us", *POSITION)


def ends_table(spark, path: str, lookback_ms: int) -> KeyedTable:
    return KeyedTable(spark, path, F.floor(F.col("end_ms") / max(BUCKET_MS, lookback_ms)))


def count_below(values: np.ndarray, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of ``values[:stop]`` are less than ``limit``.

    Values are split by one bit after the other, from the highest down, and all
    queries follow at once.
    """
    out, low, high = np.zeros(len(stop), np.int64), np.zeros(len(stop), np.int64), np.asarray(stop, np.int64)
    for bit in range(int(max(values.max(initial=0), limit.max(initial=0))).bit_length() - 1, -1, -1):
        one = (values >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~one)])
        up = (limit >> bit & 1).astype(bool)
        low_zeros, high_zeros = zeros[low], zeros[high]
        out += np.where(up, high_zeros - low_zeros, 0)
        low = np.where(up, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(up, zeros[-1] + high - high_zeros, high_zeros)
        values = np.concatenate([values[~one], values[one]])
    return out


def count_preceding(calls: pd.DataFrame, lookback_ms: int) -> np.ndarray:
    """For each call, those of its customer ending in [end - lookback, end) that arrived before it."""
    place = np.empty(len(calls), np.int64)
    place[calls[["arrival_us", *POSITION]].reset_index(drop=True).sort_values(["arrival_us", *POSITION]).index] = np.arange(len(calls))
    ends = calls["end_ms"].to_numpy(np.int64)
    ends = ends - ends.min() + lookback_ms
    # Customers lie further apart than a lookback reaches.
    key = pd.factorize(calls["customer_id"])[0].astype(np.int64) * (ends.max() + lookback_ms + 1) + ends
    order = np.argsort(key, kind="stable")
    first, last = (np.searchsorted(key[order], k) for k in (key - lookback_ms, key))
    return count_below(place[order], last, place) - count_below(place[order], first, place)


def with_repeat_counter(calls: DataFrame, earlier: DataFrame, lookback_ms: int) -> DataFrame:
    """``calls`` of a micro-batch with their counts; ``earlier`` holds the ends of calls processed before."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bucket = F.floor(F.col("end_ms") / max(BUCKET_MS, lookback_ms))
    old = earlier.select(*SOURCE, *[F.lit(None).cast(calls.schema[c].dataType).alias(c) for c in ENRICHED_COLUMNS if c != "customer_id"], F.lit(False).alias("new"))
    new = calls.select(*SOURCE, *[c for c in ENRICHED_COLUMNS if c != "customer_id"], F.lit(True).alias("new"))
    # A call is counted in its own bucket and also precedes calls of the next one.
    role = F.explode(F.array(F.struct(bucket.alias("bucket"), F.col("new").alias("counted")), F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("counted"))))
    salts = calls.sparkSession.sparkContext.defaultParallelism
    rows = old.unionByName(new).withColumn("role", role).select("*", "role.*", F.pmod(F.xxhash64("customer_id"), F.lit(salts)).alias("salt"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        counted = group["counted"].to_numpy(bool)
        if counted.any():
            group["repeat_call_counter"] = count_preceding(group, lookback_ms)
        return group.loc[counted, list(ENRICHED_COLUMNS)]

    return rows.groupBy("bucket", "salt").applyInPandas(count, calls.select(*ENRICHED_COLUMNS).schema)
