"""Drop redelivered messages without a time limit.

A message is known by its topic, partition and offset. Offsets of a partition are
handed out in a row, so those seen so far form few ranges, however many messages
there were and however late one arrives. The ranges are Spark streaming state, kept
per block of offsets: a restart continues with them, and each message passes once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets in one block. Blocks stay this small however much a partition holds, so they spread evenly over the tasks.
BLOCK = 4096
Ranges = tuple[np.ndarray, np.ndarray]


def is_seen(ranges: Ranges, numbers: np.ndarray) -> np.ndarray:
    """Whether each number lies in one of the ranges ``(first numbers, last numbers)``."""
    first, last = ranges
    at = np.searchsorted(first, numbers, "right") - 1
    return (at >= 0) & (numbers <= last[np.maximum(at, 0)]) if len(first) else np.zeros(len(numbers), bool)


def add_numbers(ranges: Ranges, numbers: np.ndarray) -> Ranges:
    """The ranges that also cover ``numbers``; neighbours become one range."""
    first, last = (np.concatenate([r, numbers]) for r in ranges)
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    opens = np.ones(len(first), bool)
    opens[1:] = first[1:] > reach[:-1] + 1
    return first[opens], reach[np.append(np.flatnonzero(opens)[1:], len(first)) - 1] if len(first) else reach


def _keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = tuple(np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        numbers = frame["kafka_offset"].to_numpy(np.int64) % BLOCK
        new = ~is_seen(ranges, numbers) & ~frame["kafka_offset"].duplicated().to_numpy()
        ranges = add_numbers(ranges, np.unique(numbers[new]))
        yield frame[new].drop(columns="_block")
    state.update(tuple(r.tolist() for r in ranges))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The messages of a stream, each position once, its first delivery."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Instants cross Python as numbers, which no time zone changes.
    blocks = messages.withColumns({"kafka_ts": F.unix_micros("kafka_ts"), "_block": F.floor(F.col("kafka_offset") / BLOCK)})
    new = blocks.groupBy("topic", "kafka_partition", "_block").applyInPandasWithState(
        _keep_new, blocks.drop("_block").schema, "first array<int>, last array<int>", "append", GroupStateTimeout.NoTimeout
    )
    return new.withColumn("kafka_ts", F.timestamp_micros("kafka_ts"))
