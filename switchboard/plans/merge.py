"""Fold newly delivered call messages into the call history.

The history holds each distinct call record once. Two records are the same when all
12 call fields are equal, null to null; the earliest arrival stays. A merge can thus
be repeated, or made in portions, without changing its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS
from switchboard.operators import decode
from switchboard.operators.decode import DEFAULT_TOPICS, POSITION
from switchboard.session import job_dir
from switchboard.sources.keyed import KeyedTable
from switchboard.sources.tables import read_table


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The merged history; a part holds the calls that name one day as their start."""
    return KeyedTable(spark, path, F.xxhash64(F.substring("call_start_time", 1, 10)))


def _once(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy(*CALL_FIELDS).agg(F.min("arrival_time").alias("arrival_time"))


def _records(calls: DataFrame) -> DataFrame:
    ids = ("call_id", "call_group_id")
    return calls.select(*[F.col(c).cast("bigint").alias(c) if c in ids else c for c in CALL_FIELDS], "arrival_time")


def call_history_merge(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = DEFAULT_TOPICS, out_dir: str | None = None
) -> DataFrame:
    """Merge the valid messages of ``call_messages`` into the history and return it.

    A first run starts the history ``out_dir/history`` from ``call_archive``, whose
    rows are taken as they are. Later runs on the same ``out_dir`` rewrite only the
    days that their messages touch. Rejected messages go to a folder for each run
    under ``out_dir/quarantine``, with their reason.
    """
    out_dir = out_dir or job_dir(spark, "call_history_merge")
    history = history_table(spark, f"{out_dir}/history")
    if history.version() is None:
        history.change(_records(read_table(spark, tables_dir, "call_archive")), _once)
    verdicts = decode.message_verdicts(read_table(spark, tables_dir, "call_messages"), topics, keep=("value",))
    decoded = job_dir(spark, "call_history_merge/decoded")
    verdicts.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(decoded)
    verdicts = spark.read.parquet(decoded)
    decode.rejects(verdicts).select(*POSITION, "kafka_ts", "reason", "value").write.parquet(f"{out_dir}/quarantine/{decoded.rsplit('/', 1)[1]}")
    history.change(_records(decode.valid_calls(verdicts)), _once)
    return history.read()
