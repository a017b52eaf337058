"""Micro-batch outputs.

``write_epoch`` puts one micro-batch's rows under ``<path>/epoch=<batch id>``,
replacing that folder if the batch runs again after a failure: the output of a
batch is written exactly once however often it is retried. Readers see the
table as the union of epochs.

``publish`` sends (key, value) messages to a Kafka topic when servers are
given, and otherwise lands them in a message table per topic, with the same
once-per-batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from switchboard.streaming.sources import Kafka

EPOCH = "epoch"

#: Batch id of the empty micro-batch that gives a running job's tables their columns.
BEFORE_FIRST = -1

#: Folder number of calls that were recovered from rejected messages after their micro-batch.
REPAIRED = -2


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    mode = "ignore" if epoch_id < 0 else "overwrite"
    df.write.mode(mode).parquet(f"{path}/{EPOCH}={epoch_id}")


def read_epoch(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """Rows of one micro-batch, or None when it wrote none here."""
    try:
        return spark.read.parquet(f"{path}/{EPOCH}={epoch_id}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(f"{path}/{EPOCH}=*")


def add_repaired(calls: DataFrame, path: str, key: Sequence[str]) -> None:
    """Add rows to the table at ``path`` outside any micro-batch; those added before are left out."""
    before = read_epoch(calls.sparkSession, path, REPAIRED)
    if before is not None:
        calls = calls.join(before.select(*key), list(key), "left_anti").select(*before.columns)
    calls.write.mode("append").parquet(f"{path}/{EPOCH}={REPAIRED}")


def publish(
    messages: DataFrame,
    topic: str,
    epoch_id: int,
    servers: str | Kafka | None = None,
    messages_dir: str | None = None,
) -> None:
    """Send ``key``/``value`` rows to ``topic`` (Kafka) or land them under ``messages_dir/topic``."""
    if servers:
        kafka = Kafka.of(servers)
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**kafka.options)
            .option("kafka.bootstrap.servers", kafka.servers)
            .option("topic", topic)
            .save()
        )
    elif messages_dir:
        write_epoch(messages.select("key", "value"), f"{messages_dir}/{topic}", epoch_id)
