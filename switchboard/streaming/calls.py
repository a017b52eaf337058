"""Shared stream preparation: verdicts, enriched calls and the quarantine query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.functions.messages import CALL_FIELDS
from switchboard.operators import decode, enrich
from switchboard.operators.decode import DEFAULT_TOPICS, POSITION
from switchboard.streaming import sinks
from switchboard.streaming.seen import first_deliveries
from switchboard.streaming.sources import Kafka, kafka_messages, landed_messages

# Output topics of the application: enriched calls, window metrics, ranked reasons.
OUTPUT_TOPICS = ("call_enriched", "call_metrics", "top_5_call_reason")


def message_stream(
    spark: SparkSession,
    tables_dir: str | None,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    bootstrap_servers: str | Kafka | None = None,
) -> DataFrame:
    """Raw messages from Kafka when servers are given, else from the landed table."""
    if bootstrap_servers:
        return kafka_messages(spark, bootstrap_servers, topics)
    return landed_messages(spark, tables_dir, topics)


def verdict_stream(
    spark: SparkSession,
    tables_dir: str | None,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    keep: Sequence[str] = (),
    bootstrap_servers: str | Kafka | None = None,
) -> DataFrame:
    """One verdict per position, however late it arrives. Messages are
    de-duplicated before parsing, so the JSON work runs after that shuffle on
    all its tasks. A kept ``value`` stays only with rejects: valid calls have
    their fields, and their text would take most of the room."""
    unique = first_deliveries(message_stream(spark, tables_dir, topics, bootstrap_servers))
    verdicts = decode.message_verdicts(unique, topics=None, keep=keep, dedupe=False)
    return verdicts.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))) if "value" in keep else verdicts


def enriched_stream(verdicts: DataFrame) -> DataFrame:
    """Valid calls, enriched, with ``end_ms``, ``arrival_time`` and position."""
    calls = enrich.with_time_millis(decode.valid_calls(verdicts))
    return enrich.enrich_calls(calls, carry=("end_ms", "arrival_time", *POSITION))


QUARANTINE_COLUMNS = (*POSITION, "kafka_ts", "reason", "value")


def write_quarantine(verdicts: DataFrame, path: str, epoch_id: int) -> None:
    sinks.write_epoch(decode.rejects(verdicts).select(*QUARANTINE_COLUMNS), path, epoch_id)


# Decoded landing: every message parsed once, for all downstream stages.

DECODED_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, reason string, "
    "call_id int, call_group_id int, call_start_time string, call_queue_start_time string, "
    "call_queue_end_time string, call_handling_start_time string, call_handling_end_time string, "
    "call_end_time string, department string, customer_id string, product string, call_reason string, "
    "value string, status string"
)


def start_decoded_landing(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    trigger: str | None = None,
    bootstrap_servers: str | Kafka | None = None,
) -> StreamingQuery:
    """Decode each message once into ``out_dir/decoded``, partitioned by
    ``status``: ``valid`` calls (decoded fields) and ``rejected`` messages (the
    quarantine: reason and raw text). Spark's file sink commits each
    micro-batch exactly once, and downstream streams read only committed files.
    """
    verdicts = verdict_stream(spark, tables_dir, topics, keep=("value",), bootstrap_servers=bootstrap_servers)
    rejected = F.col("reason").isNotNull()
    landed = verdicts.select(
        *POSITION, "kafka_ts", "reason", *CALL_FIELDS, "value",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
    )
    return (
        landed.writeStream.format("parquet")
        .option("path", f"{out_dir}/decoded")
        .option("checkpointLocation", f"{out_dir}/checkpoints/decoded")
        .partitionBy("status")
        .trigger(**({"availableNow": True} if trigger is None else {"processingTime": trigger}))
        .start()
    )


def decoded_stream(spark: SparkSession, out_dir: str, valid_only: bool = True) -> DataFrame:
    """The decoded landing read back as a stream.

    Valid calls are told by their null ``reason``, not by the partition column:
    a stream that starts before the first file lands knows no partitions.
    """
    stream = spark.readStream.schema(DECODED_SCHEMA).parquet(f"{out_dir}/decoded")
    return stream.filter(F.col("reason").isNull()) if valid_only else stream
