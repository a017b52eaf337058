"""Recover calls from rejected messages whose content is still clear.

Some producers send single quotes, wrap the call in an array, quote its ids or write
times in a slightly different form. Such a message says what the call was; it is put
right and judged again. Nothing is guessed, so all other messages stay rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS, clear_text, with_verdict
from switchboard.operators import decode, enrich
from switchboard.operators.decode import DEFAULT_TOPICS, POSITION
from switchboard.session import job_dir
from switchboard.sources.tables import read_table
from switchboard.streaming import sinks


def repaired_messages(rejects: DataFrame) -> DataFrame:
    """``rejects`` with ``repaired`` (1 or 0) and the enriched call, null where the message stays rejected.

    ``rejects`` has the message position, ``kafka_ts``, ``reason`` and ``value``.
    """
    kept = [*POSITION, "kafka_ts", "value", "rejected_for"]
    judged = with_verdict(
        rejects.withColumnRenamed("reason", "rejected_for").withColumn("clear", clear_text(F.col("value"))), "clear", lenient=True
    )
    valid = F.col("reason").isNull()
    calls = judged.select(*kept, valid.cast("int").alias("repaired"), *[F.when(valid, F.col(c)).alias(c) for c in CALL_FIELDS])
    enriched = enrich.enrich_calls(enrich.with_time_millis(calls), carry=(*kept, "repaired", "end_ms"))
    stubs = {c: F.when(F.col("repaired") == 1, F.col(c)) for c in ("repeat_call_counter", "Anomalous_call")}
    return enriched.withColumns(stubs).withColumnRenamed("rejected_for", "reason")


def quarantine_repair(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = DEFAULT_TOPICS,
    out_dir: str | None = None, calls_dir: str | None = None,
) -> DataFrame:
    """Every rejected message with its reason and, where it could be repaired, its enriched call.

    Repaired calls are added to the table of enriched calls ``calls_dir``, for instance
    the folder ``enriched`` of ``enriched_call_stream``, each message once however often
    the job runs. By default that is a table of its own under ``out_dir``. The other
    messages go to ``out_dir/quarantine`` with their reason and text.
    """
    out_dir = out_dir or job_dir(spark, "quarantine_repair")
    verdicts = decode.message_verdicts(read_table(spark, tables_dir, "call_messages"), topics, keep=("value",))
    judged = job_dir(spark, "quarantine_repair/judged")
    repaired_messages(decode.rejects(verdicts).select(*POSITION, "kafka_ts", "reason", "value")).write.parquet(judged)
    messages = spark.read.parquet(judged)

    calls = messages.where("repaired = 1").withColumnRenamed("kafka_ts", "arrival_time")
    calls = calls.select(*enrich.ENRICHED_COLUMNS, "end_ms", "arrival_time", *POSITION)
    sinks.add_repaired(calls, calls_dir or f"{out_dir}/enriched", POSITION)
    left = messages.where("repaired = 0").select(*POSITION, "kafka_ts", "reason", "value")
    left.write.parquet(f"{out_dir}/quarantine/{judged.rsplit('/', 1)[1]}")
    return messages.select(*POSITION, "reason", "repaired", *enrich.ENRICHED_COLUMNS)
