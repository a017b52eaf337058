"""Batch jobs over raw bus messages (``call_messages``).

Messages are read for the subscribed topics (by default the main and overflow
sites), each position once. A message is a valid call or is rejected with the
first reason that applies; see :mod:`switchboard.functions.messages`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS
from switchboard.functions.times import utc_trunc_seconds
from switchboard.operators import decode, enrich, messages, windows
from switchboard.operators.decode import DEFAULT_TOPICS, POSITION
from switchboard.session import job_dir
from switchboard.sources.tables import read_table


def verdicts(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = DEFAULT_TOPICS, **kw) -> DataFrame:
    return decode.message_verdicts(read_table(spark, tables_dir, "call_messages"), topics, **kw)


def enriched_bus_calls(spark: SparkSession, tables_dir: str, topics=DEFAULT_TOPICS, keep=()) -> DataFrame:
    calls = decode.valid_calls(verdicts(spark, tables_dir, topics, keep=keep))
    carry = ("end_ms", "arrival_time", *[c for c in calls.columns if c in POSITION], *keep)
    return enrich.enrich_calls(enrich.with_time_millis(calls), carry=carry)


def decode_calls(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Valid messages as the 12-field call table plus ``arrival_time``."""
    return decode.valid_calls(verdicts(spark, tables_dir, topics)).select(*CALL_FIELDS, "arrival_time")


def validate_calls(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    on_error: str = "quarantine",
    out_dir: str | None = None,
) -> DataFrame:
    """A verdict for every message: ``reason`` is null for a valid call.

    Writes, in one pass, the valid calls (``status=valid``) and the quarantine
    of rejects with their reason and raw text (``status=rejected``) under
    ``out_dir``, and returns the verdicts read back from there. With
    ``on_error="fail"`` the job stops at the first rejected message instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    v = verdicts(spark, tables_dir, topics, keep=("value",))
    if on_error == "fail":
        v = decode.fail_on_reject(v)
    out_dir = out_dir or job_dir(spark, "validate_calls")
    status = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    v.withColumn("status", status).write.partitionBy("status").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.select(*POSITION, "reason", "value")


def enriched_messages(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Each valid call as the enriched-call message keyed by call id."""
    return messages.enriched_messages(enriched_bus_calls(spark, tables_dir, topics))


def duplicate_call_ids(spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Call ids found in two or more valid messages, with message and distinct-payload counts.

    Payloads are compared by SHA-256 digest, so the raw text never crosses a shuffle.
    """
    v = verdicts(spark, tables_dir, topics, extra={"digest": F.sha2(F.col("value"), 256)})
    calls = v.filter(F.col("reason").isNull())
    out = calls.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("digest").alias("payloads"),
        F.min("kafka_ts").alias("first_arrival"),
        F.max("kafka_ts").alias("last_arrival"),
    )
    return out.filter(F.col("messages") >= 2)


def reject_summary(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Rejected messages per topic, UTC hour of arrival and reason, beside all messages of that hour."""
    from pyspark.sql import Window

    v = verdicts(spark, tables_dir, topics).select(
        "topic", utc_trunc_seconds(F.col("kafka_ts"), 3600).alias("hour"), "reason"
    )
    counts = v.groupBy("topic", "hour", "reason").agg(F.count(F.lit(1)).alias("n"))
    all_in_hour = F.sum("n").over(Window.partitionBy("topic", "hour"))
    out = counts.withColumn("messages", all_in_hour).filter(F.col("reason").isNotNull())
    return out.select("topic", "hour", "reason", F.col("n").alias("rejects"), "messages")


def late_arrivals(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS, lateness_s: float = 30
) -> DataFrame:
    """Valid calls that reached the bus more than ``lateness_s`` seconds after they ended."""
    calls = enrich.with_time_millis(decode.valid_calls(verdicts(spark, tables_dir, topics)))
    late_ms = F.unix_millis(F.col("arrival_time")) - F.col("end_ms")
    out = calls.select(*POSITION, "call_id", "call_end_time", "arrival_time", late_ms.alias("lateness_ms"))
    return out.filter(F.col("lateness_ms") > F.lit(int(lateness_s * 1000)))


def arrival_windows(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS, size_s: int = 60, slide_s: int = 10
) -> DataFrame:
    """Each valid call once per sliding window covering its arrival on the bus."""
    calls = decode.valid_calls(verdicts(spark, tables_dir, topics))
    rows = windows.with_window(calls, F.col("arrival_time"), size_s, slide_s)
    return rows.select(*POSITION, "call_id", *windows.period_bounds())


def learned_call_anomalies(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    min_support: int = 30,
    threshold: float = 4.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each valid bus call against a duration model learned from the call history.

    The model (see :mod:`switchboard.operators.learned`) is fitted on the usable
    ``call_archive`` rows, written under ``out_dir/model`` and read back, then
    applied to every valid message.
    """
    from switchboard.operators import learned

    out_dir = out_dir or job_dir(spark, "learned_call_anomalies")
    history = enrich.enrich_calls(enrich.usable_calls(read_table(spark, tables_dir, "call_archive")))
    learned.fit(history).write.parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    calls = enriched_bus_calls(spark, tables_dir, topics)
    scored = learned.score(calls, model, min_support, threshold)
    return scored.select(
        *POSITION, "call_id", "department", "call_reason", "hour", "total_call_duration",
        "total_queue_duration", "total_handling_duration", "model_level",
        "z_call", "z_queue", "z_handling", "anomaly_score", "is_anomalous",
    )


def reason_surges(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = DEFAULT_TOPICS, min_score: float = 3.0
) -> DataFrame:
    """Call reasons per UTC hour of arrival, beside the calls that their share of the history leads one to expect.

    ``surge_score`` is the difference in units of the square root of the expected
    calls, at least 1; above ``min_score`` the reason surges. Reasons compare exactly.
    """
    arrived = F.unix_millis("kafka_ts")
    calls = verdicts(spark, tables_dir, topics).filter(F.col("reason").isNull()).groupBy(
        (arrived - F.pmod(arrived, F.lit(3_600_000))).alias("hour_start"), "call_reason"
    ).agg(F.count(F.lit(1)).alias("calls"))
    hours = calls.groupBy("hour_start").agg(F.sum("calls").alias("hour_calls"))
    history = enrich.usable_calls(read_table(spark, tables_dir, "call_archive")).groupBy("call_reason").agg(F.count(F.lit(1)).alias("past"))
    all_past = history.agg(F.sum("past")).first()[0] or 1
    expected = F.col("hour_calls") * F.coalesce("past", F.lit(0)) / F.lit(all_past)
    joined = calls.join(hours, "hour_start").join(history, "call_reason", "left").withColumn("expected_calls", expected)
    score = (F.col("calls") - F.col("expected_calls")) / F.sqrt(F.greatest("expected_calls", F.lit(1.0)))
    return joined.withColumn("surge_score", score).select(
        "hour_start", "call_reason", "calls", "expected_calls", "surge_score", (F.col("surge_score") > min_score).cast("int").alias("is_surge")
    )
