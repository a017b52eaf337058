"""Decoding and validating raw bus messages.

A message is identified by its position (topic, kafka_partition, kafka_offset);
a landing re-run can repeat a position, and such rows are copies, so each
position counts once. The same call delivered at two positions is two messages.

Parsing happens before de-duplication so that only parsed, narrow columns
(never the raw text, unless asked for) cross the shuffle on the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS, with_verdict

# Topics a call job subscribes to unless told otherwise: the main site and the
# overflow site. The test-traffic topic is left out.
DEFAULT_TOPICS = ("callcentre.calls", "callcentre.calls.overflow")

POSITION = ("topic", "kafka_partition", "kafka_offset")


def select_topics(messages: DataFrame, topics: Sequence[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Keep messages of the subscribed topics; ``None`` keeps every topic."""
    if topics is None:
        return messages
    return messages.filter(F.col("topic").isin(list(topics)))


def message_verdicts(
    messages: DataFrame,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    keep: Sequence[str] = (),
    fraction: str = "millis",
    dedupe: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct position: position, ``kafka_ts``, ``reason`` (null when
    valid), the 12 decoded call fields, any input columns in ``keep`` (for
    instance ``value`` or ``msg_key``) and any ``extra`` expressions over them."""
    raw_cols = [*POSITION, "kafka_ts", "value", *[c for c in keep if c not in (*POSITION, "kafka_ts", "value")]]
    judged = with_verdict(select_topics(messages, topics).select(*raw_cols), "value", fraction)
    cols = [F.col(c) for c in POSITION] + [F.col("kafka_ts")]
    cols += [F.col(c) for c in keep if c not in POSITION and c != "kafka_ts"]
    cols += [expr.alias(name) for name, expr in (extra or {}).items()]
    cols += [F.col(name) for name in ("reason", *CALL_FIELDS)]
    parsed = judged.select(*cols)
    # Copies of a position are alike, so the position alone is the key. Columns
    # that the caller does not use are pruned below the shuffle.
    return parsed.dropDuplicates(list(POSITION)) if dedupe else parsed


def valid_calls(verdicts: DataFrame) -> DataFrame:
    """Valid messages as the 12-field call table plus ``arrival_time`` (= kafka_ts).

    Position columns are kept when present, for jobs that need them.
    """
    extra = [c for c in verdicts.columns if c in POSITION]
    return verdicts.filter(F.col("reason").isNull()).select(
        *CALL_FIELDS, F.col("kafka_ts").alias("arrival_time"), *extra
    )


def rejects(verdicts: DataFrame) -> DataFrame:
    """Messages that failed validation, with their reason."""
    return verdicts.filter(F.col("reason").isNotNull())


def fail_on_reject(verdicts: DataFrame) -> DataFrame:
    """Stop the job at the first rejected message instead of quarantining it."""
    stop = F.raise_error(
        F.concat(F.lit("rejected call message ("), F.col("reason"), F.lit(") at "),
                 F.concat_ws("/", *[F.col(c).cast("string") for c in POSITION]))
    )
    return verdicts.withColumn("reason", F.when(F.col("reason").isNotNull(), stop))
