"""Streaming sources of raw call messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.decode import DEFAULT_TOPICS, select_topics
from switchboard.sources.tables import read_table, table_glob

MESSAGE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")


@dataclass(frozen=True)
class Kafka:
    """How a job connects to the bus.

    ``starting_offsets`` defaults to the earliest position so that a first run
    sees the messages already on the bus; ``"latest"`` sees only new ones.
    ``max_offsets_per_trigger`` bounds a micro-batch, the first one included.
    ``options`` go to Spark's Kafka source or sink as they are, client settings
    with the prefix ``kafka.`` (for instance ``kafka.security.protocol``).
    """

    servers: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, servers: str | Kafka) -> Kafka:
        return servers if isinstance(servers, cls) else cls(servers)

    def source_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        """Options of the source that subscribes to ``topics``; ``None`` subscribes to every topic."""
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": self.starting_offsets,
            **({"subscribePattern": ".*"} if topics is None else {"subscribe": ",".join(topics)}),
        }
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options


def kafka_messages(
    spark: SparkSession, servers: str | Kafka, topics: Sequence[str] | None = DEFAULT_TOPICS
) -> DataFrame:
    """Subscribe to ``topics``; each record's value and key as text, with its position and timestamp."""
    reader = spark.readStream.format("kafka").options(**Kafka.of(servers).source_options(topics))
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def landed_messages(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landed ``call_messages`` table read as a stream of files, new files as they appear."""
    schema = read_table(spark, tables_dir, "call_messages").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(table_glob(tables_dir, "call_messages")).select(*MESSAGE_COLUMNS)
    return select_topics(stream, topics)
