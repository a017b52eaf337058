"""Streaming jobs of the call-centre application.

Each job takes ``(spark, tables_dir, **options)``. By default it replays the
landed ``call_messages`` table as a stream, processes what is available, stops,
and returns its output table. Pass ``bootstrap_servers`` (a server list, or a
:class:`~switchboard.streaming.sources.Kafka` with start position, rate limit
and client options) to read the bus itself, ``trigger="10 seconds"`` to keep
running (the job then returns a :class:`~switchboard.streaming.runner.Running`
as soon as its queries start: its ``output()`` is the table as of now), and
``out_dir`` to reuse a checkpoint: running a job again on the same ``out_dir``
resumes where it stopped.

Messages are validated as in :mod:`switchboard.functions.messages`; rejects go
to a quarantine table and never stop a job. Windowed jobs, the repeat counter,
the reject monitor and the application first land every message decoded once
(``out_dir/decoded``, partitioned by ``status``: valid calls and the
quarantine) through Spark's exactly-once file sink, and stream from there.
Windows are by arrival time on the bus, 60 s sliding by 10 s unless stated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS, REJECT_REASONS
from switchboard.operators import anomalies, decode, enrich, messages, panes, products
from switchboard.operators.decode import DEFAULT_TOPICS, POSITION
from switchboard.operators.metrics import METRIC_COLUMNS, SUMMED
from switchboard.operators.serving import DASHBOARD_COLUMNS, dashboard_rows
from switchboard.operators.windows import PERIOD, sliding_window, with_period_bounds
from switchboard.session import job_dir
from switchboard.sources.keyed import KeyedTable
from switchboard.sources.tables import read_table
from switchboard.streaming import repeats, runner, sinks, windowed
from switchboard.streaming.calls import (
    OUTPUT_TOPICS,
    decoded_stream,
    enriched_stream,
    start_decoded_landing,
    message_stream,
    verdict_stream,
    write_quarantine,
)
from switchboard.streaming.runner import Running
from switchboard.streaming.seen import first_deliveries
from switchboard.streaming.sources import Kafka

Topics = Sequence[str]


def _messages_dir(out_dir: str) -> str:
    return f"{out_dir}/messages"


def read_published(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """Messages a job landed for ``topic`` (when not publishing to Kafka)."""
    return sinks.read_epochs(spark, f"{_messages_dir(out_dir)}/{topic}").drop(sinks.EPOCH)


# Landing and decoding.

def call_message_landing(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Land every message of the subscribed topics once per position, bytes as delivered."""
    out_dir = out_dir or job_dir(spark, "call_message_landing")
    landed = first_deliveries(message_stream(spark, tables_dir, topics, bootstrap_servers)).select(
        *POSITION, "msg_key", "value", F.col("kafka_ts").alias("arrival_time")
    )
    q = runner.start(landed, f"{out_dir}/checkpoints/landing", sink_path=f"{out_dir}/table", trigger=trigger)
    return runner.result(trigger, [q], lambda: spark.read.schema(landed.schema).parquet(f"{out_dir}/table"))


def call_decode_quarantine(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Valid decoded calls to ``out_dir/calls`` and rejects with reasons to ``out_dir/quarantine``."""
    out_dir = out_dir or job_dir(spark, "call_decode_quarantine")
    verdicts = verdict_stream(spark, tables_dir, topics, keep=("value",), bootstrap_servers=bootstrap_servers)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        calls = decode.valid_calls(batch).select(*CALL_FIELDS, "arrival_time", *POSITION)
        sinks.write_epoch(calls, f"{out_dir}/calls", epoch_id)
        write_quarantine(batch, f"{out_dir}/quarantine", epoch_id)
        batch.unpersist()

    q = runner.start(verdicts, f"{out_dir}/checkpoints/decode", each_batch=each_batch, trigger=trigger)
    return runner.result(
        trigger, [q], lambda: sinks.read_epochs(spark, f"{out_dir}/calls").select(*CALL_FIELDS, "arrival_time")
    )


def _enriched_query(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, transform=None,
                    publish_topic: str | None = OUTPUT_TOPICS[0], publish_servers=None, name="enriched", write=None):
    verdicts = verdict_stream(spark, tables_dir, topics, keep=("value",), bootstrap_servers=bootstrap_servers)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        calls = enriched_stream(batch)
        if transform is not None:
            calls = transform(calls)
        if write is not None:
            write(calls, epoch_id)
        else:
            sinks.write_epoch(calls, f"{out_dir}/{name}", epoch_id)
        if publish_topic:
            written = spark.read.parquet(f"{out_dir}/{name}/{sinks.EPOCH}={epoch_id}")
            sinks.publish(messages.enriched_messages(written), publish_topic, epoch_id,
                          publish_servers, _messages_dir(out_dir))
        write_quarantine(batch, f"{out_dir}/quarantine", epoch_id)
        batch.unpersist()

    return runner.start(verdicts, f"{out_dir}/checkpoints/{name}", each_batch=each_batch, trigger=trigger)


def enriched_call_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    publish_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Decode and enrich each call and publish it to ``call_enriched`` keyed by call id."""
    out_dir = out_dir or job_dir(spark, "enriched_call_stream")
    q = _enriched_query(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers,
                        publish_servers=publish_servers)
    key = F.col("call_id").cast("string").alias("key")
    return runner.result(
        trigger, [q], lambda: sinks.read_epochs(spark, f"{out_dir}/enriched").select(key, *enrich.ENRICHED_COLUMNS)
    )


#: Call ids in one part of the table of calls. Ids are issued in a row, so new calls touch few parts.
CALLS_PER_PART = 100_000


def enriched_call_upsert(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """One row per call id, the latest delivered message winning.

    Each micro-batch is merged into the table ``out_dir/calls`` by call id. The row
    with the greatest (arrival time, topic, partition, offset) stays, so an older
    message that comes late never replaces a newer one.
    """
    out_dir = out_dir or job_dir(spark, "enriched_call_upsert")
    table = KeyedTable(spark, f"{out_dir}/calls", F.floor(F.col("call_id") / CALLS_PER_PART))
    order = F.struct("arrival_time", *POSITION)
    cols = [*enrich.ENRICHED_COLUMNS, "arrival_time", *POSITION]

    def newest(calls: DataFrame) -> DataFrame:
        return calls.groupBy("call_id").agg(F.max_by(F.struct(*cols), order).alias("w")).select("w.*")

    def merge(calls: DataFrame, epoch_id: int) -> None:
        if epoch_id == sinks.BEFORE_FIRST:
            table.create(calls.select(*cols))
        else:
            table.change(calls.select(*cols), lambda old, new: newest(old.unionByName(new)), epoch_id)

    q = _enriched_query(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, publish_topic=None, write=merge)
    return runner.result(trigger, [q], lambda: table.read().select(*enrich.ENRICHED_COLUMNS, "arrival_time"))


def product_join_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Enriched calls with product attributes from the product file (left join on the exact code).

    The product file is checked and reduced to one row per code before the
    stream first starts, written next to the job's output, and joined as a static
    table. A restart on the same ``out_dir`` uses the same table.
    """
    out_dir = out_dir or job_dir(spark, "product_join_stream")
    latest = _table_of_first_start(spark, f"{out_dir}/products", lambda: products.latest_products(read_table(spark, tables_dir, "products")))
    q = _enriched_query(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers,
                        transform=lambda calls: products.join_products(calls, latest),
                        publish_topic=None, name="joined")
    cols = (*enrich.ENRICHED_COLUMNS, *products.PRODUCT_ATTRIBUTES)
    return runner.result(trigger, [q], lambda: sinks.read_epochs(spark, f"{out_dir}/joined").select(*cols))


def _table_of_first_start(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """A table made when a stream first starts and reused by restarts, unless the first start didn't finish it."""
    table = KeyedTable(spark, path, F.lit(0))
    if table.version() is None:
        made = make().persist()
        table.change(made, lambda old, new: new)
        made.unpersist()
    return table.read()


def _baseline_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The department baseline of the call history, built when the stream first starts."""
    history = lambda: enrich.enrich_calls(enrich.usable_calls(read_table(spark, tables_dir, "call_archive")), carry=())
    return _table_of_first_start(spark, f"{out_dir}/baseline", lambda: anomalies.department_baseline(history()))


def anomaly_flag_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    z: float = 3.0,
) -> DataFrame | Running:
    """Arriving calls flagged for an impossible timeline or an unusually long duration."""
    out_dir = out_dir or job_dir(spark, "anomaly_flag_stream")
    baseline = _baseline_table(spark, tables_dir, out_dir)
    q = _enriched_query(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers,
                        transform=lambda calls: anomalies.flag_anomalies(calls, baseline, z),
                        publish_topic=None, name="flagged")
    return runner.result(
        trigger, [q], lambda: sinks.read_epochs(spark, f"{out_dir}/flagged").select(*enrich.ENRICHED_COLUMNS)
    )


# Windowed aggregates of arriving calls.

def _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers):
    """Start the decoded landing; with the default trigger, run it to the end of input first."""
    landing = start_decoded_landing(spark, tables_dir, out_dir, topics, trigger, bootstrap_servers)
    if trigger is None:
        runner.finish(landing)
    return landing


def _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, keys, derive, columns,
                size_s=60, slide_s=10, send=None, transform=None):
    """Decode once into the landing (valid calls and quarantine), then keep the
    results of windows over the landed valid calls. ``columns`` are those of the job's table."""
    landing = _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers)
    calls = enriched_stream(decoded_stream(spark, out_dir))
    if transform is not None:
        calls = transform(calls)
    window_q = windowed.run_windowed(spark, calls, keys, windowed.call_sums(), derive, out_dir, size_s, slide_s, send, trigger)
    result = runner.result(trigger, [landing, window_q], lambda: windowed.results(spark, out_dir).read().select(*columns))
    if trigger is None and send is not None:
        windowed.send_unfinished(spark, out_dir, send)
    return result


def _publisher(encode, topic, out_dir, publish_servers):
    return lambda rows, number: sinks.publish(encode(rows), topic, number, publish_servers, _messages_dir(out_dir))


def window_metrics_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    publish_servers: str | Kafka | None = None, size_s: int = 60, slide_s: int = 10, min_calls: int = 5,
) -> DataFrame | Running:
    """The seven metrics of every sliding window of arriving calls, published to ``call_metrics``."""
    out_dir = out_dir or job_dir(spark, f"window_metrics_stream_{size_s}s")
    return _window_job(
        spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, ["customer_id"],
        lambda sums: panes.window_metrics(sums, min_calls, size_s, slide_s), (*PERIOD, *METRIC_COLUMNS), size_s, slide_s,
        send=_publisher(messages.metrics_messages, OUTPUT_TOPICS[1], out_dir, publish_servers),
    )


def published_window_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every version of each window that :func:`window_metrics_stream` published under ``out_dir``.

    Version 1 is the first; calls that came in late, for instance after an outage of
    their site, made the next ones.
    """
    schema = f"period_start_time bigint, period_end_time bigint, metrics struct<{', '.join(f'{c}: bigint' for c in METRIC_COLUMNS)}>"
    sent = sinks.read_epochs(spark, f"{_messages_dir(out_dir)}/{OUTPUT_TOPICS[1]}").select(sinks.EPOCH, F.from_json("value", schema).alias("m"))
    version = F.row_number().over(Window.partitionBy(PERIOD[0]).orderBy(sinks.EPOCH)).alias("version")
    return sent.select(sinks.EPOCH, "m.*").select(PERIOD[0], version, PERIOD[1], "metrics.*")


def ten_minute_metrics_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame | Running:
    """Window metrics over 10-minute windows sliding by 10 s, the documented window length."""
    return window_metrics_stream(spark, tables_dir, size_s=600, slide_s=10, **options)


def top_reason_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    publish_servers: str | Kafka | None = None, k: int = 5,
) -> DataFrame | Running:
    """The k most frequent reasons of every sliding window, one message per ranked reason."""
    out_dir = out_dir or job_dir(spark, "top_reason_stream")
    return _window_job(
        spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, ["call_reason"],
        lambda sums: windowed.top_from_reasons(panes.window_totals(sums, ["call_reason"]), k), (*PERIOD, "call_reason", "total_calls", "rank"),
        send=_publisher(messages.top_reason_messages, OUTPUT_TOPICS[2], out_dir, publish_servers),
    )


def dashboard_feed_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    k: int = 5, min_calls: int = 5,
) -> DataFrame | Running:
    """The dashboard table, per window and rank, kept current while the stream runs.

    :func:`read_dashboard` reads it from any session.
    """
    out_dir = out_dir or job_dir(spark, "dashboard_feed_stream")

    def derive(sums: DataFrame) -> DataFrame:
        ranked = windowed.top_from_reasons(panes.window_totals(sums, ["call_reason"]), k)
        return dashboard_rows(windowed.averages(panes.window_metrics(sums, min_calls)), ranked)

    return _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, ["customer_id", "call_reason"], derive, DASHBOARD_COLUMNS)


def read_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rows of the dashboard table under ``out_dir``, also while a stream writes it."""
    return windowed.results(spark, out_dir).read().select(*DASHBOARD_COLUMNS)


def repeat_customers_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    min_calls: int = 5,
) -> DataFrame | Running:
    """Per sliding window and customer: totals, and whether the customer is a repeat caller."""
    out_dir = out_dir or job_dir(spark, "repeat_customers_stream")
    cols = (*PERIOD, "customer_id", *SUMMED, "call_disconnected", "total_calls",
            (F.col("total_calls") >= min_calls).cast("int").alias("indRepeatCustomers"))
    return _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, ["customer_id"],
                       lambda sums: panes.window_totals(sums, ["customer_id"]), cols)


def reason_counts_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Calls per sliding window and exact call reason."""
    out_dir = out_dir or job_dir(spark, "reason_counts_stream")
    cols = (*PERIOD, "call_reason", "total_calls")
    return _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, ["call_reason"],
                       lambda sums: panes.window_totals(sums, ["call_reason"]), cols)


def window_averages_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    publish_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Mean call, queue and handling duration per sliding window, one message per window."""
    out_dir = out_dir or job_dir(spark, "window_averages_stream")
    cols = (*PERIOD, "total_calls", "avg_call_duration", "avg_queue_duration", "avg_handling_duration")

    def encode(rows: DataFrame) -> DataFrame:
        body = F.to_json(F.struct(*cols))
        return rows.select(F.lit(None).cast("string").alias("key"), body.alias("value"))

    return _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, [],
                       lambda sums: windowed.averages(panes.window_totals(sums)), cols,
                       send=_publisher(encode, "call_window_averages", out_dir, publish_servers))


def window_anomaly_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    z: float = 3.0,
) -> DataFrame | Running:
    """Anomalous calls per sliding window, scored against a baseline built from history first."""
    out_dir = out_dir or job_dir(spark, "window_anomaly_stream")
    baseline = _baseline_table(spark, tables_dir, out_dir)
    cols = (*PERIOD, "total_calls", "total_anamolus_calls")
    return _window_job(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers, [],
                       panes.window_totals, cols,
                       transform=lambda calls: anomalies.flag_anomalies(calls, baseline, z))


def reject_monitor_stream(
    spark: SparkSession, tables_dir: str, topics: Topics | None = None, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
) -> DataFrame | Running:
    """Rejected messages per topic, minute of arrival and reason, beside all messages of that minute."""
    out_dir = out_dir or job_dir(spark, "reject_monitor_stream")
    landing = _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers)
    verdicts = decoded_stream(spark, out_dir, valid_only=False)
    counts = [F.count(F.lit(1)).alias("messages")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    q = windowed.run_windowed(spark, verdicts, ["topic"], counts, lambda sums: panes.window_totals(sums, ["topic"], 60, 60),
                              out_dir, 60, 60, trigger=trigger, time_col="kafka_ts")
    per_reason = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejects")) for r in REJECT_REASONS]))

    def read() -> DataFrame:
        rows = windowed.results(spark, out_dir).read().select("topic", F.timestamp_millis("period_start_time").alias("minute_start"), "messages",
                          per_reason.alias("r"))
        return rows.filter(F.col("r.rejects") > 0).select(
            "topic", "minute_start", F.col("r.reason").alias("reason"), F.col("r.rejects").alias("rejects"), "messages"
        )

    return runner.result(trigger, [landing, q], read)


def event_time_metrics_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    lateness: str = "30 seconds", trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    min_calls: int = 5,
) -> DataFrame | Running:
    """Window metrics by call end time, each window emitted once when the watermark closes it.

    The watermark trails the latest call end by ``lateness``; a call arriving
    after its windows closed is left out of them (Spark reports it as dropped
    by the watermark). Windows still open when input ends are not emitted.

    A call cannot end after its message arrives, but an odd time text can say
    so. Such calls count in the windows that they name and don't move the
    watermark, which would close windows that on-time calls still belong to.
    """
    out_dir = out_dir or job_dir(spark, "event_time_metrics_stream")
    landing = _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers)
    calls = enriched_stream(decoded_stream(spark, out_dir))
    calls = calls.withColumn("event_time", F.timestamp_millis("end_ms"))
    possible = F.col("event_time") <= F.col("arrival_time")
    calls = calls.filter(possible).withWatermark("event_time", lateness).unionByName(calls.filter(~possible))
    per_customer = calls.groupBy(sliding_window(F.col("event_time"), 60, 10).alias("window"), "customer_id").agg(
        *windowed.call_sums()
    )
    per_customer = per_customer.withColumn("indRepeatCustomers", (F.col("total_calls") >= min_calls).cast("int"))
    per_window = per_customer.groupBy("window").agg(*[F.sum(c).cast("bigint").alias(c) for c in METRIC_COLUMNS])
    path = f"{out_dir}/windows"
    q = runner.start(per_window, f"{out_dir}/checkpoints/windows",
                     each_batch=lambda b, e: sinks.write_epoch(with_period_bounds(b), path, e), trigger=trigger)
    return runner.result(
        trigger, [landing, q], lambda: sinks.read_epochs(spark, path).select(*PERIOD, *METRIC_COLUMNS)
    )


def call_analytics_app(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None,
    publish_servers: str | Kafka | None = None, k: int = 5, min_calls: int = 5,
) -> DataFrame | Running:
    """The whole application: one call stream feeding three topics.

    ``call_enriched`` gets each enriched call keyed by call id;
    ``call_metrics`` each window's metrics; ``top_5_call_reason`` each ranked
    reason of each window. Returns the messages published, with their topic.
    """
    out_dir = out_dir or job_dir(spark, "call_analytics_app")
    landing = _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers)
    enriched_path = f"{out_dir}/enriched"

    def publish_enriched(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, enriched_path, epoch_id)
        written = spark.read.parquet(f"{enriched_path}/{sinks.EPOCH}={epoch_id}")
        sinks.publish(messages.enriched_messages(written), OUTPUT_TOPICS[0], epoch_id,
                      publish_servers, _messages_dir(out_dir))

    enriched_q = runner.start(enriched_stream(decoded_stream(spark, out_dir)),
                              f"{out_dir}/checkpoints/enriched", each_batch=publish_enriched, trigger=trigger)
    keys = ["customer_id", "call_reason"]
    metrics_pub = _publisher(messages.metrics_messages, OUTPUT_TOPICS[1], out_dir, publish_servers)
    top_pub = _publisher(messages.top_reason_messages, OUTPUT_TOPICS[2], out_dir, publish_servers)

    def derive(sums: DataFrame) -> DataFrame:
        m = panes.window_metrics(sums, min_calls)
        t = windowed.top_from_reasons(panes.window_totals(sums, ["call_reason"]), k)
        packed_m = m.select(*PERIOD, F.struct(*METRIC_COLUMNS).alias("metrics"), F.lit(None).alias("top"))
        packed_t = t.select(*PERIOD, F.lit(None).alias("metrics"), F.struct("call_reason", "total_calls", "rank").alias("top"))
        return packed_m.unionByName(packed_t)

    def send(rows: DataFrame, number: int) -> None:
        metrics_pub(rows.filter(F.col("metrics").isNotNull()).select(*PERIOD, "metrics.*"), number)
        top_pub(rows.filter(F.col("top").isNotNull()).select(*PERIOD, "top.*"), number)

    window_q = windowed.run_windowed(spark, enriched_stream(decoded_stream(spark, out_dir)), keys, windowed.call_sums(), derive, out_dir,
                                     send=send, trigger=trigger)
    if trigger is None:
        runner.finish(enriched_q, window_q)
        windowed.send_unfinished(spark, out_dir, send)

    def published() -> DataFrame:
        if publish_servers:
            return spark.createDataFrame([], "topic string, key string, value string")
        parts = [read_published(spark, out_dir, t).select(F.lit(t).alias("topic"), "key", "value") for t in OUTPUT_TOPICS]
        return reduce(DataFrame.unionByName, parts)

    return runner.result(trigger, [landing, enriched_q, window_q], published)


def repeat_counter_stream(
    spark: SparkSession, tables_dir: str, topics: Topics = DEFAULT_TOPICS, out_dir: str | None = None,
    trigger: str | None = None, bootstrap_servers: str | Kafka | None = None, lookback_s: float = 60,
) -> DataFrame | Running:
    """Each arriving call with the count of the customer's calls that ended in the
    preceding ``lookback_s`` seconds and had already arrived."""
    out_dir = out_dir or job_dir(spark, "repeat_counter_stream")
    lookback_ms, path = round(lookback_s * 1000), f"{out_dir}/counted"
    ends = repeats.ends_table(spark, f"{out_dir}/ends", lookback_ms)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        calls = batch.withColumn("arrival_us", F.unix_micros("arrival_time")).persist()
        new = calls.select(*repeats.SOURCE)
        ends.create(new)
        buckets = {b + shift for (b,) in new.select(ends.part).distinct().collect() for shift in (-1, 0)}
        sinks.write_epoch(repeats.with_repeat_counter(calls, ends.read_before(epoch_id, buckets), lookback_ms), path, epoch_id)
        if epoch_id != sinks.BEFORE_FIRST:
            ends.change(new, DataFrame.unionByName, epoch_id)
        calls.unpersist()

    landing = _decode_first(spark, tables_dir, topics, out_dir, trigger, bootstrap_servers)
    q = runner.start(enriched_stream(decoded_stream(spark, out_dir)), f"{out_dir}/checkpoints/counter", each_batch=each_batch, trigger=trigger)
    return runner.result(
        trigger, [landing, q], lambda: sinks.read_epochs(spark, path).select(*enrich.ENRICHED_COLUMNS)
    )
