"""Batch jobs over the decoded call history (``call_archive``).

Every job starts from the usable archive rows: all 12 call fields non-null and
six times that parse under the millisecond-count reading. Exact repeats and
reused ids all count as calls. Windows are by call end time (60 s sliding by
10 s unless stated), labelled with epoch-millisecond bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.messages import CALL_FIELDS
from switchboard.functions.times import time_millis, utc_day
from switchboard.operators import enrich, load, messages, metrics, panes, reasons, recovery, resolution, staffing, windows
from switchboard.operators.repeats import with_repeat_counter
from switchboard.session import job_dir
from switchboard.sources.tables import read_table

#: Customer id that stands for all callers who were not identified.
UNIDENTIFIED = "CU0000000000"

WINDOW_METRIC_COLUMNS = (*windows.PERIOD, *metrics.METRIC_COLUMNS)


def enriched_history(spark: SparkSession, tables_dir: str, carry=("end_ms",)) -> DataFrame:
    archive = read_table(spark, tables_dir, "call_archive")
    return enrich.enrich_calls(enrich.usable_calls(archive), carry=carry)


def windowed_history(spark: SparkSession, tables_dir: str, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    return windows.with_window(enriched_history(spark, tables_dir), windows.event_time(), size_s, slide_s)


def parse_call_times(spark: SparkSession, tables_dir: str, fraction: str = "millis") -> DataFrame:
    """Six time texts of every archive row as instants; null where a text does not parse."""
    return enrich.call_instants(read_table(spark, tables_dir, "call_archive"), fraction)


def call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed call, queue and handling durations in milliseconds per usable call."""
    return enriched_history(spark, tables_dir).select(
        "call_id", "customer_id", "department", *metrics.SUMMED
    )


def flag_disconnected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose handling lasted zero or negative time are disconnected."""
    return enriched_history(spark, tables_dir).select(
        "call_id", "total_handling_duration", "call_disconnected"
    )


def enrich_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable calls as 12-field enriched records (stub fields 0)."""
    return enriched_history(spark, tables_dir, carry=()).select(*enrich.ENRICHED_COLUMNS)


def event_time_windows(spark: SparkSession, tables_dir: str, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Each usable call once per sliding window covering its end time."""
    rows = windowed_history(spark, tables_dir, size_s, slide_s)
    return rows.select("call_id", "customer_id", "call_end_time", *windows.period_bounds())


def customer_window_totals(spark: SparkSession, tables_dir: str, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Per window and customer: duration sums, disconnected calls and calls."""
    totals = metrics.call_totals(windowed_history(spark, tables_dir, size_s, slide_s), ["window", "customer_id"])
    return totals.select(
        *windows.period_bounds(), "customer_id", *metrics.SUMMED, "call_disconnected", "total_calls"
    )


def repeat_customers(spark: SparkSession, tables_dir: str, min_calls: int = 5) -> DataFrame:
    """Per window and customer: calls and whether the customer is a repeat caller there."""
    totals = metrics.customer_window_totals(windowed_history(spark, tables_dir), min_calls)
    return totals.select(*windows.period_bounds(), "customer_id", "total_calls", "indRepeatCustomers")


def _window_metrics(windowed: DataFrame, min_calls: int = 5, by=()) -> DataFrame:
    totals = metrics.customer_window_totals(windowed, min_calls, by)
    return metrics.window_metrics(totals, by)


def window_metrics(spark: SparkSession, tables_dir: str, min_calls: int = 5) -> DataFrame:
    """The seven metrics of each non-empty 60 s window sliding by 10 s."""
    out = _window_metrics(windowed_history(spark, tables_dir), min_calls)
    return out.select(*windows.period_bounds(), *metrics.METRIC_COLUMNS)


def ten_minute_window_metrics(spark: SparkSession, tables_dir: str, min_calls: int = 5) -> DataFrame:
    """The seven metrics over 10-minute windows sliding by 10 s, the documented window length."""
    calls = enriched_history(spark, tables_dir).withColumn(panes.PANE, panes.pane_start(F.col("end_ms")))
    return panes.window_metrics(metrics.call_totals(calls, [panes.PANE, "customer_id"]), min_calls, 600, 10)


def window_metrics_by_department(spark: SparkSession, tables_dir: str, min_calls: int = 5) -> DataFrame:
    """The seven metrics per window and department; repeat callers counted within the department."""
    out = _window_metrics(windowed_history(spark, tables_dir), min_calls, by=("department",))
    return out.select(*windows.period_bounds(), "department", *metrics.METRIC_COLUMNS)


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean call, queue and handling duration per non-empty window, over all its calls."""
    sums = metrics.call_totals(windowed_history(spark, tables_dir), ["window"])
    return metrics.with_averages(sums).select(
        *windows.period_bounds(), "total_calls",
        "avg_call_duration", "avg_queue_duration", "avg_handling_duration",
    )


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per window and exact call reason."""
    counts = reasons.reason_counts(windowed_history(spark, tables_dir))
    return counts.select(*windows.period_bounds(), "call_reason", "total_calls")


def top_call_reasons(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent reasons of each window, ranked 1..k without shared ranks."""
    ranked = reasons.top_reasons(reasons.reason_counts(windowed_history(spark, tables_dir)), k)
    return ranked.select(*windows.period_bounds(), "call_reason", "total_calls", F.col("rank").cast("int"))


def reason_share_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reason's share of its window's calls."""
    shares = reasons.reason_shares(reasons.reason_counts(windowed_history(spark, tables_dir)))
    return shares.select(
        *windows.period_bounds(), "call_reason",
        F.col("total_calls").alias("reason_calls"), F.col("group_calls").alias("total_calls"), "share",
    )


def department_top_reasons(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent reasons per department and UTC day of call end."""
    calls = enriched_history(spark, tables_dir).withColumn("day", utc_day(F.col("end_ms")))
    keys = ("department", "day")
    ranked = reasons.top_reasons(reasons.reason_counts(calls, keys), k, keys)
    return ranked.select("department", "day", "call_reason", "total_calls", F.col("rank").cast("int"))


def legacy_fraction_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose duration differs between the millisecond-count and decimal readings."""
    archive = read_table(spark, tables_dir, "call_archive")
    d_millis = time_millis("call_end_time") - time_millis("call_start_time")
    d_decimal = time_millis("call_end_time", "decimal") - time_millis("call_start_time", "decimal")
    out = archive.select(
        "call_id", "call_start_time", "call_end_time",
        d_millis.alias("duration_millis"), d_decimal.alias("duration_decimal"),
    )
    return out.filter(F.col("duration_millis") != F.col("duration_decimal"))


# Filled-in stub fields: repeat counter and anomalies.

def repeat_call_counter(spark: SparkSession, tables_dir: str, lookback_s: float = 60) -> DataFrame:
    """Per call: the same customer's calls that ended in the preceding ``lookback_s`` seconds."""
    calls = enriched_history(spark, tables_dir).select("call_id", "customer_id", "call_end_time", "end_ms")
    counted = with_repeat_counter(calls, lookback_s)
    return counted.select("call_id", "customer_id", "call_end_time", "repeat_call_counter")


def department_baseline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per department: calls, mean and population standard deviation of call duration.

    The baseline is written as a table (for streaming jobs that score arriving
    calls against it) and returned as read back from there.
    """
    from switchboard.operators.anomalies import department_baseline as baseline
    out_dir = out_dir or job_dir(spark, "department_baseline")
    baseline(enriched_history(spark, tables_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def _anomalous(spark: SparkSession, tables_dir: str, z: float = 3.0, carry=("end_ms",)) -> DataFrame:
    from switchboard.operators.anomalies import flag_anomalies

    # Written first, the baseline has a known size when Spark plans the join.
    baseline = department_baseline(spark, tables_dir)
    return flag_anomalies(enriched_history(spark, tables_dir, carry=carry), baseline, z)


def anomalous_calls(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Enriched calls with ``Anomalous_call`` set (impossible timeline or unusually long)."""
    return _anomalous(spark, tables_dir, z, carry=()).select(*enrich.ENRICHED_COLUMNS)


def window_anomaly_counts(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Calls and anomalous calls per non-empty sliding window."""
    rows = windows.with_window(_anomalous(spark, tables_dir, z), windows.event_time())
    out = rows.groupBy("window").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("Anomalous_call").cast("bigint").alias("total_anamolus_calls"),
    )
    return out.select(*windows.period_bounds(), "total_calls", "total_anamolus_calls")


def full_enriched_calls(spark: SparkSession, tables_dir: str, lookback_s: float = 60, z: float = 3.0) -> DataFrame:
    """Enriched calls with both stub fields filled: repeat counter and anomaly flag."""
    flagged = _anomalous(spark, tables_dir, z)
    return with_repeat_counter(flagged, lookback_s).select(*enrich.ENRICHED_COLUMNS)


def window_metrics_full(spark: SparkSession, tables_dir: str, z: float = 3.0, min_calls: int = 5) -> DataFrame:
    """The seven window metrics with the anomalous-call count filled in."""
    rows = windows.with_window(_anomalous(spark, tables_dir, z), windows.event_time())
    out = _window_metrics(rows, min_calls)
    return out.select(*windows.period_bounds(), *metrics.METRIC_COLUMNS)


def repeat_customer_calls(spark: SparkSession, tables_dir: str, min_calls: int = 5) -> DataFrame:
    """Calls made while their customer was a repeat caller in some window containing the call.

    With windows of 60 s sliding by 10 s, the windows holding a call are the six
    that start in the call's 10 s pane or the five panes before. The customer's
    window counts are spread onto those panes and reduced to a maximum per
    (customer, pane), so each call meets exactly one row in the join: no row
    identifiers and no pairs of calls are needed.
    """
    size_ms, slide_ms = 60_000, 10_000
    calls = enriched_history(spark, tables_dir).select("call_id", "customer_id", "call_end_time", "end_ms")
    windowed = windows.with_window(calls, windows.event_time())
    counts = windowed.groupBy("window", "customer_id").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= min_calls
    )
    first_pane = F.floor(F.unix_millis(F.col("window.start")) / slide_ms).cast("bigint")
    panes = counts.select(
        "customer_id", "n",
        F.explode(F.sequence(first_pane, first_pane + (size_ms // slide_ms - 1))).alias("pane"),
    )
    best = panes.groupBy("customer_id", "pane").agg(F.max("n").alias("max_window_calls"))
    keyed = calls.withColumn("pane", F.floor(F.col("end_ms") / slide_ms).cast("bigint"))
    return keyed.join(best, ["customer_id", "pane"]).select(
        "call_id", "customer_id", "call_end_time", "max_window_calls"
    )


# Encodings and the dashboard.

def _metrics_and_top(spark: SparkSession, tables_dir: str, k: int = 5, min_calls: int = 5, calls=None):
    """Window metrics (with averages) and top reasons from one shared aggregate.

    Calls are aggregated once per (window, customer, reason); both results are
    rolled up from that, so the history is scanned and shuffled once and the
    two branches reuse the same exchange.
    """
    enriched = calls if calls is not None else enriched_history(spark, tables_dir)
    windowed = windows.with_window(enriched, windows.event_time())
    base = metrics.call_totals(windowed, ["window", "customer_id", "call_reason"])
    per_customer = base.groupBy("window", "customer_id").agg(
        *[F.sum(c).alias(c) for c in (*metrics.SUMMED, "call_disconnected", "total_calls", "total_anamolus_calls")]
    )
    m = metrics.window_metrics(metrics.mark_repeat_customers(per_customer, min_calls))
    m = windows.with_period_bounds(metrics.with_averages(m))
    counts = base.groupBy("window", "call_reason").agg(F.sum("total_calls").alias("total_calls"))
    top = windows.with_period_bounds(reasons.top_reasons(counts, k))
    return m, top


def metrics_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's metrics as one unkeyed JSON message with the metrics nested."""
    return messages.metrics_messages(window_metrics(spark, tables_dir))


def top_reason_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each ranked reason of each window as its own unkeyed JSON message."""
    return messages.top_reason_messages(top_call_reasons(spark, tables_dir, k))


def dashboard_rows(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The serving table of the dashboard, written under ``out_dir`` (one folder
    per UTC day of window start) and read back."""
    from switchboard.operators.serving import dashboard_rows as rows
    from switchboard.operators.serving import DASHBOARD_COLUMNS

    m, top = _metrics_and_top(spark, tables_dir, k)
    out_dir = out_dir or job_dir(spark, "dashboard_rows")
    table = rows(m, top).withColumn("period_day", utc_day(F.col("period_start_time")))
    # Partitioned by the UTC day of the window start, so a dashboard reading
    # recent windows prunes the rest of the history. A day holds at most
    # 8,640 windows of k rows, so each day is written by one task as one file.
    table.repartition("period_day").write.partitionBy("period_day").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*DASHBOARD_COLUMNS)


def latest_dashboard_window(spark: SparkSession, tables_dir: str, k: int = 5, slide_s: int = 10) -> DataFrame:
    """Dashboard rows of the newest non-empty window only.

    The newest window starts in the pane of the latest call end. That start is
    found with one aggregate, then only the calls at or after it (one window's
    worth, whatever the size of the history) are kept and checkpointed, so the
    window work never touches the rest of the history again.
    """
    from switchboard.operators.serving import dashboard_rows as rows
    from switchboard.session import shared_dir

    slide_ms = slide_s * 1000
    calls = enriched_history(spark, tables_dir)
    latest_end = calls.agg(F.max("end_ms")).first()[0]
    if latest_end is None:
        m, top = _metrics_and_top(spark, tables_dir, k, calls=calls)
        return rows(m, top)
    newest_start = latest_end // slide_ms * slide_ms
    shared_dir(spark)
    recent = calls.filter(F.col("end_ms") >= newest_start).checkpoint()
    m, top = _metrics_and_top(spark, tables_dir, k, calls=recent)
    return rows(m, top).filter(F.col("period_start_time") == newest_start)


# Approximate aggregates.

def approx_window_customers(
    spark: SparkSession, tables_dir: str, method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Calls and distinct customers per window.

    ``method="exact"`` (default) counts distinct customers in two aggregations:
    per (window, customer), combined in each task before the shuffle, then per
    window. Its cost follows the number of distinct (window, customer) pairs
    whatever the input order. ``method="hll"`` uses HyperLogLog++ with relative
    error ``rsd``; each task then keeps a sketch per window it sees (about
    12 KB at 1%), which is cheaper only when input files are ordered by time.
    """
    windowed = windowed_history(spark, tables_dir)
    if method == "hll":
        out = windowed.groupBy("window").agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    elif method == "exact":
        per_customer = windowed.groupBy("window", "customer_id").agg(F.count(F.lit(1)).alias("n"))
        out = per_customer.groupBy("window").agg(
            F.sum("n").alias("total_calls"), F.count(F.lit(1)).alias("approx_customers")
        )
    else:
        raise ValueError("method must be 'exact' or 'hll'")
    return out.select(*windows.period_bounds(), "total_calls", "approx_customers")


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per department: calls, and approximate 50th and 90th percentiles of call and handling duration.

    ``percentile_approx`` merges fixed-size quantile summaries per task, so a
    department holding most calls costs no more memory than a small one.
    """
    q = F.array(F.lit(0.5), F.lit(0.9))
    out = enriched_history(spark, tables_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("total_call_duration", q, accuracy).alias("_call"),
        F.percentile_approx("total_handling_duration", q, accuracy).alias("_handling"),
    )
    return out.select(
        "department", "calls",
        F.col("_call")[0].alias("p50_call"), F.col("_call")[1].alias("p90_call"),
        F.col("_handling")[0].alias("p50_handling"), F.col("_handling")[1].alias("p90_handling"),
    )


def approx_frequent_reasons(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per UTC day, the call reasons making up at least ``min_share`` of the day's calls.

    Counts per (day, reason) are combined in each task before the shuffle, so
    the shuffle carries one row per day and reason per task; the reported count
    is exact, which is within any approximation bound.
    """
    calls = enriched_history(spark, tables_dir).select(utc_day(F.col("end_ms")).alias("day"), "call_reason")
    counts = calls.groupBy("day", "call_reason").agg(F.count(F.lit(1)).alias("approx_count"))
    with_day = counts.withColumn("calls", F.sum("approx_count").over(Window.partitionBy("day")))
    frequent = with_day.filter(F.col("approx_count") >= F.lit(min_share) * F.col("calls"))
    return frequent.select("day", "call_reason", F.col("calls").cast("bigint"), "approx_count")


def _distinct_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable calls with their instants; rows equal in all call fields are one call."""
    return enrich.usable_calls(read_table(spark, tables_dir, "call_archive").select(*CALL_FIELDS).distinct())


def dropped_call_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each disconnected call with the time until an agent next served its customer."""
    found = recovery.served_after(_distinct_calls(spark, tables_dir))
    return found.select("call_id", "customer_id", "department", "call_end_time", "served_after_ms")


def department_load(spark: SparkSession, tables_dir: str, slot_s: int = 600) -> DataFrame:
    """Most calls waiting and handled at once, and the time spent so, per department and slot."""
    return load.department_load(_distinct_calls(spark, tables_dir), slot_s)


def call_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group of transferred calls as one journey: its departments in order, and its times.

    Legs are ordered by their start, then call id, then department. A group is one
    caller's journey, so its legs are few and are put in order as one array.
    """
    leg = F.struct("start_ms", "call_id", "department")
    path = F.transform(F.sort_array(F.collect_list(leg)), lambda x: x["department"])
    handling = F.col("handling_end_ms") - F.col("handling_start_ms")
    return _distinct_calls(spark, tables_dir).groupBy("call_group_id").agg(
        F.count(F.lit(1)).alias("legs"), F.array_join(path, ">").alias("department_path"),
        (F.max("end_ms") - F.min("start_ms")).alias("journey_ms"),
        F.sum(F.col("queue_end_ms") - F.col("queue_start_ms")).alias("queue_ms"), F.sum(handling).alias("handling_ms"),
        F.count_if(handling <= 0).alias("disconnected_legs"),
    )


def first_contact_resolution(spark: SparkSession, tables_dir: str, within_days: int = 7) -> DataFrame:
    """Per department and reason: how often one served call settles the matter.

    A call settles it if the customer doesn't call for the same reason within
    ``within_days`` of its end. Calls too new to tell, and callers who were not
    identified, are left out.
    """
    known = F.col("customer_id") != UNIDENTIFIED
    latest = enrich.usable_calls(read_table(spark, tables_dir, "call_archive")).where(known).agg(F.max("start_ms")).first()[0]
    judged = resolution.judged_calls(_distinct_calls(spark, tables_dir).where(known), within_days * 86_400_000, latest)
    counts = judged.groupBy("department", "call_reason").agg(
        F.count("*").alias("judged_calls"), F.count_if("resolved").alias("resolved_calls")
    )
    return counts.withColumn("resolution_rate", F.col("resolved_calls") / F.col("judged_calls"))


def staffing_plan(spark: SparkSession, tables_dir: str, share: float = 0.8, within_s: int = 20) -> DataFrame:
    """Agents that each department needs in every half-hour of the day to answer ``share`` of its calls within ``within_s``."""
    return staffing.staffing_plan(_distinct_calls(spark, tables_dir), share, within_s * 1000)
