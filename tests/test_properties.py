"""Properties that hold on any input, checked on the dirty table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from switchboard.plans import bus, history
from tests.conftest import tables_dir


def test_each_call_is_in_six_windows_and_reason_counts_add_up(spark):
    d = tables_dir("odd")
    calls = history.enrich_calls(spark, d).count()
    assert history.event_time_windows(spark, d).count() == 6 * calls
    totals = history.window_metrics(spark, d).agg(F.sum("total_calls")).first()[0]
    assert totals == 6 * calls
    reasons = history.reason_counts(spark, d).agg(F.sum("total_calls")).first()[0]
    assert reasons == totals


def test_ranks_run_from_one_without_gaps(spark):
    top = history.top_call_reasons(spark, tables_dir("odd"))
    per_window = top.groupBy("period_start_time").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"),
                                                      F.countDistinct("rank").alias("d"))
    assert per_window.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d")) | (F.col("m") > 5)).count() == 0


def test_valid_plus_rejected_equals_distinct_positions(spark):
    d = tables_dir("odd")
    verdicts = bus.validate_calls(spark, d)
    positions = (spark.read.parquet(f"{d}/call_messages.parquet")
                 .filter(F.col("topic").isin("callcentre.calls", "callcentre.calls.overflow"))
                 .select("topic", "kafka_partition", "kafka_offset").distinct().count())
    assert verdicts.count() == positions
    assert bus.decode_calls(spark, d).count() == verdicts.filter(F.col("reason").isNull()).count()


def test_product_join_keeps_every_call(spark):
    from switchboard.plans import products

    d = tables_dir("odd")
    assert products.join_products(spark, d).count() == history.enrich_calls(spark, d).count()
