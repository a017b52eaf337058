"""Streams keep messages that arrive hours behind, restart on their output, and survive odd time texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.functions.times import time_instant, time_millis
from switchboard.streaming import jobs

from .conftest import tables_dir


@pytest.fixture
def split_tables(spark, tmp_path):
    """A copy of the tables whose messages come in two parts, the older half last."""
    source = tables_dir("sf0.001")
    for name in ("call_archive", "products"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    messages = spark.read.parquet(f"{source}/call_messages.parquet")
    middle = messages.select(F.percentile_approx(F.unix_millis("kafka_ts"), 0.5)).first()[0]
    late = F.unix_millis("kafka_ts") < middle

    def land(older: bool) -> None:
        messages.where(late if older else ~late).coalesce(1).write.mode("append").parquet(str(tmp_path / "call_messages.parquet"))

    return str(tmp_path), land


@pytest.mark.parametrize("job", [jobs.call_message_landing, jobs.enriched_call_stream, jobs.product_join_stream, jobs.anomaly_flag_stream])
def test_older_messages_in_a_later_run_are_kept(spark, split_tables, tmp_path, job):
    tables, land = split_tables
    out = str(tmp_path / "out")
    land(older=False)
    first = job(spark, tables, out_dir=out).count()
    land(older=True)
    both = job(spark, tables, out_dir=out).count()
    assert both > first > 0
    assert both == job(spark, tables_dir("sf0.001")).count()


def test_fractions_beyond_the_timestamp_range_do_not_parse(spark):
    digits = ["9" * 16, "9" * 19, "9" * 30, "9223372036854775807", "0" * 20 + "5"]
    rows = spark.createDataFrame([(f"2026-03-02 10:00:00.{d}",) for d in digits], "t string")
    got = rows.select(time_millis("t").alias("ms"), time_instant("t").isNotNull().alias("ok")).collect()
    assert [tuple(r) for r in got] == [(None, False)] * 4 + [(1772445600005, True)]
