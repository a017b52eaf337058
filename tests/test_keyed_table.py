"""The stored table that changes by parts, and the ranges of message positions seen."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.sources.keyed import KeyedTable
from switchboard.streaming import repeats, seen


def newest(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("id").agg(F.max("value").alias("value"))


def rows(table: DataFrame) -> dict:
    found = table.collect()
    assert len({r.id for r in found}) == len(found)
    return {r.id: r.value for r in found}


def test_changes_replace_only_their_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), F.floor(F.col("id") / 10))
    make = lambda *pairs: spark.createDataFrame(pairs, "id long, value int")
    table.create(make())
    assert rows(table.read()) == {}
    table.change(make((1, 1), (2, 1), (25, 1)), newest)
    before = set(table.read().inputFiles())
    assert table.change(make((1, 5), (3, 5)), newest) == [0]
    assert rows(table.read()) == {1: 5, 2: 1, 3: 5, 25: 1}
    assert len(set(table.read().inputFiles()) - before) == 1
    assert rows(table.read(version=0)) == {1: 1, 2: 1, 25: 1}


def test_a_change_cut_short_is_made_again(spark, tmp_path):
    path = str(tmp_path / "t")
    table = KeyedTable(spark, path, F.lit(0))
    change = spark.createDataFrame([(1, 1)], "id long, value int")
    table.change(change, newest, 0)

    def fail(old: DataFrame, new: DataFrame) -> DataFrame:
        return newest(old, new).withColumn("value", F.raise_error(F.lit("lost")).cast("int"))

    with pytest.raises(Exception, match="lost"):
        table.change(change.withColumn("value", F.lit(2)), fail, 1)
    assert rows(table.read()) == {1: 1}
    again = KeyedTable(spark, path, F.lit(0))
    again.change(change.withColumn("value", F.lit(2)), newest, 1)
    again.change(change.withColumn("value", F.lit(9)), newest, 1)  # made already
    assert rows(again.read()) == {1: 2}


def test_versions_in_several_folders(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), F.lit(0))
    change = spark.createDataFrame([(1, 1)], "id long, value int")
    for version in (7, 999, 1000, 2500):
        table.change(change.withColumn("value", F.lit(version)), newest, version)
    assert [table.version(), table.version(2500), table.version(1000), table.version(7)] == [2500, 1000, 999, None]


def test_positions_in_any_order_form_few_ranges():
    rng = np.random.default_rng(4)
    numbers, ranges, known = rng.permutation(5000), (np.zeros(0, np.int64),) * 2, set()
    for part in np.split(numbers, 50):
        assert not seen.is_seen(ranges, part).any()
        ranges = seen.add_numbers(ranges, part)
        known |= set(part.tolist())
        assert seen.is_seen(ranges, np.arange(5000)).tolist() == [n in known for n in range(5000)]
    assert [r.tolist() for r in ranges] == [[0], [4999]]


def test_preceding_calls_match_brute_force():
    rng = random.Random(6)
    calls = pd.DataFrame(
        [(rng.choice("aaaab"), rng.randrange(50), rng.randrange(40), "t", rng.randrange(2), n) for n in range(300)],
        columns=list(repeats.SOURCE),
    )
    each = list(calls.itertuples(index=False))
    want = [sum(a[0] == b[0] and b[1] - 9 <= a[1] < b[1] and a[2:] < b[2:] for a in each) for b in each]
    assert repeats.count_preceding(calls, 9).tolist() == want
    assert Counter(want)[0] < 300


def test_changes_with_known_parts_are_read_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), F.floor(F.col("id") / 10))
    reads = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            reads.add(len(frame))
            yield frame

    change = spark.createDataFrame([(1, 1), (25, 1)], "id long, value int").mapInPandas(count, "id long, value int")
    assert table.change(change, DataFrame.unionByName, touched=[0, 2]) == [0, 2]
    assert reads.value == 2
    assert rows(table.read()) == {1: 1, 25: 1}


def test_a_busy_partition_is_dealt_to_many_tasks(spark, tmp_path):
    """Positions made up for the test: one partition, each offset delivered twice."""
    columns = "'t' topic", "0 kafka_partition", "id % 100000 kafka_offset", "timestamp_seconds(id) kafka_ts", "'k' msg_key", "'v' value"
    spark.range(200_000).selectExpr(*columns).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(spark.read.parquet(str(tmp_path / "in")).schema).parquet(str(tmp_path / "in"))
    found = []

    def each_batch(batch: DataFrame, _: int) -> None:
        found.extend(batch.groupBy(F.spark_partition_id()).agg(F.count("*"), F.countDistinct("kafka_offset")).collect())

    query = seen.first_deliveries(stream).writeStream.foreachBatch(each_batch)
    query.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sum(r[1] for r in found) == sum(r[2] for r in found) == 100_000
    assert len(found) > 4 and max(r[1] for r in found) < 40_000
