"""Vocabulary distances against SQL, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from switchboard.llm import queries, source_divergence, words
from switchboard.llm.queries_sql import SOURCE_DISTANCES_SQL
from tests.conftest import tables_dir

SCHEMA = "text string, lang string, source string, rank string, term string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeABéß文", k=rng.randint(1, 4))) for _ in range(300)]
    prose = lambda n: rng.choice(" .,-3_").join(rng.choices(vocabulary, k=n))
    made = [(prose(rng.randint(0, 60)), rng.choice(["en", "de", None, ""]), f"s{min(int(rng.expovariate(0.5)), 6)}", "x", "y") for _ in range(300)]
    made += [(None, "en", "silent", "x", "y"), ("12 34", "fr", "a", "x", "y"), ("", "fr", None, "x", "y"), ("lonely words", "it", "one", "x", "y")]
    return made + made[:20] + [(prose(20_000), "en", "s1", None, None)]


def _sql(documents) -> Counter:
    con = duckdb.connect()
    con.register("documents", documents)
    return Counter(con.execute(SOURCE_DISTANCES_SQL).fetchall())


def test_distances_match_sql(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = _sql(table.toPandas())
    assert Counter(map(tuple, source_divergence.source_divergence(table).collect())) == want
    # Many blocks of each language.
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 100)
    assert Counter(map(tuple, source_divergence.source_divergence(table).collect())) == want


def test_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "source": ["a", "a"], "text": ["one two " * 1000, "two"]})
    monkeypatch.setattr(words.parts, "__defaults__", (100,))
    found = pa.Table.from_batches(source_divergence._count(iter([batch]))).to_pylist()
    assert {(r["term"], r["c"], r["docs"]) for r in found} == {("one", 1000, 1), ("two", 1001, 2), (None, 0, 0)}


def test_equal_trees_are_walked_once():
    counts = np.array([[5, 0, 1, 0, 0, 0, 0, 0], [7, 0, 1, 0, 0, 0, 0, 0]])
    _, one, two, weight = source_divergence.Forest(counts).count_pairs(0, np.array([1]))
    assert sorted(zip(one.tolist(), two.tolist(), weight.tolist())) == [(0, 0, 6), (1, 1, 1), (5, 7, 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name):
    path = os.path.join(tables_dir(name), "documents.parquet")
    want = _sql(duckdb.connect().execute(f"SELECT * FROM '{path}'").fetchdf())
    assert Counter(map(tuple, queries.source_distances(spark, tables_dir(name)).collect())) == want
