"""The corpus pipeline over small tables made up for this test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(" ".join(rng.choices(vocabulary, k=12)) + "." for _ in range(n // 12))
    benchmark = prose(60)
    texts = [prose(120) for _ in range(12)]
    texts += [texts[3], texts[3] + " more", f"{prose(60)} {benchmark} {prose(60)}", None, "", "$$ ## || !!"]
    rows = [(i, t, "en", "s", len(t or ""), f"row {i}") for i, t in enumerate(texts)]
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def write(rows):
        path = str(tmp_path / "documents.parquet")
        spark.createDataFrame(rows, SCHEMA).coalesce(2).write.mode("overwrite").parquet(path)
        return str(tmp_path)

    return rows, write


def test_stages_drop_what_they_should(spark, tables):
    rows, write = tables
    path = write(rows)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns
        ids = {r.doc_id: r["_row"] for r in kept.collect()}
        assert all(label == f"row {i}" for i, label in ids.items())
        gone = set(range(len(rows))) - set(ids)
        assert gone < {3, 12, 13} and len(gone) == 2 if name == "near duplicates" else gone == {14}


def test_whole_run_and_no_documents(spark, tables):
    rows, write = tables
    packed = corpus_pipeline.run(spark, write(rows)).collect()
    assert {r.doc_id for r in packed} <= set(range(12)) | {12, 13} and packed
    assert corpus_pipeline.run(spark, write([])).count() == 0
