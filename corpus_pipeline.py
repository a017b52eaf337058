"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack it.

``run(spark, tables_dir)`` takes the table ``documents`` through all stages and
returns the packed sequences. Each stage's result is written to the session's
shared folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from switchboard.session import job_dir
from switchboard.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, safe from columns that a stage adds."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, in a column that no other is named like."""
    name = "_row"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.judge(_whole(docs)).where("kept").select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and those without any."""
    numbered, row = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(numbered, id_column=row)
    extra = groups.where(F.col(row) != F.col("component_id")).select(row)
    return numbered.join(extra, row, "left_anti").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    numbered, row = _numbered(docs)
    leaks = decontamination.benchmark_leaks(numbered, read_table(spark, tables_dir, "benchmark"), id_column=row)
    return numbered.join(leaks.select(row).distinct(), row, "left_anti").drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; every document stays."""
    forest, dictionary = secret_scan.learn(docs)
    masked = secret_scan.redact(secret_scan.secrets(_whole(docs), forest, dictionary=dictionary))
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*(fresh.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
