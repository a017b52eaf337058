"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most.
SAMPLE_ROWS = 8192


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(id, text, label)`` of up to ``rows`` labelled documents for which ``learn`` holds.

    The same ids are chosen whatever the order or partitioning of the tables.
    Rows with a null id, text or label are left out.
    """
    chosen = (
        labels.where(learn).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most ``rows`` rows, whatever the size of the tables.
    return documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "text", "label")
