"""Quality scores of documents by votes of their nearest labelled neighbours.

A document's terms are its words' shapes (case, marks at the end, length,
repetition of the word before) and hashed words. A singular value decomposition
of the labelled documents' weighted terms gives latent vectors. Every document
is compared with every labelled vector, in blocks, and its nearest neighbours
vote with the weight of their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.labels import SAMPLE_ROWS, labelled_sample
from switchboard.llm.shipping import ship

SHAPES = 384
HASHED_WORDS = 128
DIMENSIONS = 48
NEIGHBOURS = 15
#: Documents compared with the labelled vectors at once.
BLOCK = 256

#: Byte classes: 0 other, 1 lower-case letter or part of a longer character, 2 capital, 3 digit, then single marks.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
for _i, _mark in enumerate(b".,;:!?|#*$%&<>"):
    _CLASS[_mark] = 4 + _i


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of each text's terms, one row per text."""
    words = W.cut(texts, lower=False)
    rows = len(words.first) - 1
    text, start, end, h = words.text_of_word(), words.start, words.end, words.hashes()
    again = np.zeros(len(h), np.int64)
    again[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    size = end - start
    cls = _CLASS[words.data]
    last, before = cls[end - 1], np.where(size > 1, cls[np.maximum(end - 2, 0)], 0)
    shape = (((cls[start] * 20 + last) * 20 + before) * 2 + again) * 4 + np.minimum(size // 6, 3)
    shape = (W.mix(shape.astype(np.uint64) + np.uint64(9)) % np.uint64(SHAPES)).astype(np.int64)
    word = SHAPES + (h % np.uint64(HASHED_WORDS)).astype(np.int64)
    width = SHAPES + HASHED_WORDS
    return np.bincount(np.concatenate([text * width + shape, text * width + word]), minlength=rows * width).reshape(rows, width)


def _weighted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weight
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit(sample: DataFrame) -> dict | None:
    """Term weights, latent directions and labelled vectors from ``sample(id, text, label)``; none if it is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            rows = [x.astype("<u4").tobytes() for x in term_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())], ["id", "label", "terms"])

    rows = sample.mapInArrow(count, "id long, label int, terms binary").toPandas().sort_values(["id", "label", "terms"])
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["terms"]), "<u4").reshape(len(rows), -1)
    weight = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 0.1
    x = _weighted(counts, weight)
    directions = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :DIMENSIONS]
    return {"weight": weight, "directions": directions, "vectors": _unit(x @ directions), "labels": rows["label"].to_numpy(np.float32)}


def vote(counts: np.ndarray, model: dict) -> np.ndarray:
    """Similarity-weighted mean label of each document's nearest labelled vectors, with all that are as near as the last."""
    k = min(NEIGHBOURS, len(model["labels"]))
    out = np.empty(len(counts))
    for start in range(0, len(counts), BLOCK):
        part = _unit(_weighted(counts[start : start + BLOCK], model["weight"]) @ model["directions"])
        cosine = part @ model["vectors"].T
        last = np.partition(cosine, -k, axis=1)[:, -k, None]
        weight = np.maximum(cosine, 1e-6) * (cosine >= last - 1e-6)
        weight *= weight
        weight *= weight
        out[start : start + BLOCK] = weight @ model["labels"] / weight.sum(1)
    return np.clip(out, 0, 1)


def quality_scores(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", threshold: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every document.

    ``labels(doc_id, <label>)`` marks documents with 0 or 1; rows for which
    ``learn`` holds are learnt from, at most ``sample_rows`` of them. Null and
    empty texts have no terms, so all labelled documents are equally near, and get
    the share of 1 among these. Without any labelled row every score is 0.5.
    """
    spark = documents.sparkSession
    ship(spark)
    model = spark.sparkContext.broadcast(fit(labelled_sample(documents, labels, label, learn, sample_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            found = vote(term_counts(batch.column("text")), model.value) if model.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
