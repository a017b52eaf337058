"""Toxicity scores of documents from gradient-boosted trees over a few dense features.

A lexicon of insults is learnt from labelled documents: words and word
beginnings that occur in toxic ones and hardly elsewhere. Features are its
densities, its nearness to words that address the reader, and the rates of
capitals, marks and obfuscated words. Isotonic regression on labelled documents
that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.labels import SAMPLE_ROWS, labelled_sample
from switchboard.llm.shipping import ship
from switchboard.session import job_dir

#: Lengths in bytes of the word beginnings that may stand for a stem.
STEMS = (4, 5, 6)
LEXICON_SIZE = 4096
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros"
).split()
NEAR = 5
FEATURES = ["words", "insults", "stems", "share", "aimed", "capitals", "exclamations", "marks", "obfuscated"]

_CORE = np.zeros(256, bool)
_CORE[48:58] = _CORE[65:91] = _CORE[97:123] = _CORE[128:] = True


def _cores(texts: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Words without marks around them: ``(words, start, end, word hash, stem hashes)``.

    Pure marks have an empty core. Words no longer than a stem have 0 for its hash.
    """
    words = W.cut(texts)
    inner = np.append(np.flatnonzero(_CORE[words.data]), len(words.data))
    start = np.minimum(inner[np.searchsorted(inner, words.start)], words.end)
    end = np.maximum(inner[np.searchsorted(inner, words.end) - 1] + 1 if len(words.end) else words.end, start)
    end = np.where(start < words.end, end, start)
    stems = []
    for size in STEMS:
        long = end - start > size
        stems.append(np.where(long, W.mix(words.hashes(start, np.where(long, start + size, start))), np.uint64(0)))
    return words, start, end, words.hashes(start, end), stems


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and stems per label of each chunk, with the number of documents that have them."""
    for batch in W.chunks(batches):
        words, start, end, word, stems = _cores(batch.column("text"))
        label = np.asarray(batch.column("label"))
        for terms, use in ((word, end - start > 2), *((stem, stem != 0) for stem in stems)):
            pairs = np.unique(np.stack([words.text_of_word()[use].astype(np.uint64), terms[use]]), axis=1)
            for value in (0, 1):
                term, count = np.unique(pairs[1][label[pairs[0].astype(np.int64)] == value], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(np.full(len(term), value, np.int32)), pa.array(count)], ["term", "label", "n"])


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> np.ndarray:
    """Sorted hashes of up to ``size`` words and stems that mark toxic documents of ``sample(id, text, label)``."""
    counts = sample.mapInArrow(_terms, "term long, label int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")
    )
    total = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    odds = (F.col("toxic") / max(total[0], 1)) / ((F.col("clean") + 0.5) / max(total[1], 1))
    found = counts.where("toxic >= 3").where(odds > 10).orderBy(F.desc(odds), "term").limit(size).toPandas()
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def _features(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(lexicon.value, np.uint64(2**64 - 1))
        you = np.sort(W.cut(pa.array([" ".join(SECOND_PERSON)])).hashes())
        inside = lambda table, x: table[np.minimum(np.searchsorted(table, x), len(table) - 1)] == x
        for batch in W.chunks(batches):
            words, start, end, word, stems = _cores(batch.column("text"))
            text, rows = words.text_of_word(), batch.num_rows
            total = lambda mask: np.bincount(text[mask], minlength=rows).astype(float)
            insult, stemmed = inside(known, word) & (end > start), np.any([inside(known, x) & (x != 0) for x in stems], axis=0)
            hit, addressed = np.flatnonzero(insult | stemmed), np.flatnonzero(inside(you, word))
            aimed = np.zeros(len(text), bool)
            if len(addressed) and len(hit):
                after = np.searchsorted(addressed, hit)
                for side in (np.maximum(after - 1, 0), np.minimum(after, len(addressed) - 1)):
                    other = addressed[side]
                    aimed[hit] |= (np.abs(other - hit) <= NEAR) & (text[other] == text[hit])
            raw = W.cut(batch.column("text"), lower=False)
            bytes_of = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[raw.offsets]).astype(float)
            chars = np.maximum(np.diff(raw.offsets), 1)
            core = _CORE[words.data]
            digits = (words.data >= 48) & (words.data < 58)
            running = np.concatenate([[0], np.cumsum(~core | digits)])
            letters = np.concatenate([[0], np.cumsum(core & ~digits)])
            masked = (running[end] > running[start]) & (letters[end] - letters[start] >= 2)
            n = np.maximum(words.counts(), 1)
            values = [
                words.counts().astype(float), total(insult), total(stemmed), total(insult | stemmed) / n, total(aimed),
                bytes_of((raw.data >= 65) & (raw.data < 91)) / chars, bytes_of(raw.data == 33) / n, bytes_of(~_CORE[raw.data]) / chars, total(masked) / n,
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, values)], ["doc_id", *FEATURES])

    return run


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", threshold: float = 0.7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every document.

    ``labels(doc_id, <label>)`` marks documents with 0 or 1; rows for which
    ``learn`` holds are learnt from, at most ``sample_rows`` of them. Null and
    empty texts have all features at zero. If the labelled rows hold only one
    label or none, every score is their share of toxic rows, or 0.
    """
    spark = documents.sparkSession
    ship(spark)
    folder = job_dir(spark, "toxicity")
    labelled_sample(documents, labels, label, learn, sample_rows).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    part = lambda name: F.pmod(F.xxhash64(name, F.lit("calibration")), F.lit(3))
    # Documents kept back for calibration teach neither the trees nor the lexicon behind their features.
    lexicon = spark.sparkContext.broadcast(learn_lexicon(sample.where(part("id") != 0)))
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    measure = lambda rows: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.mapInArrow(_features(lexicon), schema))
    named = sample.select(F.col("id").alias("doc_id"), "text")
    classes = sample.select(F.col("id").alias("doc_id"), "label").distinct()
    measure(named).join(classes, "doc_id").select("doc_id", "features", F.col("label").cast("double").alias("label")).write.parquet(f"{folder}/features")
    known = spark.read.parquet(f"{folder}/features").coalesce(1)
    scored = measure(documents.select(F.col("doc_id").cast("long"), "text"))
    share = known.groupBy((part("doc_id") == 0).alias("held")).agg(F.min("label"), F.max("label")).collect()
    if len(share) < 2 or any(low == high for _, low, high in share):
        mean = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = scored.select("doc_id", F.lit(float(mean)).alias("score"))
    else:
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(known.where(part("doc_id") != 0))
        chance = lambda rows: trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])
        calibrated = IsotonicRegression(featuresCol="chance").fit(chance(known.where(part("doc_id") == 0)).select("chance", "label"))
        scored = calibrated.transform(chance(scored).select("doc_id", "chance")).select("doc_id", F.col("prediction").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
