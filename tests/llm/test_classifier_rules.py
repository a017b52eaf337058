"""What the classifiers do with texts without terms, equal neighbours and rows kept for calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from switchboard.llm import quality_neighbours, quality_rules, toxicity

TEXTS = ["Plain words stand here.", "plain words stand here", "## $$ || ##", "And other words, too."]


def _model(texts: list[str], labels: list[int]) -> dict:
    counts = quality_neighbours.term_counts(pa.array(texts))
    weight = np.ones(counts.shape[1])
    x = quality_neighbours._weighted(counts, weight)
    return {"weight": weight, "directions": np.eye(counts.shape[1]), "vectors": quality_neighbours._unit(x), "labels": np.array(labels, np.float32)}


def test_texts_without_terms_score_the_share_of_good_ones():
    labels = [1, 1, 0, 1] * 10
    score = quality_neighbours.vote(quality_neighbours.term_counts(pa.array(["", None, " \n"])), _model(TEXTS * 10, labels))
    assert score == pytest.approx([0.75] * 3)


def test_equally_near_neighbours_all_vote():
    labels = [1] * 20 + [0] * 20
    counts = quality_neighbours.term_counts(pa.array([TEXTS[0]]))
    for order in (labels, labels[::-1]):
        assert quality_neighbours.vote(counts, _model([TEXTS[0]] * 40, order)) == pytest.approx([0.5])


def test_rows_kept_for_calibration_do_not_teach_the_lexicon(spark, monkeypatch):
    taught = []
    learn = toxicity.learn_lexicon
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda sample: taught.extend(r.id for r in sample.collect()) or learn(sample))
    documents = spark.createDataFrame([(i, TEXTS[i % 4]) for i in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id long, toxic int")
    toxicity.toxicity_scores(documents, labels, F.lit(True))
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    assert {r.doc_id for r in documents.where(~kept_back).collect()} == set(taught)


def test_cheap_rules_that_reject_much_come_first(spark):
    """Rejections count on rows that reach the rules, and a rule without any comes last."""
    texts = [("word! " * 60 if i % 2 else "few") for i in range(3000)]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(3000)), F.lit(0).cast("bigint"), lambda a, i: F.pmod(F.xxhash64(a, i, "text"), F.lit(97))) >= 0
    rules = [
        quality_rules.Rule("never", F.col("n_words") < 0), quality_rules.Rule("short", F.col("n_words") < 2),
        quality_rules.Rule("slow", slow), quality_rules.Rule("fast", F.col("text").contains("!")),
    ]
    for _ in range(3):
        order = [rule.name for rule in quality_rules.cascade_order(documents, rules, F.col("n_words") > 2)]
        assert order == ["fast", "slow", "never", "short"]
    assert quality_rules.cascade_order(documents.where("false"), rules) == rules


def test_labelled_texts_keep_large_counts(spark):
    """A labelled text that repeats a word 200,000 times is its own nearest neighbour."""
    texts = ["a " * 200_000 + "Bb, " * 70_000, "a " * 70_000 + "Bb, " * 70_000]
    model = quality_neighbours.fit(spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, label int"))
    counts = quality_neighbours.term_counts(pa.array(texts))
    own = quality_neighbours._unit(quality_neighbours._weighted(counts, model["weight"]) @ model["directions"])
    assert np.allclose(own, model["vectors"], atol=1e-5) and not np.allclose(own[0], own[1], atol=1e-3)
