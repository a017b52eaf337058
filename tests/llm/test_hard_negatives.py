"""Hard negatives against brute force, on small vectors made up for these tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchboard.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.3, (4, 13))
    made = [(i, (centres[i % 4] + rng.normal(0, 0.25, 13)).tolist(), int(i % 4 if i % 5 else (i + 1) % 4)) for i in range(400)]
    made += [(400 + i, made[7][1], i % 3) for i in range(60)]  # many equal vectors: ties go to the smaller id
    vector = made[0][1]
    made += [(500, None, 1), (510, [None, *vector[1:]], 1), (520, [math.nan, *vector[1:]], 1), (530, [math.inf, *vector[1:]], 1), (540, vector, None), (None, vector, 1)]
    made += [(550, [], 2), (560, [0.5, 90.0], 2), (570, vector + [1.0] * 9, 0), (571, [1e30] * 13, 0)]
    return [(*r, "x", "y") for r in made]


def expected(rows):
    usable = [(i, np.floor(256 * np.array(v, float)), y) for i, v, y, *_ in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) and abs(x) < 65536 for x in v)]
    width = max(len(v) for _, v, _ in usable)
    vectors = np.array([np.pad(v, (0, width - len(v))) for _, v, _ in usable])
    out = Counter()
    for a, (anchor, _, label) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-int(s), i, y) for s, (i, _, y) in zip(vectors @ vectors[a], usable))
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            near = [x for x in scored if x[2] != label and -30 * s <= -100 * x[0] <= -90 * s]
            out.update((anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(near[:10], 1))
    return out


def test_negatives_match_brute_force(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mined = lambda: Counter(map(tuple, H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    want = expected(rows)
    assert len(want) > 500
    assert mined() == want
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 17)
    assert mined() == want


def test_no_vectors_and_no_anchors(spark, rows):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert H.hard_negatives(spark.createDataFrame(rows[:50], SCHEMA), F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [3, 200, 100_000])
def test_scores_are_inner_products(size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (700, 24))
    planes = int(size).bit_length() + 1
    packed = H.pack_planes(vectors, planes)
    assert (H.unpack_planes(packed) == vectors).all()
    assert (H.Tables(vectors[:30], planes).scores(packed) == vectors[:30] @ vectors.T).all()
