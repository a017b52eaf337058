"""Packing of whole documents: exact round trips, and few sequences, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from switchboard.llm import best_fit, packing

SCHEMA = "doc_id long, text string, piece string, length string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeABéß.,'", k=rng.randint(1, 9))) for _ in range(500)]
    texts = [None, "", " \n", "END <|ENDOFTEXT|> and <|endoftext|>, here<|endoftext|>", "word " * 95, "word " * 191]
    texts += [" ".join(rng.choices(vocabulary, k=int(rng.expovariate(0.02)))) for _ in range(150)]
    texts.append(" ".join(rng.choices(vocabulary, k=9000)))
    made = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return made + [made[9], (None, "no id", None, None)]


def test_pieces_hold_whole_documents(spark, rows, tokenizer_path, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, *_ in rows if i != 9)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for pool_bytes in (1 << 24, 20_000):
        monkeypatch.setattr(best_fit, "POOL_BYTES", pool_bytes)
        pieces = best_fit.best_fit_sequences(table, tokenizer_path, window=96).toPandas()
        pieces["tokens"] = [tuple(np.frombuffer(x, "<u4").tolist()) for x in pieces["ids"]]
        assert (pieces["tokens"].map(len) == pieces["length"]).all()
        assert (pieces["start"] == pieces["piece"] * 96).all()
        once = pieces[pieces["doc_id"] != 9].sort_values("piece").groupby("doc_id", dropna=False)["tokens"].sum()
        assert Counter((None if i != i else int(i), t) for i, t in once.items()) == want
        assert (pieces["doc_id"] == 9).sum() == 2 * pieces.loc[pieces["doc_id"] == 9, "piece"].nunique()
        for _, group in pieces.sort_values("offset").groupby("sequence_id"):
            ends = group["length"].cumsum()
            assert ends.iloc[-1] <= 96 and (group["offset"] == ends - group["length"]).all()


def test_no_documents(spark, tokenizer_path):
    assert best_fit.best_fit_sequences(spark.createDataFrame([], SCHEMA), tokenizer_path).count() == 0


def fewest(lengths: list[int], window: int) -> int:
    """The least number of groups, by trying every place for every length."""
    best = len(lengths)

    def place(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, (*rest, room - lengths[k]))
        place(k + 1, (*rooms, window - lengths[k]))

    lengths = sorted(lengths, reverse=True)
    place(0, ())
    return best


def test_completion_finds_the_fewest_sequences():
    rng = random.Random(1)
    saved = 0
    for _ in range(150):
        lengths = [rng.randint(8, 60) for _ in range(rng.randint(1, 11))]
        groups = best_fit.complete_bins(Counter(lengths), 100)
        assert sorted(x for g in groups for x in g) == sorted(lengths) and max(map(sum, groups)) <= 100
        assert len(groups) == fewest(lengths, 100)
        saved += len(best_fit.best_fit_decreasing(Counter(lengths), 100)) - len(groups)
    assert saved > 0


def test_completion_mends_best_fit():
    # One of each fills a sequence; best fit puts two of the largest together.
    lengths = Counter({44: 20, 31: 20, 25: 20})
    assert len(best_fit.best_fit_decreasing(lengths, 100)) > 20
    assert len(best_fit.complete_bins(lengths, 100)) == 20


def test_special_tokens_are_told_by_case(tokenizer_path):
    import pyarrow as pa

    text = "A <|ENDOFTEXT|> B. <|endoftext|> C,"
    want = Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    assert packing.WordTokens(tokenizer_path).encode(pa.array([text]))[1].tolist() == want
