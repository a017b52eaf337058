"""Audit how far the vocabularies of a corpus's sources lie apart.

Within a language every source has a smoothed distribution over the language's
terms. The audit prices each pair of sources by a chi-squared distance and lists
the terms that a source uses more than its language does.

The terms of a language are dealt into blocks. In a block, each source's term
counts are the leaves of a segment tree, and equal subtrees of all sources are one
shared node. Two trees are walked together, level by level: a pair of nodes met
several times is walked once, with the number of times as its weight. Rare terms
have few distinct counts, so most of a vocabulary falls together near the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.shipping import ship
from switchboard.session import job_dir

#: Counts (terms times sources) that one block holds on average.
BLOCK_CELLS = 1 << 20
#: Distinct terms that a task gathers before it passes them on.
HELD_TERMS = 1 << 19
#: Probabilities are whole numbers of this fraction.
SCALE_STEPS, SCALE_STEP = 3, 1000

_TERM = np.zeros(256, bool)
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(text of each, terms)``: runs of letters and non-ASCII characters, with A-Z in lower case."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    full = _TERM[data]
    opens, closes = full.copy(), full.copy()
    opens[1:] &= ~full[:-1]
    closes[:-1] &= ~full[1:]
    some = at[:-1] < at[1:]
    opens[at[:-1][some]] = full[at[:-1][some]]
    closes[at[1:][some] - 1] = full[at[1:][some] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[full]]))
    return np.searchsorted(at, start, "right") - 1, terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source; a null term stands for the group itself."""
    keys, held = ["lang", "source", "term"], []

    def merged() -> pa.Table:
        total = pa.concat_tables(held).group_by(keys).aggregate([("c", "sum"), ("docs", "sum")])
        return total.select([*keys, "c_sum", "docs_sum"]).rename_columns([*keys, "c", "docs"])

    for batch in W.chunks(batches):
        lang, source = (batch.column(k).fill_null("") for k in keys[:2])
        found = []
        for texts, rows in W.parts(batch.column("text")):
            text, terms = _terms(texts)
            coded = terms.dictionary_encode()
            both, c = np.unique(rows[text] << 32 | np.asarray(coded.indices, np.int64), return_counts=True)
            found.append(pa.table({"row": both >> 32, "term": coded.dictionary.take(pa.array(both & 0xFFFFFFFF)), "c": c}))
        several, found = len(found) > 1, pa.concat_tables(found)
        if several:
            # A term may stand in several parts of one text.
            found = found.group_by(["row", "term"]).aggregate([("c", "sum")]).select(["row", "term", "c_sum"])
        row, term, c = found.columns
        held.append(pa.table([lang.take(row), source.take(row), term.cast(pa.string()), c, np.ones(len(c), np.int64)], [*keys, "c", "docs"]))
        nothing = np.zeros(batch.num_rows, np.int64)
        held.append(pa.table([lang, source, pa.nulls(batch.num_rows, pa.string()), nothing, nothing], [*keys, "c", "docs"]))
        if sum(map(len, held)) > 2 * HELD_TERMS:
            held = [merged()]
            if len(held[0]) > HELD_TERMS:
                yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from merged().combine_chunks().to_batches()


def probability(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, exact for totals below 9 * 10**15."""
    rest, out = count + 1, np.zeros_like(count)
    for _ in range(SCALE_STEPS):
        rest = rest * SCALE_STEP
        out = out * SCALE_STEP + rest // total
        rest = rest % total
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Forest:
    """Segment trees over the rows of a table of counts, with equal subtrees stored once.

    ``root`` names each row's tree. ``levels`` lead from the leaves upwards:
    node ``i`` of a level has the children ``left[i]`` and ``right[i]`` in the
    level below. ``values`` are the counts that the leaves stand for; -1 fills
    the rows up to a power of two.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        full = np.full((len(counts), width), -1, np.int64)
        full[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(full, return_inverse=True)
        nodes = self.leaves = nodes.reshape(full.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = len(self.values)
        while nodes.shape[1] > 1:
            both, shared = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((both // size, both % size))
            nodes, size = shared.reshape(len(counts), -1), len(both)
        self.root = nodes[:, 0]

    def count_pairs(self, a: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Walk row ``a`` with each of ``others``: ``(index in others, count of a, count of the other, terms)``."""
        other = np.arange(len(others))
        one, two, weight = np.full(len(others), self.root[a]), self.root[others], np.ones(len(others), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            left, right = self.levels[k]
            size = len(self.levels[k - 1][0]) if k else len(self.values)
            key = np.concatenate([(other * size + side[one]) * size + side[two] for side in (left, right)])
            key, where = np.unique(key, return_inverse=True)
            weight = np.bincount(where, np.tile(weight, 2)).astype(np.int64)
            other, one, two = key // size // size, key // size % size, key % size
        real = self.values[one] >= 0
        return other[real], self.values[one[real]], self.values[two[real]], weight[real]


def _price(block: pa.Table, top: int) -> pa.Table:
    """Distances between all sources of a language over one block of its terms, and each source's own terms."""
    heads = block.filter(pc.is_null(block["term"])).sort_by("source")
    body = block.filter(pc.is_valid(block["term"]))
    sources, kept = heads["source"].combine_chunks(), int(heads["terms"][0].as_py())
    own = np.asarray(heads["c"], np.int64)
    names = body["term"].combine_chunks().dictionary_encode()
    names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
    counts = np.zeros((len(sources), len(names.dictionary)), np.int64)
    counts[np.asarray(pc.index_in(body["source"], sources), np.int64), np.asarray(names.indices, np.int64)] = np.asarray(body["c"], np.int64)
    # Terms of like frequency side by side, where subtrees are most often equal.
    order = np.argsort(-counts.sum(0), kind="stable")
    counts, terms = counts[:, order], names.dictionary.take(pa.array(order))
    alphabetic = np.empty(len(terms), np.int64)
    alphabetic[np.asarray(pc.sort_indices(terms), np.int64)] = np.arange(len(terms))
    total = own + kept
    out: list[tuple[pa.Array, str, pa.Array, np.ndarray]] = []
    if len(terms):
        forest = Forest(np.vstack([counts, counts.sum(0)]))
    for a in range(len(sources)):
        others = np.arange(a + 1, len(sources))
        there, back = np.zeros(len(others), np.int64), np.zeros(len(others), np.int64)
        if len(terms):
            if len(others):
                other, one, two, weight = forest.count_pairs(a, others)
                p, q = probability(one, total[a]), probability(two, total[others][other])
                np.add.at(there, other, distance(p, q) * weight)
                np.add.at(back, other, distance(q, p) * weight)
            pair = forest.leaves[a, : len(terms)] * len(forest.values) + forest.leaves[-1, : len(terms)]
            pair, where = np.unique(pair, return_inverse=True)
            one, two = forest.values[pair // len(forest.values)], forest.values[pair % len(forest.values)]
            p, q = probability(one, total[a]), probability(two, own.sum() + kept)
            value = np.where((one > 0) & (p > q), distance(p, q), -1)[where]
            best = np.flatnonzero(value >= 0)
            best = best[np.lexsort((alphabetic[best], -value[best]))[:top]]
            out.append((pa.array([sources[a]] * len(best), pa.string()), "term", terms.take(pa.array(best)), value[best]))
        rest = sources.take(pa.array(others))
        same = pa.array([sources[a]] * len(others), pa.string())
        out += [(same, "pair", rest, there), (rest, "pair", same, back)]
    lang = block["lang"][0]
    return pa.concat_tables(
        pa.table({"lang": pa.array([lang] * len(v), pa.string()), "source": s, "part": pa.array([part] * len(v), pa.string()), "item": i.cast(pa.string()), "value": v})
        for s, part, i, v in out
    )


def source_divergence(documents: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms each source prefers.

    ``documents`` has ``text, lang, source``; null counts as ''. A term is a run of
    letters A-Z (in lower case) and of characters beyond ASCII. A language keeps the
    ``V`` terms that occur in ``min_docs`` or more of its rows. With ``N`` occurrences
    of kept terms, a source or a language gives a term with ``count`` of them
    ``p = 1 + floor(10**9 * (count + 1) / (N + V))``, and ``p`` lies
    ``floor((p - q)**2 / q)`` away from ``q``.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for
    each other source of the language: its distance over all kept terms, 0 if none
    are kept. Part ``term`` lists the ``top`` terms that the source uses and gives
    more weight than its language does. Ranks start at 1, by value descending,
    then item. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship(spark)
    folder = job_dir(spark, "source_divergence")
    counted = documents.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, c long, docs long")
    # One shuffle serves the sums by source and the documents of each term.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("c").alias("c"), F.sum("docs").alias("docs"))
    docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    by_source.withColumn("docs", docs).where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    groups = kept.groupBy("lang", "source").agg(F.sum("c").alias("c"))
    per_term = kept.groupBy("lang", "term").agg(F.count_if(F.col("term").isNull()).alias("sources"))
    languages = per_term.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("sources").alias("sources"))
    blocks = F.ceil(F.greatest(F.col("terms") * F.col("sources") / BLOCK_CELLS, F.lit(1)))
    # Written first, so that Spark knows its size and need not deal all counts by language to join it.
    languages.select("lang", "terms", blocks.cast("int").alias("blocks")).write.parquet(f"{folder}/languages")
    languages = spark.read.parquet(f"{folder}/languages")
    heads = groups.join(languages, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "c", "terms")
    body = kept.where("term is not null").join(languages, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "c", "terms")
    priced = heads.unionByName(body).groupBy("lang", "block").applyInArrow(lambda block: _price(block, top), "lang string, source string, part string, item string, value long")

    summed = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
