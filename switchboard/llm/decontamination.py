"""Find benchmark passages inside documents, also when their parts are reordered.

Greedy string tiling: runs of ``min_match`` words shared with a benchmark item
seed matches; the longest match that touches no marked word is marked in both
texts, again and again. The share of an item's words that ends up marked does
not depend on the order of its parts in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.shipping import ship

#: Benchmark text compared in one pass over the documents. Its index takes about 80 bytes a character.
BLOCK_CHARS = 1 << 22

#: Coverage asked of items of up to ``SHORT_ITEM`` words, which share most of their words with common phrases. It
#: falls to the usual coverage at ``USUAL_ITEM`` words.
SHORT_COVERAGE, SHORT_ITEM, USUAL_ITEM = 0.9, 10, 15
#: Matches of this many words or more are no common phrases and count towards ``min_words``.
LONG_MATCH = 10

SCHEMA = (
    "id long, item long, coverage double, covered_words long, item_words long,"
    " tiles array<struct<start: long, item_start: long, length: long>>"
)


class Seeds:
    """Word runs of a set of benchmark items, for lookup by hash."""

    def __init__(self, names: list[int], texts: list[str], size: int):
        words = W.cut(pa.array(texts, pa.string()))
        self.names, self.first, self.size = names, words.first, size
        item, gram = W.grams(words.hashes(), words.first, size)
        position = np.arange(len(gram)) - np.searchsorted(item, item)
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.position = gram[order], item[order], position[order]
        self.coarse = np.zeros(1 << 22, bool)
        self.coarse[self.gram >> np.uint64(42)] = True

    def hits(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(index into gram, index into the seeds)`` of all equal runs."""
        maybe = np.flatnonzero(self.coarse[gram >> np.uint64(42)])
        low, high = np.searchsorted(self.gram, gram[maybe]), np.searchsorted(self.gram, gram[maybe], "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(maybe, count), at


def tile(text_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Tiles ``(text start, item start, length)`` from equal runs of ``size`` words at the given positions."""
    order = np.lexsort((text_at, item_at - text_at))
    x, y = text_at[order], item_at[order]
    fresh = np.ones(len(x), bool)
    fresh[1:] = (np.diff(x) != 1) | (np.diff(y) != 1)
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(x))) + size - 1
    queue = [(-n, a, b) for n, a, b in zip(lengths.tolist(), x[starts].tolist(), y[starts].tolist())]
    heapq.heapify(queue)
    text_marked: set[int] = set()
    item_marked: set[int] = set()
    tiles = []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [a + k not in text_marked and b + k not in item_marked for k in range(-n)]
        if all(free):
            text_marked.update(range(a, a - n))
            item_marked.update(range(b, b - n))
            tiles.append((a, b, -n))
            continue
        # Parts of the match that are still free compete again at their own length.
        begin = None
        for k, ok in enumerate([*free, False]):
            if ok and begin is None:
                begin = k
            elif not ok and begin is not None:
                if k - begin >= size:
                    heapq.heappush(queue, (begin - k, a + begin, b + begin))
                begin = None
    return sorted(tiles)


def needed_words(item_words: np.ndarray, min_coverage: float) -> np.ndarray:
    """How many words of each item a document must hold; nearly all for short items."""
    usual = np.clip((item_words - SHORT_ITEM) / (USUAL_ITEM - SHORT_ITEM), 0, 1)
    return item_words * np.maximum(min_coverage, SHORT_COVERAGE + usual * (min_coverage - SHORT_COVERAGE))


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5, min_words: int = 50,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Return a row for each document and benchmark item of which it holds at least ``min_coverage``.

    Items under ``USUAL_ITEM`` words need more, up to ``SHORT_COVERAGE``. Of long
    items, ``min_words`` words in matches of ``LONG_MATCH`` or more are enough.

    Columns: ``id_column``, ``item_column``, ``coverage``, ``covered_words``,
    ``item_words`` and the ``tiles`` in words. Whole texts are searched, without regard to case. Null
    and empty texts match nothing, nor do items of under ``min_match`` words.
    Repeated rows are reported each. The benchmark is compared in blocks of
    bounded size, one pass over the documents for each.
    """
    spark = documents.sparkSession
    ship(spark)
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.lower(F.col(text_column)).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.lower(F.col(item_text_column)).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = spark.createDataFrame([], SCHEMA)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if rows:
            shared = spark.sparkContext.broadcast({"names": [r.item for r in rows], "texts": [r.text for r in rows]})
            found = found.union(source.mapInArrow(_search(shared, min_match, min_coverage, min_words), SCHEMA))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def _search(shared, size: int, min_coverage: float, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks of one worker process share its copy of the broadcast, and so the index.
        block = shared.value
        if "seeds" not in block:
            block["seeds"] = Seeds(block["names"], block.pop("texts"), size)
        seeds = block["seeds"]
        item_words = np.diff(seeds.first)
        needed = needed_words(item_words, min_coverage)
        for batch in W.chunks(batches):
            words = W.cut(batch.column("text"))
            text, gram = W.grams(words.hashes(), words.first, size)
            hit, seed = seeds.hits(gram)
            pair = text[hit] * len(item_words) + seeds.item[seed]
            order = np.argsort(pair, kind="stable")
            bounds = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1))
            rows = []
            opens = np.searchsorted(text, np.arange(batch.num_rows))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                some = order[a:b]
                row, item = divmod(int(pair[some[0]]), len(item_words))
                need = needed[item]
                at = seeds.position[seed[some]]
                if len(np.unique(at)) * size < min(need, min_words):
                    continue
                tiles = tile(hit[some] - opens[row], at, size)
                covered = sum(t[2] for t in tiles)
                if covered >= need or sum(t[2] for t in tiles if t[2] >= LONG_MATCH) >= min_words:
                    rows.append(
                        {
                            "id": batch.column("id")[row].as_py(), "item": seeds.names[item], "coverage": covered / item_words[item],
                            "covered_words": covered, "item_words": int(item_words[item]),
                            "tiles": [dict(zip(("start", "item_start", "length"), t)) for t in tiles],
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return run


_TILE = pa.struct([("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])
_ARROW = pa.schema(
    [("id", pa.int64()), ("item", pa.int64()), ("coverage", pa.float64()), ("covered_words", pa.int64()), ("item_words", pa.int64()), ("tiles", pa.list_(_TILE))]
)
