"""Pack whole documents into as few training sequences as possible, by bin completion.

Only documents longer than a sequence are cut. The pieces are dealt into pools of
bounded size. In each pool, best-fit decreasing gives a first packing. If it uses
more sequences than the tokens need at least, a depth-first search tries to save
one: it fills the sequence of the largest piece left with sets of pieces that no
other set dominates, those that waste least first, and turns back once the waste
so far exceeds what a better packing can have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.packing import word_tokens
from switchboard.llm.shipping import ship

#: Bytes of text whose pieces are packed together.
POOL_BYTES = 1 << 24
#: Sequences that the search fills at most, for each sequence of the first packing.
SEARCH_STEPS = 20


def best_fit_decreasing(lengths: Counter[int], window: int) -> list[tuple[int, ...]]:
    """Put each length, from the largest down, where the least room is left that holds it."""
    open_: list[list[list[int]]] = [[] for _ in range(window + 1)]
    rooms, done = 0, []  # bit r of ``rooms``: a sequence has room for r more
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                group = open_[room].pop()
                if not open_[room]:
                    rooms ^= 1 << room
            else:
                room, group = window, []
            group.append(length)
            room -= length
            if room:
                open_[room].append(group)
                rooms |= 1 << room
            else:
                done.append(tuple(group))
    return done + [tuple(g) for groups in open_ for g in groups]


class Pieces:
    """A multiset of lengths that finds pairs of a given sum in one step."""

    def __init__(self, lengths: Counter[int], window: int):
        self.count, self.window = [0] * (window + 1), window
        self.present = self.mirrored = 0
        for length, n in lengths.items():
            self.change(length, n)

    def change(self, length: int, n: int) -> None:
        before = self.count[length]
        self.count[length] += n
        if not before or not self.count[length]:
            self.present ^= 1 << length
            self.mirrored ^= 1 << self.window - length

    def largest(self, limit: int) -> int:
        """The largest length up to ``limit``, or 0."""
        return (self.present & (1 << limit + 1) - 1).bit_length() - 1 if self.present & (1 << limit + 1) - 1 else 0

    def pairs(self, total: int) -> Iterator[tuple[int, int]]:
        """Pairs of lengths that add up to ``total``, the most unequal first."""
        both = self.present & self.mirrored >> self.window - total
        both = both >> -(-total // 2) << -(-total // 2)
        while both:
            large = both.bit_length() - 1
            both ^= 1 << large
            if large * 2 != total or self.count[large] > 1:
                yield large, total - large

    def fillings(self, room: int, waste: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Undominated sets of lengths that leave at most ``waste`` of ``room``: ``(left over, set)``, least first.

        While more than three of the largest lengths fit, the largest is taken. A
        set of up to two further lengths is dominated if another one offers at
        least as much in each place, or one length as large as both.
        """
        taken = []
        while (large := self.largest(room)) and room > 3 * large:
            taken.append(large)
            self.change(large, -1)
            room -= large
        found: list[tuple[int, int]] = []
        try:
            options = []
            for left in range(min(room, waste) + 1):
                total = room - left
                if total and self.count[total]:
                    options.append((left, (total,)))
                    found.append((total, 0))
                for a, b in self.pairs(total):
                    if not any(a <= x and b <= y or a + b <= x for x, y in found):
                        found.append((a, b))
                        options.append((left, (a, b)))
                    if len(options) > 4 and left:
                        break
                if options and (left or len(options) > 4):
                    break
            if not options or options[0][0]:
                # Three lengths, the first of them the largest that fits.
                first = self.largest(room)
                if first and first < room:
                    self.change(first, -1)
                    better = options[0][0] if options else min(room - first, waste) + 1
                    for left in range(better):
                        pair = next(self.pairs(room - first - left), None)
                        if pair:
                            options.insert(0, (left, (first, *pair)))
                            break
                    self.change(first, 1)
            if not room or not self.largest(room):
                options = [(room, ())] if room <= waste else []
        finally:
            for length in taken:
                self.change(length, 1)
        for left, group in options:
            yield left, (*taken, *group)


def complete_bins(lengths: Counter[int], window: int) -> list[tuple[int, ...]]:
    """Divide lengths of up to ``window`` into as few groups as found, none adding up to more than ``window``."""
    best = best_fit_decreasing(lengths, window)
    tokens = sum(k * n for k, n in lengths.items())
    steps = SEARCH_STEPS * len(best)
    while (spare := (len(best) - 1) * window - tokens) >= 0 and steps > 0:
        pieces, groups, choices = Pieces(lengths, window), [], []
        better = None
        while steps > 0:
            if len(choices) == len(groups):
                large = pieces.largest(window)
                if not large:
                    better = groups
                    break
                pieces.change(large, -1)
                options = [(left, (large, *rest)) for left, rest in pieces.fillings(window - large, spare)]
                pieces.change(large, 1)
                choices.append(iter(options))
            steps -= 1
            left, group = next(choices[-1], (0, None))
            if group is None:
                choices.pop()
                if not groups:
                    break
                undone = groups.pop()
                spare += window - sum(undone)
                for length in undone:
                    pieces.change(length, 1)
            elif left <= spare:
                groups.append(group)
                spare -= left
                for length in group:
                    pieces.change(length, -1)
        if better is None:
            break
        best = better
    return best


def _pack(pool: pa.Table, window: int) -> pa.Table:
    """Give each piece of a pool its sequence and its place there."""
    pool = pool.sort_by([("length", "ascending"), ("id", "descending"), ("piece", "descending")])
    length = np.asarray(pool["length"], np.int64)
    sizes, first = np.unique(length, return_index=True)
    waiting = dict(zip(sizes.tolist(), np.append(first[1:], len(length)).tolist()))
    groups = complete_bins(Counter(dict(zip(sizes.tolist(), np.diff(first, append=len(length)).tolist()))), window)
    rows, sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64), np.empty(len(length), np.int64)
    at = 0
    for number, group in enumerate(groups):
        place = 0
        for size in group:
            waiting[size] -= 1
            rows[at], sequence[at], offset[at] = waiting[size], number, place
            place += size
            at += 1
    number = int(pool["pool"][0].as_py()) << 32
    out = pool.select(["id", "piece", "start", "length", "ids"]).take(pa.array(rows))
    return out.append_column("sequence_id", pa.array(sequence + number)).append_column("offset", pa.array(offset))


def best_fit_sequences(documents: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: ``id_column``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` in the sequence. Documents longer than
    ``window`` are cut every ``window`` ids; all others are one piece. Null and empty
    texts consist of ``end_id`` alone. Repeated rows are packed each. An empty table
    gives no rows.
    """
    ship(documents.sparkSession)
    source = documents.selectExpr(f"cast(`{id_column}` as long) as id", f"`{text_column}` as text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pools = -(-size // POOL_BYTES) or 1

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        for batch in W.chunks(batches):
            counts, found = np.zeros(batch.num_rows, np.int64), []
            for texts, rows in W.parts(batch.column("text")):
                first, ids = tokens.encode(texts)
                np.add.at(counts, rows, np.diff(first))
                found.append(ids)
            ends = np.cumsum(counts + 1)
            every = np.full(ends[-1], end_id, "<u4")
            inner = np.ones(len(every), bool)
            inner[ends - 1] = False
            every[inner] = np.concatenate(found) if found else 0
            pieces = counts // window + 1
            row = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = (ends - counts - 1)[row] + piece * window
            length = np.minimum(ends[row] - begin, window)
            bounds = np.append(begin, len(every)) * 4
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(every)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), piece * window, length)), ids], ["id", "piece", "start", "length", "ids"])

    pieces = source.mapInArrow(tokenise, "id long, piece int, start long, length long, ids binary")
    pooled = pieces.withColumn("pool", F.pmod(F.xxhash64("id", "piece", "ids"), F.lit(pools)))
    packed = pooled.groupBy("pool").applyInArrow(lambda pool: _pack(pool, window), "id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
