"""Pack tokenised documents into training sequences of one fixed length.

Full windows are cut off long documents first. The rest of each document falls
into one of 32 length classes, and few of these fit together at a time, so all
combinations of up to four classes that fill a window are listed. A
non-negative least-squares fit of their repeat counts to the histogram of
classes tells how often to use each. What rounding leaves over is packed
greedily, and the emptiest sequences are cut up to fill the gaps of the others.

Each partition packs its own documents in pools of bounded size, so no text
crosses the network and memory does not depend on the partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from switchboard.llm import words as W
from switchboard.llm.shipping import ship

#: Tokens packed together.
POOL_TOKENS = 1 << 22
CLASSES = 32
PARTS = 4
#: Words whose tokens a Python worker remembers.
KNOWN_WORDS = 1_000_000
_PLAIN = np.zeros(256, bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = True


class WordTokens:
    """Token ids of whole texts, tokenising each distinct word once.

    This holds for tokenizers that lower-case, drop white space and never join
    text across it, so that a text's ids are those of its words in a row. A full
    stop or comma after a letter or digit is a token of its own, which keeps the
    number of distinct words down.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {ord(m): self.tokenizer.encode("a" + m, add_special_tokens=False).ids[-1] for m in ".,"}
        self.clear()

    def clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first = np.zeros(1 << 18, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(first, ids)``: ids ``first[i]`` to ``first[i + 1] - 1`` are those of text ``i``."""
        if len(self.slots) > KNOWN_WORDS:
            self.clear()
        # Special tokens are told by their case, so the tokenizer gets texts as they are.
        words = W.cut(texts, lower=False)
        data, before = words.data, np.maximum(words.end - 2, words.start)
        last = data[words.end - 1]
        plain = _PLAIN[data[before]]
        marked = ((last == 46) | (last == 44)) & plain & (words.end - words.start > 1)
        words.end = words.end - marked
        distinct, sample, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        slots = np.array([self.slots.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = self._learn(words, distinct[new], sample[new])
        begin, size = self.first[slots], self.first[slots + 1] - self.first[slots]
        counts = size[word] + marked
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(begin[word] - ends[:-1], counts)
        ids = self.ids[np.minimum(at, len(self.ids) - 1)]
        ids[ends[1:][marked] - 1] = np.where(last[marked] == 46, self.marks[46], self.marks[44])
        return ends[words.first], ids

    def _learn(self, words: W.Words, hashes: np.ndarray, sample: np.ndarray) -> np.ndarray:
        raw = words.data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        known = len(self.slots)
        slots = np.arange(known, known + len(found))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.first[known] + np.cumsum(sizes)
        self.first = _grown(self.first, known + len(found) + 1)
        self.first[known + 1 : known + len(found) + 1] = ends
        self.ids = _grown(self.ids, int(ends[-1]))
        self.ids[ends[0] - sizes[0] : ends[-1]] = np.concatenate([np.asarray(x, np.uint32) for x in found])
        self.slots.update(zip(hashes.tolist(), slots.tolist()))
        return slots


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    out = np.zeros(max(size, 2 * len(array)), array.dtype)
    out[: len(array)] = array
    return out


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer per Python worker; its word memory lasts over tasks."""
    return WordTokens(path)


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """One column for each way to fill ``CLASSES`` units with up to ``PARTS`` lengths; rows count lengths 1 to ``CLASSES``."""
    full = [c for k in range(1, PARTS + 1) for c in combinations_with_replacement(range(1, CLASSES + 1), k) if sum(c) == CLASSES]
    return np.array([np.bincount(c, minlength=CLASSES + 1)[1:] for c in full], float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by growing the set of positive entries."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[free] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * (1 + np.abs(b).max()):
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (trial[free] > 0).all():
                x = trial
                break
            down = free & (trial <= 0)
            step = np.min(x[down] / np.maximum(x[down] - trial[down], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def pack(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Cut items of the given lengths into sequences of pieces ``(item, start, length)``.

    Every sequence is exactly ``window`` long, but for the last ones: what
    remains is cut at powers of two, which need no padding.
    """
    done = [[(i, k * window, window)] for i in np.flatnonzero(lengths >= window).tolist() for k in range(lengths[i] // window)]
    rest = lengths % window
    items = np.flatnonzero(rest)
    unit = -(-window // CLASSES)
    by_class: list[list[int]] = [[] for _ in range(CLASSES + 1)]
    for i in items[np.argsort(-rest[items], kind="stable")].tolist():
        by_class[-(-int(rest[i]) // unit)].append(i)
    histogram = np.array([len(x) for x in by_class[1:]], float)
    ways = combinations()
    open_: list[list[int]] = []
    for column in np.flatnonzero(repeats := np.floor(non_negative_least_squares(ways, histogram) + 1e-6)).tolist():
        parts = np.repeat(np.arange(1, CLASSES + 1), ways[:, column].astype(int)).tolist()
        for _ in range(int(repeats[column])):
            if any(len(by_class[p]) < parts.count(p) for p in parts):
                break
            open_.append([by_class[p].pop() for p in parts])
    # Left over by rounding: largest first, each with the largest that still fit.
    for big in range(CLASSES, 0, -1):
        while by_class[big]:
            group, room = [by_class[big].pop()], CLASSES - big
            for size in range(min(big, room), 0, -1):
                while size <= room and by_class[size]:
                    group.append(by_class[size].pop())
                    room -= size
            open_.append(group)
    pieces = [[(i, int(lengths[i] - rest[i]), int(rest[i])) for i in group] for group in open_]
    return done + _fill(pieces, window)


def _fill(sequences: list[list[tuple[int, int, int]]], window: int) -> list[list[tuple[int, int, int]]]:
    """Move pieces from the emptiest sequences into the gaps of the fullest, cutting them where needed."""
    sequences = sorted(sequences, key=lambda s: -sum(p[2] for p in s))
    i, j = 0, len(sequences) - 1
    while i < j:
        gap = window - sum(p[2] for p in sequences[i])
        while gap and i < j:
            item, start, length = sequences[j].pop()
            sequences[i].append((item, start, min(gap, length)))
            if length > gap:
                sequences[j].append((item, start + gap, length - gap))
            gap -= min(gap, length)
            if not sequences[j]:
                j -= 1
        i += 1
    sequences = sequences[: j + 1]
    if sequences and (left := sum(p[2] for p in sequences[-1])) < window:
        pieces = sequences.pop()[::-1]
        for power in (1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1):
            part, room = [], power
            while room:
                item, start, length = pieces.pop()
                part.append((item, start, min(room, length)))
                if length > room:
                    pieces.append((item, start + room, length - room))
                room -= min(room, length)
            sequences.append(part)
    return sequences


def packed_sequences(documents: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences of ``window`` tokens.

    Returns one row per piece: ``id_column``, ``start`` (ids of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Null and
    empty texts consist of ``end_id`` alone. ``sequence_id`` depends on how the
    input is partitioned; a retried task makes the same sequences again.
    """
    ship(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        number = TaskContext.get().partitionId() << 33
        names, ids, sizes = [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal number
            lengths, every = np.concatenate(sizes), np.concatenate(ids)
            sequences = pack(lengths, window)
            rows = np.array([(i, start, length, number + k, 0) for k, s in enumerate(sequences) for i, start, length in s], np.int64)
            number += len(sequences)
            item, start, length, sequence, _ = rows.T
            total = np.concatenate([[0], np.cumsum(length)])
            opens = np.searchsorted(sequence, sequence)
            begin = (np.cumsum(lengths) - lengths)[item] + start
            moved = every[np.arange(total[-1]) + np.repeat(begin - total[:-1], length)]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(total * 4), pa.py_buffer(moved.astype("<u4"))])
            out = [pa.concat_arrays(names).take(pa.array(item)), start, length, data.cast(pa.binary()), lengths[item], sequence, total[:-1] - total[opens]]
            names.clear(), ids.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        held = 0
        for batch in W.chunks(batches):
            first, own = tokens.encode(batch.column("text"))
            ends = first[1:] + np.arange(1, len(first))
            every = np.full(len(own) + batch.num_rows, end_id, np.uint32)
            inner = np.ones(len(every), bool)
            inner[ends - 1] = False
            every[inner] = own
            names.append(batch.column("id"))
            ids.append(every)
            sizes.append(np.diff(first) + 1)
            held += len(every)
            if held >= POOL_TOKENS:
                yield flush()
                held = 0
        if names:
            yield flush()

    source = documents.selectExpr(f"cast(`{id_column}` as long) as id", f"`{text_column}` as text")
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
