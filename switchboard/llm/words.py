"""Vectorised words and shingles of whole columns of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; letters A-Z count as a-z. All of these are single
bytes in UTF-8, so texts are cut and lower-cased as one byte array per Arrow
batch, without a Python loop over documents or words.

Words and shingles are named by 64-bit hashes. Two different ones share a hash
with a probability of about 1e-17, which the callers accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; working arrays take about 60 times this.
CHUNK_BYTES = 1 << 20

_SPACES = [bytes([c]) for c in (32, 9, 10, 11, 12, 13)]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit numbers over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """The words of some texts, in order.

    ``first`` has one more entry than there are texts: words ``first[i]`` to
    ``first[i + 1] - 1`` belong to text ``i``. ``start`` and ``end`` are byte
    positions in ``data``; text ``i`` fills ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix: np.ndarray

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of each byte range, by default of each word."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        down = _powers(_table_size(len(self.data)))[1]
        return mix((self.prefix[end] - self.prefix[start]) * down[start] + np.uint64(1))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _table_size(n: int) -> int:
    size = CHUNK_BYTES
    while size < n + 1:
        size *= 2
    return size


def cut(texts: pa.Array, lower: bool = True) -> Words:
    """Cut texts into words. A null text has none."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    full = ~_SPACE[data]
    opens = full.copy()
    opens[1:] &= ~full[:-1]
    closes = full.copy()
    closes[:-1] &= ~full[1:]
    some = at[:-1] < at[1:]
    heads, tails = at[:-1][some], at[1:][some] - 1
    opens[heads] = full[heads]
    closes[tails] = full[tails]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_table_size(len(data)))[0][: len(data)], out=prefix[1:])
    return Words(data, at, np.searchsorted(start, at), start, end, prefix)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text; rows stay whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column)
        lengths = np.asarray(pc.fill_null(pc.binary_length(lengths), 0), np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def parts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Cut a column of texts into arrays of at most about ``size`` bytes: ``(texts, row of each)``.

    Only a text longer than ``size`` is cut, at white space, so that its words
    in a row are those of its parts in a row. A longer run without white space
    stays whole.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    start = 0
    for row in np.flatnonzero(lengths > size).tolist():
        if start < row:
            yield texts.slice(start, row - start), np.arange(start, row)
        raw, at = texts[row].as_py().encode(), 0
        while at < len(raw):
            end = len(raw)
            if end - at > size:
                end = max(raw.rfind(c, at, at + size) for c in _SPACES) + 1
                end = end or min((x for c in _SPACES if (x := raw.find(c, at + size)) >= 0), default=len(raw) - 1) + 1
            yield pa.array([raw[at:end].decode()], pa.large_string()), np.array([row])
            at = end
        start = row + 1
    if start < len(texts):
        yield texts.slice(start), np.arange(start, len(texts))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: ``(first, hashes)``.

    Entries ``first[i]`` to ``first[i + 1] - 1`` are the ascending hashes of text
    ``i``. A text with fewer words than ``size`` has its whole word sequence as
    its one shingle; a text without words has none.
    """
    h = words.hashes()
    count = words.counts()
    n = np.where(count >= size, count - size + 1, count > 0)
    first = np.concatenate([[0], np.cumsum(n)])
    gram = np.zeros(first[-1], np.uint64)
    text, full = grams(h, words.first, size)
    gram[first[:-1][text] + np.arange(len(text)) - np.searchsorted(text, text)] = full
    for i in np.flatnonzero((count > 0) & (count < size)):
        own = h[words.first[i] : words.first[i + 1]]
        weights = 2 * np.arange(1, len(own) + 1, dtype=np.uint64) + np.uint64(1)
        gram[first[i]] = mix(np.array([(own * weights).sum()], np.uint64) + np.uint64(len(own)))[0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        gram[a:b].sort()
    new = np.ones(len(gram), bool)
    new[1:] = gram[1:] != gram[:-1]
    new[first[:-1][n > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return kept[first], gram[new]


def grams(h: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside a text: ``(text index, hash)`` in text order."""
    n = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    if not len(text):
        return text, np.zeros(0, np.uint64)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text]
    total = h[at] * np.uint64(3)
    for k in range(1, size):
        total += h[at + k] * np.uint64(2 * k + 3)
    return text, mix(total)
