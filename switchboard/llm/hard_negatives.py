"""Mine hard negatives for contrastive training: near rows of another label.

Scores are exact inner products of whole-number vectors, computed without
multiplying. Each candidate is stored as bit planes: byte ``g`` of plane ``k``
holds bit ``k`` of eight neighbouring components. For each anchor and each group
of eight components, a table holds the sums of all 256 subsets of the anchor's
components. The bytes of a candidate look their sums up, plane by plane, and
shifting and adding these gives the score.

Anchors are taken in blocks of bounded size, and every block meets all rows: a
first scan finds each anchor's positives among rows of its label, a second one
the negatives. Tasks keep only the best rows so far of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.shipping import ship
from switchboard.session import job_dir

#: Anchors sent to all tasks at once, and those whose tables are used together.
BLOCK_ANCHORS, TABLE_ANCHORS = 4096, 512
#: Candidates whose scores are kept until rows are chosen, and those scored together.
CHOOSE_ROWS, SCORE_ROWS = 8192, 256
#: Components are less than two to this power, so that every score fits 64 bits.
MOST_BITS = 24
_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
NEVER = np.iinfo(np.int64).min


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of whole numbers in two's complement: ``bytes[row, plane, group of eight components]``."""
    bits = (vectors[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The components that :func:`pack_planes` packed, filled up with zeros to a multiple of eight."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1])
    weights[-1] *= -1
    return np.einsum("rkd,k->rd", bits, weights)


class Tables:
    """Subset sums of some anchors, ``sums[group][byte, anchor]``."""

    def __init__(self, anchors: np.ndarray, planes: int):
        highest = int(np.abs(anchors).sum(1).max(initial=0)) << planes
        self.kind = np.int32 if highest < 1 << 31 else np.int64
        self.sums = [(_SUBSETS @ anchors[:, g : g + 8].T).astype(self.kind) for g in range(0, anchors.shape[1], 8)]

    def scores(self, packed: np.ndarray, anchors: slice = slice(None)) -> np.ndarray:
        """Inner products ``[anchor, candidate]``."""
        sums = [np.ascontiguousarray(t[:, anchors]) for t in self.sums]
        out = np.empty((sums[0].shape[1], len(packed)), self.kind)
        for start in range(0, len(packed), SCORE_ROWS):
            rows = packed[start : start + SCORE_ROWS]
            total = np.zeros((len(rows), len(out)), self.kind)
            found = np.empty_like(total)
            for plane in range(rows.shape[1] - 1, -1, -1):
                total <<= 1
                # The highest plane holds the signs.
                add = np.subtract if plane == rows.shape[1] - 1 else np.add
                for g, table in enumerate(sums):
                    np.take(table, rows[:, plane, g], axis=0, out=found, mode="clip")
                    add(total, found, out=total)
            out[:, start : start + SCORE_ROWS] = total.T
        return out


class Best:
    """The ``size`` best rows so far of each of some searches, by score descending, then id."""

    def __init__(self, searches: int, size: int):
        self.size = size
        self.least = np.full(searches, NEVER)
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * searches

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        old_scores, old_ids = self.rows[search]
        scores, ids = np.concatenate([old_scores, scores]), np.concatenate([old_ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.rows[search] = scores[order], ids[order]
        if len(order) == self.size:
            self.least[search] = scores[order[-1]]

    def batch(self, names: list[np.ndarray], columns: list[str]) -> pa.RecordBatch:
        """One row per row kept: the names of its search, then ``id`` and ``score``."""
        count = [len(s) for s, _ in self.rows]
        kept = [np.concatenate([r[k] for r in self.rows]) if self.rows else np.zeros(0, np.int64) for k in (1, 0)]
        return pa.RecordBatch.from_arrays([*(pa.array(np.repeat(n, count)) for n in names), *map(pa.array, kept)], [*columns, "id", "score"])


def _candidates(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, labels, packed)`` of some thousand rows at a time."""
    held, size = [], 0

    def joined():
        table = pa.Table.from_batches(held)
        packed = np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint8).reshape(len(table), planes, -1)
        return np.asarray(table["id"], np.int64), np.asarray(table["label"], np.int64), packed

    for batch in batches:
        for start in range(0, batch.num_rows, CHOOSE_ROWS):
            held.append(batch.slice(start, CHOOSE_ROWS))
            size += held[-1].num_rows
            if size >= CHOOSE_ROWS:
                yield joined()
                held, size = [], 0
    if size:
        yield joined()


def _positives(block: dict, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's label in one partition: ``anchor, id, score``."""
    best = Best(len(block["id"]), size)
    tables: dict[int, Tables] = {}
    same = np.flatnonzero(np.diff(block["label"], prepend=np.nan, append=np.nan))
    for ids, labels, packed in _candidates(batches, block["planes"]):
        for first, last in zip(same[:-1].tolist(), same[1:].tolist()):
            rows = np.flatnonzero(labels == block["label"][first])
            for start in range(first, last, TABLE_ANCHORS) if len(rows) else ():
                stop = min(start + TABLE_ANCHORS, last)
                if start not in tables:
                    tables[start] = Tables(block["vectors"][start:stop], block["planes"])
                for k, scores in enumerate(tables[start].scores(packed[rows]), start):
                    hits = np.flatnonzero((scores >= best.least[k]) & (ids[rows] != block["id"][k]))
                    if len(hits):
                        best.add(k, scores[hits].astype(np.int64), ids[rows[hits]])
    yield best.batch([block["anchor"]], ["anchor"])


def _negatives(block: dict, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels between each positive's bounds: ``anchor, place, id, score``."""
    owner, low, high = block["owner"], block["low"], block["high"]
    best = Best(len(owner), size)
    searches = np.searchsorted(owner, np.arange(len(block["id"]) + 1))
    tables: dict[int, Tables] = {}
    for ids, labels, packed in _candidates(batches, block["planes"]):
        for start in range(0, len(block["id"]), TABLE_ANCHORS):
            if start not in tables:
                tables[start] = Tables(block["vectors"][start : start + TABLE_ANCHORS], block["planes"])
            for k, scores in enumerate(tables[start].scores(packed), start):
                other = labels != block["label"][k]
                for search in range(searches[k], searches[k + 1]):
                    hits = np.flatnonzero((scores <= high[search]) & (scores >= max(low[search], best.least[search])) & other)
                    if len(hits):
                        best.add(search, scores[hits].astype(np.int64), ids[hits])
    yield best.batch([block["anchor"][owner], block["place"]], ["anchor", "place"])


def _scan(rows: DataFrame, block: dict, choose: Callable, size: int, schema: str) -> tuple[DataFrame, object]:
    shared = rows.sparkSession.sparkContext.broadcast(block)
    return rows.select("id", "label", "packed").mapInArrow(lambda batches: choose(shared.value, batches, size), schema), shared


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """For each row where ``anchors`` holds, rows of its label and near rows of other labels.

    Components are first rounded down to multiples of ``1 / scale``; a score is the
    inner product of these multiples. An anchor's positives are the ``positives``
    best other rows of its label. For each, the negatives are the ``negatives``
    best rows of other labels that score from ``low`` to ``high`` percent of it.
    Better is a higher score, then a smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ranks from 1. A positive without negatives has no row.
    Ids and labels are whole numbers. Rows take no part if their id, label or vector
    is null, or a component is null, not finite or ``2**24 / scale`` or more in size.
    Vectors of unlike length are compared as if filled up with zeros. Each of several
    rows with one id counts; none is a positive of another.
    """
    spark = vectors.sparkSession
    ship(spark)
    folder = job_dir(spark, "hard_negatives")
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < 1 << MOST_BITS))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()).where(usable)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), whole.alias("vector"))
    least, most, width = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    planes = max(int(most or 0).bit_length(), int(-1 - (least or 0)).bit_length()) + 1
    groups = max(-(-int(width or 0) // 8), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(np.asarray(lists.offsets, np.int64))
            full = np.zeros((batch.num_rows, groups * 8), np.int64)
            full[np.arange(groups * 8) < sizes[:, None]] = np.asarray(lists.flatten(), np.int64)
            packed = pa.array([x.tobytes() for x in pack_planes(full, planes)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("id", "label", "is_anchor")), packed], ["id", "label", "is_anchor", "packed"])

    packed = rows.mapInArrow(pack, "id long, label long, is_anchor boolean, packed binary").withColumn("anchor", F.monotonically_increasing_id())
    packed.write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    chosen = packed.where("is_anchor")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    # Row numbers leave the same remainder about equally often, so blocks are of like size.
    chosen.withColumn("block", F.pmod("anchor", F.lit(max(blocks, 1)))).write.partitionBy("block").parquet(f"{folder}/anchors")

    result = "anchor_id long, anchor long, place int, positive_id long, positive_score long, negative_id long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/found/none=0")
    for number in range(blocks):
        own = spark.read.schema("id long, label long, packed binary, anchor long, block int").parquet(f"{folder}/anchors").where(F.col("block") == number)
        own = own.toPandas().sort_values(["label", "anchor"], ignore_index=True)
        planes_of = np.frombuffer(b"".join(own["packed"]), np.uint8).reshape(len(own), planes, groups)
        block = {"planes": planes, "vectors": unpack_planes(planes_of), **{k: own[k].to_numpy(np.int64) for k in ("id", "label", "anchor")}}
        near, first = _scan(packed, block, _positives, positives, "anchor long, id long, score long")
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        near = near.withColumn("place", place).where(F.col("place") <= positives).toPandas()
        near["owner"] = own.reset_index().set_index("anchor")["index"].reindex(near["anchor"]).to_numpy()
        near = near.sort_values(["owner", "place"], ignore_index=True)
        score = near["score"].to_numpy(np.int64)
        bounds = {"owner": near["owner"].to_numpy(np.int64), "place": near["place"].to_numpy(np.int32), "low": -(-low * score // 100), "high": high * score // 100}
        far, second = _scan(packed, {**block, **bounds}, _negatives, negatives, "anchor long, place int, id long, score long")
        near["anchor_id"] = own["id"].to_numpy()[near["owner"]]
        names = near.rename(columns={"id": "positive_id", "score": "positive_score"})[["anchor_id", "anchor", "place", "positive_id", "positive_score"]]
        # At most one row per anchor of the block and positive.
        pairs = F.broadcast(spark.createDataFrame(names, "anchor_id long, anchor long, place int, positive_id long, positive_score long"))
        far = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "place"])
        far.select(*(x.split()[0] for x in result.split(", "))).write.parquet(f"{folder}/found/block={number}")
        first.destroy()
        second.destroy()
    found = spark.read.schema(result).parquet(f"{folder}/found/*")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
