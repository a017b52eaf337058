"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; a group is everything reachable over links. The
search is exact: each step drops only documents or pairs that cannot link.

1. Documents with equal sets are one class from the start.
2. A document can lack at most a quarter of its shingles in any partner (at
   threshold 0.75). One that has more shingles found nowhere else is alone. A
   fixed slice of the hash range already shows this for most of a corpus, so
   only that slice is shuffled.
3. The remaining classes are compared under several total orders of all
   shingles, each rarest first with ties broken by another hash. Linked sets
   share a shingle among the first ``n - ceil(0.75 n) + 1`` of either set under
   every order. Classes joined by such shingles under all orders form a family.
4. Inside a family the sets are compared exactly, in blocks of bounded size.
   In a large family everything that links with its most typical member is
   one group already, so only the others are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.graph import components
from switchboard.llm.shipping import ship
from switchboard.session import job_dir

#: Share of the hash range whose shingles are counted over all documents.
SLICE = 0.35
#: Total orders of shingles under which linked documents must share a prefix.
ORDERS = 3
#: Documents on either side of one exact comparison block.
BLOCK = 512
#: Bits of the sketch that tells which texts are read again.
SKETCH_BITS = 1 << 26


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``id_column, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Words are runs of anything but ASCII white space, with A-Z
    lower-cased. A text with fewer words than ``shingle`` has its word sequence
    as its only shingle. Null, empty and blank texts have no shingles and link
    with nothing. Repeated rows link with each other. A null id is kept and
    never becomes a ``component_id`` while its group holds another id.
    """
    spark = documents.sparkSession
    ship(spark)
    folder = job_dir(spark, "near_duplicates")
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    source.mapInArrow(_signatures(shingle), "id long, sig long, n long, part array<long>").write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    sets = _possible_partners(spark, source, docs, folder, shingle, percent)
    family = _families(sets, folder, percent)
    links = _links(sets.join(family, "sig"), folder, percent)
    groups = components(links, f"{folder}/groups").withColumnRenamed("node", "sig")

    # Smallest id of each class, then of each group; classes without links are their own group.
    classes = docs.where("n > 0").groupBy("sig").agg(F.min("id").alias("own"))
    labelled = classes.join(groups, "sig", "left")
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("own").alias("least"))
    result = labelled.join(smallest, "label", "left").select("sig", F.coalesce("least", "own").alias("component"))
    return (
        docs.select("id", "n", F.when(F.col("n") > 0, F.col("sig")).alias("sig"))
        .join(result, "sig", "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def _text_sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set boundaries, shingle hashes and one signature per text of a batch."""
    first, gram = W.shingles(W.cut(batch.column("text")), shingle)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(gram + np.uint64(1)))])
    return first, gram, W.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _signatures(shingle: int):
    limit = np.uint64(int(SLICE * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            first, gram, sig = _text_sets(batch, shingle)
            inside = gram < limit
            # Copies inside a batch share one list of shingles.
            _, leader = np.unique(sig, return_index=True)
            lead = np.zeros(len(sig), bool)
            lead[leader] = True
            inside &= np.repeat(lead, np.diff(first))
            kept = np.concatenate([[0], np.cumsum(inside)])[first]
            part = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(gram[inside].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sig.view(np.int64)), pa.array(np.diff(first), pa.int64()), part], ["id", "sig", "n", "part"]
            )

    return run


def _possible_partners(
    spark: SparkSession, source: DataFrame, docs: DataFrame, folder: str, shingle: int, percent: int
) -> DataFrame:
    """Sets ``(sig, n, shingles)`` of the classes that another class may link with."""
    rest = 100 - percent
    part = docs.where("size(part) > 0").select("sig", F.explode("part").alias("gram"))
    alone = (
        part.groupBy("gram").agg(F.min("sig").alias("sig"), F.max("sig").alias("other")).where("sig = other")
        .groupBy("sig").agg(F.count("*").alias("own"))
    )
    classes = docs.where("n > 0").groupBy("sig").agg(F.first("n").alias("n"), F.min(F.coalesce("id", F.lit(-1))).alias("id"))
    classes.join(alone, "sig", "left").where(f"own is null or 100 * own <= {rest} * n").select("sig", "id").write.parquet(f"{folder}/open")
    remaining = spark.read.parquet(f"{folder}/open")
    wanted = _sketch(remaining)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            at = W.mix(np.asarray(batch.column("id").fill_null(-1)).view(np.uint64)) % np.uint64(SKETCH_BITS)
            batch = batch.filter(pa.array((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1))
            for some in W.chunks(iter([batch])):
                first, gram, sig = _text_sets(some, shingle)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sig.view(np.int64)), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(gram.view(np.int64)))],
                    ["sig", "n", "grams"],
                )

    again = source.mapInArrow(read, "sig long, n long, grams array<long>")
    again.join(remaining.select("sig"), "sig", "left_semi").dropDuplicates(["sig"]).write.parquet(f"{folder}/sets")
    return spark.read.parquet(f"{folder}/sets")


def _sketch(remaining: DataFrame):
    """Broadcast bitmap of hashed ids, ``SKETCH_BITS`` long whatever the input size.

    False hits only mean that a text is read once more; the join on the set's
    signature that follows is exact.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [W.mix(np.asarray(b.column("id")).view(np.uint64)) % np.uint64(SKETCH_BITS) for b in batches]
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(seen)).astype(np.int64))], ["at"])

    rows = (
        remaining.select("id").mapInArrow(mark, "at long")
        .groupBy(F.expr("at div 32768").alias("page")).agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits")).collect()
    )
    bits = bytearray(SKETCH_BITS // 8)
    for row in rows:
        bits[row.page * 4096 : row.page * 4096 + 4096] = row.bits
    return remaining.sparkSession.sparkContext.broadcast(bytes(bits))


def _families(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """``(sig, room, family, members)`` of the classes that share prefix shingles with others under every order.

    ``room`` is the number of prefix places left for shingles that other classes have too.
    """
    grams = sets.select("sig", "n", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    shared = grams.join(common, "gram")
    # Shingles of a single class come first under every order and take up places of the prefix.
    whole = Window.partitionBy("sig")
    room = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1 - (F.col("n") - F.count("*").over(whole))
    ranks = {f"r{k}": F.row_number().over(whole.orderBy("df", F.xxhash64(F.lit(k), "gram"))) for k in range(ORDERS)}
    placed = shared.select("sig", "gram", room.alias("room"), *(rank.alias(name) for name, rank in ranks.items()))
    numbered = placed.where(F.least(*ranks) <= F.col("room"))
    prefix = numbered.select(
        "sig", "gram", "room", F.explode(F.array(*(F.when(F.col(f"r{k}") <= F.col("room"), F.lit(k)) for k in range(ORDERS)))).alias("k")
    ).where("k is not null")
    hubs = prefix.groupBy("k", "gram").agg(F.min("sig").alias("hub"), F.max("sig").alias("last")).where("hub != last")
    edges = prefix.join(hubs, ["k", "gram"]).select("k", "sig", "hub", "room").distinct()
    node = lambda column: F.xxhash64("k", column)
    edges.write.parquet(f"{folder}/edges")
    edges = sets.sparkSession.read.parquet(f"{folder}/edges")
    labels = components(edges.select(node("sig").alias("a"), node("hub").alias("b")), f"{folder}/families")
    family = (
        edges.select("k", "sig", "room").distinct().join(labels, node("sig") == F.col("node")).groupBy("sig")
        .agg(F.max("room").alias("room"), F.count("*").alias("orders"), F.sum(F.xxhash64("k", "label").cast("decimal(38,0)")).alias("all"))
        .where(f"orders = {ORDERS}").select("sig", "room", F.xxhash64("all").alias("family"))
    )
    sizes = family.groupBy("family").agg(F.count("*").alias("members")).where("members > 1")
    family.join(sizes, "family").write.parquet(f"{folder}/family")
    return sets.sparkSession.read.parquet(f"{folder}/family")


def _links(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the classes of each group of ``sets(sig, n, grams, family, members)``."""
    spark = sets.sparkSession
    small = sets.where(f"members <= {BLOCK}").select(
        "family", F.lit(0).alias("row"), F.lit(0).alias("col"), F.lit(False).alias("left"), "sig", "n", "grams"
    )
    large = sets.where(f"members > {BLOCK}")
    typical = large.groupBy("family").agg(F.max_by(F.struct("sig", "n", "grams"), F.struct(F.col("room") / F.col("n"), "sig")).alias("hub"))
    both = F.size(F.array_intersect("grams", "hub.grams"))
    tested = large.join(typical, "family").select(
        "family", "members", "sig", "n", "grams", F.col("hub.sig").alias("hub"),
        (100 * both >= percent * (F.col("n") + F.col("hub.n") - both)).alias("linked"),
    )
    tested.write.parquet(f"{folder}/tested")
    tested = spark.read.parquet(f"{folder}/tested")
    others = tested.where("not linked").groupBy("family").agg(F.count("*").alias("others"))
    grid = tested.join(others, "family").withColumns(
        {"rows": F.ceil(F.col("others") / BLOCK).cast("int"), "cols": F.ceil(F.col("members") / BLOCK).cast("int")}
    )
    place = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "sig"), F.col(n)).cast("int")
    side = lambda rows, row, col, left: rows.select(
        "family", row.alias("row"), "rows", "cols", F.lit(left).alias("left"), "sig", "n", "grams", col.alias("col")
    ).select("family", "row", "col", "left", "sig", "n", "grams")
    right = side(grid, F.explode(F.sequence(F.lit(0), F.col("rows") - 1)), place("col", "cols"), False)
    left = side(grid.where("not linked"), place("row", "rows"), F.explode(F.sequence(F.lit(0), F.col("cols") - 1)), True)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return _compare(frame, percent)

    found = small.union(right).union(left).groupBy("family", "row", "col").applyInPandas(compare, "a long, b long")
    found.union(tested.where("linked").select("sig", "hub")).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _compare(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact overlaps of a block's left sets with its right sets, or of all pairs where no side is marked left.

    Linked sets are returned as one edge each towards the smallest set they reach inside the block.
    """
    sig, n = frame["sig"].to_numpy(), frame["n"].to_numpy()
    owner = np.repeat(np.arange(len(frame)), [len(g) for g in frame["grams"]])
    gram, column, count = np.unique(np.concatenate(frame["grams"].to_list()), return_inverse=True, return_counts=True)
    renumber = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], renumber[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = np.flatnonzero(frame["left"].to_numpy())
    right = np.flatnonzero(~frame["left"].to_numpy())
    left = left if len(left) else right
    both = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(frame), width), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        both += block[left] @ block[right].T
    linked = 100 * both >= percent * (n[left][:, None] + n[right][None, :] - both)
    x, y = np.nonzero(linked)
    x, y = left[x], right[y]
    least = sig.copy()
    while len(x):
        low = np.minimum(least[x], least[y])
        new = least.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        if (new == least).all():
            break
        least = new
    moved = least != sig
    return pd.DataFrame({"a": sig[moved], "b": least[moved]}).drop_duplicates()
