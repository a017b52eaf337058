"""Language-model scores of documents by a hidden Markov model over word classes.

Each token belongs to a class: a frequent word is a class of its own, every
other word falls into one of ``RARE_CLASSES`` by its hash. Latent states emit
classes; a word's share of its class comes from counts over the whole training
text. Baum-Welch counts are summed over all partitions in each training pass,
and a scaled forward recursion gives the exact likelihood of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm import words as W
from switchboard.llm.shipping import ship
from switchboard.session import job_dir

STATES = 8
PASSES = 5
FREQUENT_WORDS = 1 << 15
RARE_CLASSES = 256
#: Hash that stands for the end of a document.
END = 1
#: Tokens run through the recursions together in training and in scoring.
TRAIN_TOKENS, SCORE_TOKENS = 1 << 20, 1 << 22
#: Training runs over parts of this many tokens, which keeps steps with few texts rare. Scores run over whole texts.
PART_TOKENS = 512
#: Tokens on each side of a part that are run through with it, but counted in the neighbouring parts.
OVERLAP_TOKENS = 8


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(first, hashes)`` of the words of each text with ``END`` after them."""
    words = W.cut(texts)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[first[1:] - 1] = False
    out[inner] = words.hashes()
    return first, out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.chunks(batches):
        token, count = np.unique(_tokens(batch.column("text"))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count)], ["token", "c"])


class Group:
    """Texts or parts of them, one row each, stepped through together from longest to shortest."""

    def __init__(self, first: np.ndarray, classes: np.ndarray, part_tokens: int | None = None):
        start, end = first[:-1], first[1:]
        own_start, own_end = start, end
        if part_tokens:
            pieces = -(-np.diff(first) // part_tokens)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, end = np.repeat(start, pieces), np.repeat(end, pieces)
            own_start = start + within * part_tokens
            own_end = np.minimum(own_start + part_tokens, end)
            opens = own_start == start
            start, end = np.maximum(own_start - OVERLAP_TOKENS, start), np.minimum(own_end + OVERLAP_TOKENS, end)
        else:
            opens = np.ones(len(start), bool)
        self.sizes = end - start
        self.order = np.argsort(-self.sizes, kind="stable")
        self.first, self.classes, self.opens = start[self.order], classes, opens[self.order]
        # Steps of each row that are counted.
        self.own = (own_start - start)[self.order], (own_end - start)[self.order]
        # Texts that still have a token at each step.
        self.active = len(self.sizes) - np.searchsorted(np.sort(self.sizes), np.arange(self.sizes.max() if len(self.sizes) else 0), "right")

    def forward(self, model: dict, keep: bool = False):
        """Natural-log likelihood of each text in input order, and the scaled forward variables if kept."""
        total = np.zeros(len(self.sizes))
        # A part from the middle of a text can begin in any state.
        state, steps = np.where(self.opens[:, None], model["start"], 1 / len(model["start"])), []
        for t, n in enumerate(self.active.tolist()):
            state = state[:n] if t == 0 else state[:n] @ model["move"]
            state = state * model["emit"][self.classes[self.first[:n] + t]]
            scale = state.sum(1, keepdims=True)
            state = state / scale
            total[:n] += np.log(scale[:, 0])
            if keep:
                steps.append((state, scale))
        out = np.empty_like(total)
        out[self.order] = total
        return out, steps

    def expected(self, model: dict, counts: dict) -> None:
        """Add this group's expected starts, moves and emissions to ``counts``."""
        steps = self.forward(model, keep=True)[1]
        later = np.ones((0, len(model["start"])))
        emitted = np.empty((len(self.classes), len(model["start"])), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, scale = steps[t]
            back = np.ones_like(state)
            back[: len(later)] = later
            at = self.first[: len(state)] + t
            weighted = model["emit"][self.classes[at]] * back / scale
            own = (self.own[0][: len(state)] <= t) & (t < self.own[1][: len(state)])
            own = slice(None) if own.all() else own
            emitted[at[own]] = (state * back)[own]
            if t:
                counts["move"] += model["move"] * (steps[t - 1][0][: len(state)][own].T @ weighted[own])
            later = weighted @ model["move"].T
            steps[t] = None
        counts["start"] += emitted[self.first[self.opens]].sum(0)
        for s in range(len(model["start"])):
            counts["emit"][:, s] += np.bincount(self.classes, emitted[:, s], len(counts["emit"]))


def _groups(batches: Iterator[pa.RecordBatch], tokens: int, part_tokens: int | None = None) -> Iterator[tuple[pa.Array, Group]]:
    """Gather rows of (row, classes) into groups of about ``tokens`` tokens, cut into parts if asked."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            held.append(part)
            size += len(part.column("classes").flatten())
            if size >= tokens:
                yield _group(held, part_tokens)
                held, size = [], 0
    if held:
        yield _group(held, part_tokens)


def _group(parts: list[pa.RecordBatch], part_tokens: int | None) -> tuple[pa.Array, Group]:
    table = pa.Table.from_batches(parts).combine_chunks()
    lists = table.column("classes").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    first = np.asarray(lists.offsets, np.int64)
    first = first - first[0]
    return table.column("row"), Group(first, np.asarray(lists.flatten(), np.int32), part_tokens)


def train(sequences: DataFrame, class_counts: np.ndarray, states: int = STATES, passes: int = PASSES) -> dict:
    """Fit start, move and emission probabilities to ``sequences(classes)`` in ``passes`` Baum-Welch passes.

    Each pass reads every sequence. Partitions add up expected counts, a sum by
    class merges them, and the driver gets one row per class and state, whose
    number doesn't depend on the input.
    """
    context = sequences.sparkSession.sparkContext
    rng = np.random.default_rng(7)
    size = len(class_counts)
    emit = (class_counts[:, None] + 0.5) * rng.uniform(0.3, 1.7, (size, states))
    model = {"start": np.full(states, 1 / states), "move": np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), "emit": emit / emit.sum(0)}
    width = size + states + 1
    for _ in range(passes):
        shared = context.broadcast(model)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            counts = {k: np.zeros_like(v) for k, v in own.items()}
            for _, group in _groups(batches, TRAIN_TOKENS, PART_TOKENS):
                group.expected(own, counts)
            rows = np.vstack([counts["emit"], counts["move"], counts["start"][None, :]])
            some = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(rows[some, s]) for s in range(states))], ["k", *(f"s{s}" for s in range(states))])

        schema = ", ".join(["k long", *(f"s{s} double" for s in range(states))])
        sums = sequences.mapInArrow(gather, schema).groupBy("k").agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(states)))
        total = np.zeros((width, states))
        for row in sums.toPandas().itertuples(index=False):
            total[int(row[0])] = row[1:]
        emit = total[:size] + 0.5 * (class_counts[:, None] + 0.5) / (class_counts.sum() + 0.5 * size)
        move, start = total[size:-1] + 0.1, total[-1] + 0.1
        model = {"start": start / start.sum(), "move": move / move.sum(1, keepdims=True), "emit": emit / emit.sum(0)}
    return model


def score_documents(documents: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text", states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Score every document by a model learnt from those where the SQL condition ``training`` holds.

    Returns ``id_column``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    word frequencies) and ``score`` (log10 probability under the hidden Markov
    model). A document's tokens are its words, with A-Z lower-cased, and one end;
    null and empty texts consist of the end. Repeated rows are scored each.
    """
    spark = documents.sparkSession
    ship(spark)
    folder = job_dir(spark, "hidden_markov")
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.expr(training).alias("learn"))
    source.where("learn").select("text").mapInArrow(_count, "token long, c long").groupBy("token").agg(F.sum("c").alias("c")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("c"), "token").limit(FREQUENT_WORDS).toPandas().sort_values("token")
    frequent, often = top["token"].to_numpy(np.int64), top["c"].to_numpy(np.int64)
    rare_class = F.pmod("token", F.lit(RARE_CLASSES))
    known = spark.createDataFrame(top[["token"]]) if len(top) else counts.select("token").limit(0)
    rare = counts.join(F.broadcast(known), "token", "left_anti").groupBy(rare_class.alias("k")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas()
    class_counts, class_words = np.zeros(len(frequent) + RARE_CLASSES), np.zeros(RARE_CLASSES)
    class_counts[: len(frequent)] = often
    class_counts[len(frequent) + rare["k"].to_numpy(np.int64)] = rare["c"]
    class_words[rare["k"].to_numpy(np.int64)] = rare["v"]
    base = np.log10((often + 0.5) / (all_tokens + 0.5 * (distinct + 1)))
    shared = spark.sparkContext.broadcast((frequent, base))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, base = shared.value
        for batch in W.chunks(batches):
            first, token = _tokens(batch.column("text"))
            token = token.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, token), max(len(frequent) - 1, 0))
            common = frequent[at] == token if len(frequent) else np.zeros(len(token), bool)
            classes = np.where(common, at, len(frequent) + np.mod(token, RARE_CLASSES)).astype(np.int32)
            value = np.concatenate([[0], np.cumsum(np.where(common, base[at] if len(base) else 0.0, 0.0))])
            rare = np.concatenate([[0], np.cumsum(~common)])[first]
            lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("learn"), pa.array(np.diff(first), pa.int64()), pa.array(np.diff(value[first])), lists(first, classes), lists(rare, token[~common])],
                ["id", "learn", "n", "base", "classes", "rare"],
            )

    classed = source.mapInArrow(classify, "id long, learn boolean, n long, base double, classes array<int>, rare array<long>")
    classed.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/classed")
    classed = spark.read.parquet(f"{folder}/classed")
    model = train(classed.where("learn").select("row", "classes"), class_counts, states, passes)
    fitted = spark.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, group in _groups(batches, SCORE_TOKENS):
            value = group.forward(fitted.value)[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([row.combine_chunks() if isinstance(row, pa.ChunkedArray) else row, pa.array(value)], ["row", "hmm"])

    # Rare words: their counts come by a join, summed per document and word first.
    words = classed.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("tf"))
    share = F.lit(class_counts[len(frequent):].tolist())[rare_class.cast("int")] + 0.5 * (F.lit(class_words.tolist())[rare_class.cast("int")] + 1)
    c = F.coalesce("c", F.lit(0))
    rare_sums = words.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c").isNull(), F.col("tf")).otherwise(0)).alias("unknown"),
        F.sum(F.col("tf") * F.log10((c + 0.5) / F.lit(all_tokens + 0.5 * (distinct + 1)))).alias("rare_base"),
        F.sum(F.col("tf") * F.log10((c + 0.5) / share)).alias("rare_share"),
    )
    scored = classed.select("row", "classes").mapInArrow(likelihood, "row long, hmm double")
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (
        classed.select("row", "id", "learn", "n", "base").join(scored, "row").join(rare_sums, "row", "left")
        .select(
            F.col("id").alias(id_column), F.col("learn").alias("training"), F.col("n").alias("n_tokens"), (F.col("n") - zero("unknown")).alias("n_known"),
            F.lit(all_tokens).cast("long").alias("train_tokens"), (F.col("base") + zero("rare_base")).alias("base_score"), (F.col("hmm") + zero("rare_share")).alias("score"),
        )
    )
