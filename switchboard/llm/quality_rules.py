"""Rule-based quality filter, run as a short-circuit cascade.

Each rule rejects a document by an SQL expression over its text. The order of
the rules changes the work but not the verdict, so each rule's cost and the
share of documents it rejects are measured on a sample, and the rules with the
most rejections per second come first. A document leaves at its first rejection;
the later, dearer expressions are not evaluated for it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the sample on which rules are timed, and how often at most.
SAMPLE_ROWS, MAX_ROUNDS = 1000, 10

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A document is rejected where ``reject`` is true; null counts as false."""

    name: str
    reject: Column


def text_metrics(documents: DataFrame, text_column: str = "text", window: int = 8) -> DataFrame:
    """Add counts of each whole text: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts words
    inside any run of ``window`` words that occurs at least twice in the text.
    A null text counts as empty. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = documents.withColumns({"_words": F.array_remove(F.split(text, SPACES), ""), "_lines": lines})
    staged = staged.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_runs": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    )
    width = 1
    while width < window:
        # Hashes of longer runs from two overlapping halves.
        step = min(width, window - width)
        later = F.slice("_runs", step + 1, F.greatest(F.size("_runs") - step, F.lit(0)))
        earlier = F.slice("_runs", 1, F.greatest(F.size("_runs") - step, F.lit(0)))
        staged = staged.withColumn("_runs", F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b)))
        width += step
    # Runs that occur more than once are neighbours in hash order. Texts without any stop at the first step.
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    staged = staged.withColumn("_runs", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    hash_at = lambda i: F.get("_runs", i)["h"]
    twice = lambda x, i: F.when((x["h"] == hash_at(i - 1)) | (x["h"] == hash_at(i + 1)), x["i"])
    staged = staged.withColumn("_runs", F.sort_array(F.array_compact(F.transform("_runs", twice))))
    # A run covers its words up to the next repeated run, at most ``window``.
    fresh = F.transform("_runs", lambda at, i: F.least(F.get("_runs", i + 1) - at, F.lit(window)))
    covered = F.aggregate(fresh, F.lit(0), lambda total, words: total + words)
    counts = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # Behind a generator, later filters don't pull these expressions in and evaluate them again and again.
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in METRICS]
    return staged.select(*kept, F.inline(F.array(counts)))


def standard_rules(text_column: str = "text") -> list[Rule]:
    """Rules for prose in Latin script, beside the length and repetition limits of the metrics."""
    text = F.col(text_column)
    return [
        Rule("symbol_heavy", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n"))),
        Rule("shouting", F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > 3 * F.col("word_chars")),
        Rule("stuttering", F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?: \1(?!\S)){2,}")) * 50 > F.col("n_words")),
        Rule("exclamations", F.regexp_count(text, F.lit("!!")) * 10 > F.col("n_words")),
        Rule("long_words", F.col("word_chars") > 40 * F.col("n_words")),
    ]


def cascade_order(
    documents: DataFrame, rules: list[Rule], reached: Column | None = None, text_column: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order rules by the rows that they reject per second.

    Both are measured on about ``sample_rows`` rows drawn from the whole table, without
    those that never get as far as the rules (``reached`` is false). Each rule's
    shortest time counts; timing goes on until another round leaves the order as it is.
    """
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample = text_metrics(documents.select(text_column).sample(share, seed=7), text_column)
    sample = (sample if reached is None else sample.where(reached)).persist()
    try:
        counts = sample.agg(F.count("*"), *(F.count_if(rule.reject) for rule in rules)).first()
        rejected = {rule.name: n for rule, n in zip(rules, counts[1:])}
        # A rule that rejects nothing comes last whatever it costs.
        useful = [rule for rule in rules if rejected[rule.name]]
        tests = {None: F.lit(False), **{rule.name: rule.reject for rule in useful}}
        seconds = dict.fromkeys(tests, float("inf"))
        order: list[Rule] = []
        for turn in range(MAX_ROUNDS if len(useful) > 1 else 0):
            for name, reject in tests.items():
                began = time.perf_counter()
                sample.agg(F.count_if(reject)).first()
                seconds[name] = min(seconds[name], time.perf_counter() - began)
            before, order = order, sorted(useful, key=lambda rule: max(seconds[rule.name] - seconds[None], 1e-3) / rejected[rule.name])
            if turn >= 2 and order == before:
                break
    finally:
        sample.unpersist()
    return (order or useful) + [rule for rule in rules if not rejected[rule.name]]


def passes(rules: list[Rule]) -> Column:
    """True where no rule rejects; rules after the first rejection are not evaluated."""
    verdict = F.when(F.coalesce(rules[0].reject, F.lit(False)), F.lit(False))
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.reject, F.lit(False)), F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(documents: DataFrame, text_column: str = "text", rules: list[Rule] | None = None, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Add the text metrics, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` percent of them in repeated runs; null, empty and blank
    texts fail. ``kept`` is false for these and for texts that a rule rejects.
    """
    rules = standard_rules(text_column) if rules is None else rules
    measured = text_metrics(documents, text_column)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    kept = passes(cascade_order(documents, rules, ~failed, text_column)) if rules else F.lit(True)
    return measured.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(kept))
