"""Jobs that run the corpus operators over the tables of one folder.

Each job takes ``(spark, tables_dir)``, reads ``documents``, ``pages``,
``benchmark`` or ``labels`` whole and returns one table of results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import (
    best_fit, decontamination, hidden_markov, license_scan, near_duplicates, packing, quality_neighbours, quality_rules, secret_scan, source_divergence, toxicity, url_filter,
)
from switchboard.sources.tables import read_table

#: Verdicts agreed for parts of the web; the longest that fits a URL decides.
URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]
#: Hosts named after trades whose pages are not wanted.
UNWANTED_HOSTS = r"(^|[.-])(adult|porn|xxx|casino|bets?|poker|pills|pharma|spam|ads|warez)([.-]|$)"


def _fold(parts: int) -> Column:
    """A stable fold of each document, 0 to ``parts - 1``; documents without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(0))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents: ``doc_id, value, near, score``, one row per finding."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    forest, dictionary = secret_scan.learn(documents)
    return secret_scan.secrets(documents, forest, dictionary=dictionary).select("doc_id", F.explode("secrets").alias("x")).select("doc_id", "x.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or a large part of one, with the matching parts."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text metrics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = quality_neighbours.quality_scores(documents, labels, learn=_fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; fold 1 of 5 is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = "coalesce(pmod(crc32(cast(doc_id as string)), 5), 0) != 1"
    scored = hidden_markov.score_documents(documents, learn)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = toxicity.toxicity_scores(documents, labels, learn=_fold(3) != 1)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule; hosts of unwanted trades are listed."""
    pages = read_table(spark, tables_dir, "pages")
    hosts = pages.select(url_filter.url_parts(F.col("url"))[0].alias("host"))
    return url_filter.judge_urls(pages, URL_RULES, hosts.where(F.col("host").rlike(UNWANTED_HOSTS)))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.license_notices(read_table(spark, tables_dir, "documents"))


def source_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and the terms each source prefers."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def best_fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of up to 4,096 tokens as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit.best_fit_sequences(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
