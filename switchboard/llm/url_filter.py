"""Exact verdicts on URLs from a cascade of Bloom filters.

The first filter holds the listed hosts. Some other hosts of the corpus pass it
by chance; a second filter holds these, a third one the listed hosts that pass
the second, and so on until nothing passes by chance. Over all hosts of the
corpus the cascade then answers exactly, and URLs are judged where they are
read, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.shipping import ship
from switchboard.session import job_dir

#: Bits per key and hashes per key: about one host in fifty passes by chance.
BITS_PER_KEY, HASHES = 8, 5
#: Listed hosts whose filters (about 2 bytes a host) are broadcast at once.
MAX_LISTED = 50_000_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for texts without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _places(level: int, bits: int) -> Column:
    return F.array(*(F.pmod(F.xxhash64(F.lit(level), F.lit(k), "host"), F.lit(bits)) for k in range(HASHES)))


def build_cascade(listed: DataFrame, universe: DataFrame, folder: str) -> list[tuple[int, bytes]]:
    """Filters ``(bits, bitmap)`` that tell the hosts of ``listed`` from all others of ``universe``.

    Both tables have distinct non-null ``host`` values, and ``universe`` includes ``listed``.
    """
    spark = universe.sparkSession
    inside, outside, levels = listed, universe.join(listed, "host", "left_anti"), []
    while True:
        inside.write.parquet(f"{folder}/keys={len(levels)}")
        inside = spark.read.parquet(f"{folder}/keys={len(levels)}")
        count = inside.count()
        if not count:
            return levels
        level, bits = len(levels), -(-count * BITS_PER_KEY // 32768) * 32768
        places = _places(level, bits)
        pages = (
            inside.select(F.explode(places).alias("at")).groupBy(F.expr("at div 32768").alias("page"))
            .agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits")).collect()
        )
        bitmap = bytearray(bits // 8)
        for row in pages:
            bitmap[row.page * 4096 : row.page * 4096 + 4096] = row.bits
        levels.append((bits, bytes(bitmap)))
        # Hosts of the other side that pass by chance are the next level's keys.
        passing = _passes(outside.select("host", places.alias("places")), bytes(bitmap))
        inside, outside = passing, inside


def _passes(hosts: DataFrame, bitmap: bytes) -> DataFrame:
    shared = hosts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["host"]).filter(pa.array(_hit(batch.column("places"), shared.value)))

    return hosts.mapInArrow(run, "host string")


def _hit(places: pa.Array, bitmap: bytes) -> np.ndarray:
    at = np.asarray(places.flatten()).reshape(-1, HASHES)
    return ((np.frombuffer(bitmap, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], listed: DataFrame, id_column: str = "page_id", url_column: str = "url", max_listed: int = MAX_LISTED
) -> DataFrame:
    """Return ``id_column, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides. Other URLs are blocked if ``listed`` has their
    ``host``, in lower case; hosts without pages, repeated and null ones don't matter
    there. URLs without a host are allowed unless a rule blocks them. If more than about
    ``max_listed`` listed hosts have pages, hosts are dealt into parts with a cascade each.
    """
    spark = pages.sparkSession
    ship(spark)
    folder = job_dir(spark, "url_filter")
    host, path = url_parts(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = one.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, one.host + one.path).otherwise(rule), F.when(fits, one.verdict).otherwise(verdict)
    urls.select("host").where("host != ''").distinct().write.parquet(f"{folder}/hosts")
    universe = spark.read.parquet(f"{folder}/hosts")
    universe.join(listed.select("host"), "host", "left_semi").write.parquet(f"{folder}/listed")
    known = spark.read.parquet(f"{folder}/listed")
    parts = max(1, -(-known.count() // max_listed))
    marked = None
    for part in range(parts):
        own = F.pmod(F.xxhash64("host"), F.lit(parts)) == part
        levels = build_cascade(known.where(own), universe.where(own), f"{folder}/part={part}")
        judged = _marked(urls.where(own), levels)
        marked = judged if marked is None else marked.union(judged)
    otherwise = F.when(F.col("listed") & (F.col("host") != ""), "block").otherwise("allow")
    return marked.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"), F.coalesce(verdict, otherwise).alias("verdict"))


def _marked(urls: DataFrame, levels: list[tuple[int, bytes]]) -> DataFrame:
    """``urls`` with ``listed``: whether the filters tell their host as a listed one."""
    shared = urls.sparkSession.sparkContext.broadcast(levels)
    places = F.array(*(_places(k, bits) for k, (bits, _) in enumerate(levels))) if levels else F.array().cast("array<array<long>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(_members(batch.column("places"), shared.value))], ["id", "host", "path", "listed"])

    return urls.withColumn("places", places).mapInArrow(run, f"id {dict(urls.dtypes)['id']}, host string, path string, listed boolean")


def _members(places: pa.Array, levels: list[tuple[int, bytes]]) -> np.ndarray:
    """A host is listed if the first filter that it does not pass is at an odd position, counted from 0."""
    if not levels:
        return np.zeros(len(places), bool)
    at = np.asarray(places.flatten().flatten()).reshape(-1, len(levels), HASHES)
    inside = np.ones(len(at), bool)
    depth = np.zeros(len(at), int)
    for k, (_, bitmap) in enumerate(levels):
        bits = np.frombuffer(bitmap, np.uint8)
        inside &= ((bits[at[:, k] >> 3] >> (at[:, k] & 7).astype(np.uint8)) & 1).all(1)
        depth += inside
    return depth % 2 == 1
