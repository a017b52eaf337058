"""Connected components of an edge table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Label each node of ``edges(a, b)`` with the smallest node of its component.

    Returns ``(node, label)``; both are longs. Nodes without an edge to another
    node are absent. Every round replaces edges by edges towards smaller nodes
    (alternating stars around each node), so the number of rounds grows with
    the logarithm of the longest path and no node's neighbours are ever
    gathered in one place. Each round is written below ``folder``, which keeps
    the lineage short and lets lost tasks restart from files.
    """
    spark = edges.sparkSession
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(100):
        path = f"{folder}/round={turn}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        current = _small_star(_large_star(current))
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours and itself to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
