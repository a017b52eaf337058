"""Call reasons: counts, ranking and shares.

Reasons are exact text; case, white space and script all matter. Ranking orders
by count descending, then reason ascending by code point (Spark compares strings
by their UTF-8 bytes, which is code-point order) and numbers positions 1, 2, ...
with no shared ranks. The ``rank <= k`` filter over ``row_number`` lets Spark
keep only k rows per group before the shuffle (a group limit on each side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reason_counts(rows: DataFrame, keys: Sequence[str] = ("window",)) -> DataFrame:
    return rows.groupBy(*keys, "call_reason").agg(F.count(F.lit(1)).alias("total_calls"))


def top_reasons(counts: DataFrame, k: int = 5, keys: Sequence[str] = ("window",)) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy(*keys).orderBy(F.col("total_calls").desc(), F.col("call_reason").asc())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def reason_shares(counts: DataFrame, keys: Sequence[str] = ("window",)) -> DataFrame:
    """Each reason's share of its group's calls; shares of a group sum to 1.

    A group holds one row per distinct reason, so the window sum stays small.
    """
    group_calls = F.sum("total_calls").over(Window.partitionBy(*keys))
    return counts.withColumn("group_calls", group_calls).withColumn(
        "share", F.col("total_calls") / F.col("group_calls")
    )
