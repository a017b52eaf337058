"""The product file: one row per product code, checks, and the join to calls.

A product code may appear on several rows. Exact copies count once; otherwise
the row with the greatest ``updated_at`` wins, and two different rows sharing
the greatest ``updated_at`` make the file ambiguous, which stops the job rather
than inflating every joined metric. Codes are exact text: no trimming or case
folding, so unknown, empty or lower-case codes on calls find no product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Product attributes added to calls.
PRODUCT_ATTRIBUTES = ("product_name", "product_line", "brand", "unit_price")


def _at_latest(distinct_rows: DataFrame) -> DataFrame:
    per_code = Window.partitionBy("product")
    latest = F.max("updated_at").over(per_code)
    at_latest = F.col("updated_at").eqNullSafe(F.col("_latest"))
    return (
        distinct_rows.withColumn("_latest", latest)
        .withColumn("_ties", F.sum(at_latest.cast("int")).over(per_code))
        .filter(at_latest)
    )


def _refuse_ties(rows: DataFrame) -> DataFrame:
    stop = F.raise_error(F.concat(F.lit("product file has conflicting latest rows for code "), F.col("product")))
    return rows.filter(F.when(F.col("_ties") > 1, stop).otherwise(F.lit(True)))


def latest_products(products: DataFrame) -> DataFrame:
    """One row per code: the latest; fails on two different rows tied at the latest."""
    rows = _refuse_ties(_at_latest(products.dropDuplicates()))
    return rows.drop("_latest", "_ties")


def product_file_check(products: DataFrame) -> DataFrame:
    """Codes found on two or more rows: rows, distinct rows and latest update.

    Fails when a code has two different rows tied at its latest update.
    """
    distinct_rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_code = distinct_rows.groupBy("product").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("updated_at").alias("latest_update"),
    )
    ties = _at_latest(distinct_rows.drop("_n")).groupBy("product").agg(F.max("_ties").alias("_ties"))
    checked = _refuse_ties(per_code.join(ties, "product"))
    return checked.filter(F.col("rows") >= 2).select("product", "rows", "distinct_rows", "latest_update")


def join_products(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join on the exact product code; row count equals the calls'."""
    return calls.join(latest.select("product", *PRODUCT_ATTRIBUTES), "product", "left")
