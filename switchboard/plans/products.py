"""Batch jobs joining calls with the product file, and checking the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import enrich, products
from switchboard.plans.history import enriched_history
from switchboard.sources.tables import read_table


def latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.latest_products(read_table(spark, tables_dir, "products"))


def product_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes on two or more rows; refuses a file with conflicting latest rows for a code."""
    return products.product_file_check(read_table(spark, tables_dir, "products"))


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable enriched call with its product's attributes (null when unknown)."""
    calls = enriched_history(spark, tables_dir, carry=())
    joined = products.join_products(calls, latest_products(spark, tables_dir))
    return joined.select(*enrich.ENRICHED_COLUMNS, *products.PRODUCT_ATTRIBUTES)


def product_disconnect_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact product text on calls: product line, calls, disconnected calls and their share.

    Calls are aggregated per product before the join, so the join sees one row per product.
    """
    per_product = enriched_history(spark, tables_dir, carry=()).groupBy("product").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("call_disconnected").cast("bigint").alias("disconnected"),
    )
    lines = latest_products(spark, tables_dir).select("product", "product_line")
    out = per_product.join(lines, "product", "left")
    return out.select(
        "product", "product_line", "calls", "disconnected",
        (F.col("disconnected") / F.col("calls")).alias("disconnect_rate"),
    )
