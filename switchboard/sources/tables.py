"""Stored tables.

A table named ``name`` lives in ``tables_dir`` as ``name.parquet``: either one
parquet file or a folder of parquet files. Columns are pruned and filters pushed
into the scan by Spark, so readers select only what they use.

Tables used by the jobs:

* ``call_messages``: raw bus messages (topic, kafka_partition, kafka_offset,
  kafka_ts, msg_key, value), value being the JSON text of one finished call.
* ``call_archive``: decoded call history in the 12-field call layout plus
  ``arrival_time``.
* ``products``: the product file (product, product_name, product_line, brand,
  unit_price, currency, launched, retired, description, updated_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the table whether it is one file or a folder.

    File stream sources need a pattern rather than a single file path.
    """
    return table_path(tables_dir, name) + "{,/*.parquet}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
