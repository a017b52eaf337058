"""Shared fixtures: one local Spark session, DuckDB views over the same tables,
and a comparison of result rows as multisets."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("call_messages", "call_archive", "products")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("switchboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="switchboard-tests-"))
    yield session


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``name`` (e.g. sf0.001) as views."""
    if name not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(tables_dir(name), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[name] = con
    return _duck_cache[name]


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "item"):
        return v.item()
    return v


def _norm_frame(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(pd.Timestamp(v) if isinstance(v, (pd.Timestamp,)) else v) for v in rec))
    return rows


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_of(sdf) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    return list(pdf.columns), _norm_frame(pdf)


def assert_same_rows(sdf, con, sql: str, rel: float = 1e-9):
    """The Spark result and the SQL result hold the same rows, in any order."""
    s_cols, s_rows = rows_of(sdf)
    dpdf = con.execute(sql).fetchdf()
    d_rows = _norm_frame(dpdf)
    assert s_cols == list(dpdf.columns), (s_cols, list(dpdf.columns))
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_rows.sort(key=_sort_key)
    d_rows.sort(key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
