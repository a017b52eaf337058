"""Learned anomaly scores for calls.

The model is learned from call history: for each segment (department, call
reason, UTC hour of day of the call's end) it keeps the median and a robust
spread (interquartile range / 1.349) of the signed log of each duration (call,
queue, handling), and the same for (department, hour), (department) and all
calls. Each level is blended with the one above it by its number of calls, so
small segments lean on their parents and every call gets a score. A call is
scored by its robust z-score per duration. The anomaly score is the largest
absolute z; a call is flagged when it exceeds ``threshold`` or its timeline is
impossible.

Learning is four ``percentile_approx`` aggregations (partial per task,
fixed memory per group); scoring is four left joins against model tables
whose size is bounded by departments x reasons x 24, not by the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.anomalies import impossible_timeline

FEATURES = {
    "call": "total_call_duration",
    "queue": "total_queue_duration",
    "handling": "total_handling_duration",
}

LEVELS = (
    ("segment", ("department", "call_reason", "hour")),
    ("department_hour", ("department", "hour")),
    ("department", ("department",)),
    ("all", ()),
)

_MIN_SCALE = 0.05


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def with_features(calls: DataFrame) -> DataFrame:
    """Add ``hour`` (UTC hour of the end) and signed-log durations ``x_<name>``."""
    hour = (F.floor(F.col("end_ms") / 3_600_000) % 24).cast("int")
    return calls.withColumns({"hour": hour, **{f"x_{k}": _signed_log(F.col(v)) for k, v in FEATURES.items()}})


def fit(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Model rows: level, key columns (null where unused), support, and per
    feature median and robust scale."""
    feats = with_features(history)
    tables = []
    for level, keys in LEVELS:
        aggs = [F.count(F.lit(1)).alias("support")]
        for k in FEATURES:
            aggs.append(F.percentile_approx(f"x_{k}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q_{k}"))
        grouped = feats.groupBy(*keys).agg(*aggs)
        cols = [F.lit(level).alias("level")]
        cols += [F.col(c) if c in keys else F.lit(None).cast("int" if c == "hour" else "string").alias(c)
                 for c in ("department", "call_reason", "hour")]
        cols.append("support")
        for k in FEATURES:
            q = F.col(f"q_{k}")
            cols.append(q[1].alias(f"median_{k}"))
            cols.append(F.greatest((q[2] - q[0]) / 1.349, F.lit(_MIN_SCALE)).alias(f"scale_{k}"))
        tables.append(grouped.select(*cols))
    model = tables[0]
    for t in tables[1:]:
        model = model.unionByName(t)
    return model


def score(calls: DataFrame, model: DataFrame, min_support: int = 30, threshold: float = 4.0) -> DataFrame:
    """Add ``model_level``, ``z_<name>``, ``anomaly_score`` and ``is_anomalous``.

    A level with ``min_support`` calls counts as much as the levels above it
    together. ``model_level`` is the most specific level with any calls.
    """
    feats = with_features(calls)
    stats = [f"{p}_{k}" for k in FEATURES for p in ("median", "scale")]
    scored = feats
    for level, keys in LEVELS:
        part = model.filter((F.col("level") == level) & (F.col("support") > 0)).select(
            *keys, *[F.col(s).alias(f"{level}__{s}") for s in ("support", *stats)], F.lit(level).alias(f"{level}__level")
        )
        if keys:
            scored = scored.join(part, list(keys), "left")
        else:
            # One row at most, so its values need no join.
            row = part.first()
            scored = scored.withColumns({f.name: F.lit(row and row[f.name]).cast(f.dataType) for f in part.schema})
    chosen = {s: F.col(f"{LEVELS[-1][0]}__{s}") for s in stats}
    for level, _ in reversed(LEVELS[:-1]):
        weight = F.col(f"{level}__support") / (F.col(f"{level}__support") + min_support)
        chosen = {s: F.coalesce(parent + weight * (F.col(f"{level}__{s}") - parent), parent) for s, parent in chosen.items()}
    level = F.coalesce(*[F.col(f"{lv}__level") for lv, _ in LEVELS])
    z = {k: (F.col(f"x_{k}") - chosen[f"median_{k}"]) / chosen[f"scale_{k}"] for k in FEATURES}
    out = scored.withColumns({"model_level": level, **{f"z_{k}": z[k] for k in FEATURES}})
    worst = F.greatest(*[F.abs(F.col(f"z_{k}")) for k in FEATURES])
    out = out.withColumn("anomaly_score", worst)
    flag = impossible_timeline() | F.coalesce(F.col("anomaly_score") > threshold, F.lit(False))
    helpers = [c for c in out.columns if "__" in c or c.startswith("x_")]
    return out.withColumn("is_anomalous", flag.cast("int")).drop(*helpers)
