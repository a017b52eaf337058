"""The learned duration model against a brute-force pandas version, and its
recall on anomalies planted in made-up calls."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd

from switchboard.operators import learned

COLUMNS = ["call_id", "department", "call_reason", "end_ms",
           "total_call_duration", "total_queue_duration", "total_handling_duration"]


def made_up_calls(n: int, seed: int) -> pd.DataFrame:
    # Invented calls for the test: two departments, three reasons, typical
    # durations of a few minutes with noise; ends spread over a day.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        dept = rng.choice(["billing", "tech"])
        reason = rng.choice(["refund", "outage", "upgrade"])
        handling = int(rng.lognormvariate(11.5 if dept == "tech" else 11.0, 0.3))
        queue = int(rng.lognormvariate(9.5, 0.4))
        call = handling + queue + rng.randint(1000, 5000)
        end = 1_772_409_600_000 + rng.randint(0, 86_399_999)
        rows.append((i, dept, reason, end, call, queue, handling))
    return pd.DataFrame(rows, columns=COLUMNS)


def brute_force(history: pd.DataFrame, calls: pd.DataFrame, min_support: int) -> list[float]:
    def feats(df):
        out = df.copy()
        out["hour"] = (out["end_ms"] // 3_600_000) % 24
        for k, c in learned.FEATURES.items():
            out[f"x_{k}"] = np.sign(out[c]) * np.log1p(np.abs(out[c]))
        return out

    def q(values, p):
        s = np.sort(values)
        return s[max(math.ceil(p * len(s)) - 1, 0)]

    h, c = feats(history), feats(calls)
    scores = []
    for _, row in c.iterrows():
        worst = 0.0
        for k in learned.FEATURES:
            median = scale = 0.0
            for keys in ((), ("department",), ("department", "hour"), ("department", "call_reason", "hour")):
                seg = h
                for key in keys:
                    seg = seg[seg[key] == row[key]]
                if not len(seg):
                    break
                x = seg[f"x_{k}"].to_numpy()
                weight = len(seg) / (len(seg) + min_support) if keys else 1.0
                median += weight * (q(x, 0.5) - median)
                scale += weight * (max((q(x, 0.75) - q(x, 0.25)) / 1.349, 0.05) - scale)
            worst = max(worst, abs(row[f"x_{k}"] - median) / scale)
        scores.append(worst)
    return scores


def test_scores_match_brute_force(spark):
    history = made_up_calls(600, 1)
    calls = made_up_calls(80, 2)
    model = learned.fit(spark.createDataFrame(history))
    got = learned.score(spark.createDataFrame(calls), model, min_support=20).select("call_id", "anomaly_score")
    got = dict(got.toPandas().itertuples(index=False, name=None))
    want = brute_force(history, calls, 20)
    for call_id, expected in zip(calls["call_id"], want):
        assert math.isclose(got[call_id], expected, rel_tol=1e-9, abs_tol=1e-9), (call_id, got[call_id], expected)


def test_calls_of_small_and_new_departments_are_scored(spark):
    # Invented calls: a department with five calls in the history, and one with none.
    history, calls = made_up_calls(600, 5), made_up_calls(40, 6)
    history.loc[:4, "department"] = "small"
    calls["department"] = ["small", "new"] * 20
    calls.loc[20:, "total_handling_duration"] *= 1000
    scored = learned.score(spark.createDataFrame(calls), learned.fit(spark.createDataFrame(history))).toPandas().set_index("call_id")
    assert len(scored) == 40 and scored["anomaly_score"].notna().all()
    assert scored[scored.index >= 20]["is_anomalous"].all()


def test_planted_anomalies_are_found(spark):
    history = made_up_calls(2000, 3)
    held_out = made_up_calls(200, 4)
    planted = held_out.copy()
    planted["call_id"] += 10_000
    planted["total_handling_duration"] *= 200
    planted["total_call_duration"] = planted["total_handling_duration"] + planted["total_queue_duration"] + 2000
    scored = learned.score(spark.createDataFrame(pd.concat([held_out, planted])),
                           learned.fit(spark.createDataFrame(history)), min_support=30).toPandas()
    is_planted = scored["call_id"] >= 10_000
    recall = scored.loc[is_planted, "is_anomalous"].mean()
    false_rate = scored.loc[~is_planted, "is_anomalous"].mean()
    assert recall == 1.0
    assert false_rate < 0.05
