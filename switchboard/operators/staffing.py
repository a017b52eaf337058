"""How many agents a department needs so that most calls are answered soon.

The Erlang C formula gives the share of calls that wait when calls arrive at random,
``load`` of them are handled at once on average, and nobody hangs up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.times import utc_day
from switchboard.session import shared_dir

DAY_MS = 86_400_000


def agents_needed(load: Column, handling_ms: Column, share: float = 0.8, within_ms: int = 20_000) -> Column:
    """The fewest agents that answer ``share`` of the calls within ``within_ms``; null without a load.

    Agents are added one by one. ``blocked`` is the share of calls that would find all of
    them busy if none could wait (Erlang B); it follows from its value for one agent less.
    """

    def add_agent(state: Column, n: Column) -> Column:
        blocked = load * state["blocked"] / (n + load * state["blocked"])
        waiting = blocked / (1 - load / n * (1 - blocked))
        enough = F.when(n > load, 1 - waiting * F.exp((load - n) * within_ms / handling_ms) >= share)
        return F.struct(blocked.alias("blocked"), F.coalesce(state["agents"], F.when(enough, n)).alias("agents"))

    # So many are enough even if every call had to wait.
    most = F.ceil(load - math.log(1 - share) * handling_ms / within_ms) + 1
    start = F.struct(F.lit(1.0).alias("blocked"), F.lit(None).cast("bigint").alias("agents"))
    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), most), start, add_agent)["agents"]


def staffing_plan(calls: DataFrame, share: float = 0.8, within_ms: int = 20_000, slot_s: int = 1800) -> DataFrame:
    """Per department and slot of the day: ``calls_per_day, mean_handling_ms, agents_needed``.

    ``calls`` has ``department``, ``queue_start_ms`` and the bounds of handling. Calls are
    averaged over all days on which any call queued. The mean handling time is that of
    the whole department, over handlings of positive length.
    """
    shared_dir(calls.sparkSession)
    handling = F.col("handling_end_ms") - F.col("handling_start_ms")
    of_day = F.pmod("queue_start_ms", F.lit(DAY_MS))
    # One row per department, day and slot, however many calls there are.
    slots = calls.groupBy(
        "department", utc_day(F.col("queue_start_ms")).alias("day"), F.floor(of_day / (slot_s * 1000)).cast("int").alias("slot")
    ).agg(
        F.count("*").alias("calls"), F.count_if(handling > 0).alias("served"), F.sum(F.when(handling > 0, handling)).alias("handling_ms")
    ).checkpoint()
    days = slots.agg(F.countDistinct("day")).first()[0]
    means = slots.groupBy("department").agg((F.sum("handling_ms") / F.nullif(F.sum("served"), F.lit(0))).alias("mean_handling_ms"))
    plan = slots.groupBy("department", "slot").agg((F.sum("calls") / F.lit(days)).alias("calls_per_day")).join(means, "department")
    load = F.col("calls_per_day") * F.col("mean_handling_ms") / (slot_s * 1000)
    return plan.withColumn("agents_needed", agents_needed(load, F.col("mean_handling_ms"), share, within_ms))
