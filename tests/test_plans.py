"""Plan shape of every batch job: no Python evaluation, no cartesian or nested
loop join, and no exchange into a single partition (an unpartitioned window or
a global sort would put all rows in one task)."""

from __future__ import annotations

import inspect

import pytest

from switchboard.plans import bus, history, products
from tests.conftest import tables_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition")


def batch_jobs():
    jobs = []
    for module in (history, bus, products):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                jobs.append((name, fn))
    return jobs


@pytest.mark.parametrize("name,job", batch_jobs(), ids=[n for n, _ in batch_jobs()])
def test_plan_shape(spark, name, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_raw_message_text_is_not_shuffled(spark):
    """Only the parsed columns that a job uses cross the shuffle on the message position."""
    plan = bus.arrival_windows(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    above_parse = plan[: plan.index("Generate inline")]
    assert "Exchange hashpartitioning" in above_parse
    assert "value#" not in above_parse
