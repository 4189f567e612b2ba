"""Physical plans: no Python UDFs, no cartesian products, no window without a partition key."""

from __future__ import annotations

import inspect
import re

import pytest

from leaguelens.plans import models

JOBS = sorted(
    name for name, fn in vars(models).items()
    if inspect.isfunction(fn) and fn.__module__ == models.__name__ and not name.startswith("_")
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_on_the_jvm_and_partitioned(spark, data_root, name):
    df = getattr(models, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not UNPARTITIONED_WINDOW.search(plan), f"{name} has a window without partition key"
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans, f"{name} reads no table"
