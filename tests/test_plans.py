"""Plan shape: every table job stays in the JVM and never pairs rows blindly."""

import pytest

from botsieve.plans import detection, registry

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_scans_read_only_needed_columns(spark, data_root):
    df = detection.bot_windows(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ip:string,event_time:bigint,event_type:string>" in plan
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
