"""Physical plan shape of the main summary: broadcast lookup, one shuffle, no Python."""

import contextlib
import io
import os

from sensorlake.plans.summaries import window_summary


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_archive_summary_plan(spark, data_dir):
    plan = _plan(window_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(temperature)" in plan or "PushedFilters: [IsNotNull(" in plan
    assert "ReadSchema: struct<type_id:int,event_time:timestamp,temperature:double,humidity:double>" in plan
    # Partial aggregation before the exchange and final aggregation after it.
    assert plan.count("ObjectHashAggregate") >= 2
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsIn", "MapInPandas"):
        assert python_node not in plan
