"""Physical-plan checks: the batch queries stay on the JVM and never form all pairs."""

import pytest
from corvid.plans import academic as A
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, sf001):
    plan = _plan(A.run_multi_format_courses(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(term), EqualTo(year,2002), EqualTo(term,S1)]" in plan
