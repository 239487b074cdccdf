"""Plan shape: the models run as JVM-side plans with no Python UDFs, no cartesian or nested-loop
joins and no single-partition exchange, and scans read only the columns they need."""

import os

import pytest

from fleetpulse import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


@pytest.mark.parametrize("name", ["stop_on_time_rate", "service_features", "future_service_features",
                                  "route_features", "driver_scores", "approx_distinct_riders_per_route",
                                  "nearest_city", "monthly_punctuality_by_country"])
def test_plan_has_no_python_or_pairwise_operators(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name} plan contains {op}"


def test_current_rows_read_only_needed_columns(spark, data_root):
    from fleetpulse.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = t.current("ontime", ["service_id"])._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "arrivallat" not in schema and "service_id" in schema
