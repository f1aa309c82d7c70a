"""Physical plans stay in the JVM: no Python UDF evaluation and no Cartesian products."""

import inspect

import pytest

from strata import jobs

# Jobs that write tables or run streams are planned inside their own actions.
SKIP = {"bank_daily_balances", "apply_status_changes", "message_volume_stream", "status_change_stream",
        "message_ingest_stream", "match_ingest_stream", "churn_score"}
NAMES = sorted(n for n, f in vars(jobs).items()
               if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
               and not n.startswith("load_") and n not in SKIP)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_operators(spark, sf, name):
    plan = getattr(jobs, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
