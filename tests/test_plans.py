"""Physical-plan checks: the spline revaluation and scenario losses stay JVM-side, and
the loss jobs pair scenarios without cartesian products."""

import pytest

from tidemark.plans import forecast, hedge

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forecast.interpolated_impacts, hedge.reporting_losses,
                                 hedge.portfolio_losses])
def test_no_python_or_cartesian_nodes(spark, data_dir, job):
    kw = {"write": False} if job is forecast.interpolated_impacts else {}
    plan = _plan(job(spark, f"{data_dir}/sf0.001", **kw))
    for node in PYTHON_NODES + CARTESIAN:
        assert node not in plan, node


def test_scans_push_filters(spark, data_dir):
    plan = _plan(hedge.partial_dv01(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(inception_date), EqualTo(inception_date,2026-04-01)" in plan
