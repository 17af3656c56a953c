"""Plan shape of the extract: native expressions only, no cartesian product or nested-loop join,
predicate filters and column pruning at the scan."""

from __future__ import annotations
from citygraph.operators import graph
from citygraph.sources.tables import languages, statements


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan_stays_native(spark, sf001):
    df = graph.extract_cities(statements(spark, sf001), languages(spark, sf001))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    assert "PushedFilters: [IsNotNull(predicate), EqualTo(predicate," in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_cities_limit_runs_before_the_shuffle(spark, sf001):
    from citygraph.plans import reports

    df = reports.top_cities_by_population(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
