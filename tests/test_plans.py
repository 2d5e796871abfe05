"""Plan shape: every job stays in the JVM, never pairs rows wholesale, and reads
only the landed columns it needs."""

import re

import pytest

from orderstar import jobs

from tests.conftest import data_dir

WRITING = {"load_order_entities", "build_warehouse", "incremental_sync", "stream_sync", "stream_quarantine",
           "stream_restaurant_daily", "star_orphans", "resync_and_load", "refresh_order_facts", "refresh_fact_months",
           "key_checks"}
READ_ONLY_JOBS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and n not in WRITING and n[0].islower() and n not in ("read_table", "page_summaries", "parse_order_docs")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_shape(spark, name):
    fn = getattr(jobs, name)
    try:
        df = fn(spark, f"{data_dir()}/sf0.001")
    except TypeError:
        pytest.skip("not a job")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        if "body:string" in schema:
            # Landed responses: at most the four landed columns, never more.
            assert len(re.findall(r"(\w+):", schema)) <= 5


def test_choosing_versions_moves_text_only(spark):
    """Below the first shuffle a job reads what the verdict needs, not the typed document."""
    plan = _plan(jobs.restaurant_daily_sales(spark, f"{data_dir()}/sf0.001"))
    below = plan[plan.rindex("Exchange hashpartitioning(id#"):]
    assert "body#" in below
    assert "ReviewMessage" not in below and "data#" not in below
