"""Plan checks: every query stays in the JVM and scales with its input.

* No Python evaluation node (row UDF or pandas UDF) in any physical plan.
* A window without partition keys gathers its input into one task, so it may
  only run over an aggregate (a daily series, a per-tool table), never over a
  fact table directly.
* Scans of the fact tables read only the columns a query uses.
"""

from __future__ import annotations

import inspect

import pytest

from spendscope.operators import normalize
from spendscope.plans import jobs
from tests.compare import assert_same_rows

# Jobs that write tables or run streams inside the call; their returned frame
# is a read of what they wrote.
WRITING = {
    "load_warehouse", "etl_run_report", "merge_sessions_incremental", "stream_load_lines", "stream_daily_costs",
    "stream_ingest_stats", "forecast_export",
}
QUERIES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)


def _reaches_scan_without_aggregate(node) -> bool:
    name = node.nodeName()
    if name == "Aggregate":
        return False
    kids = _children(node)
    if not kids:
        return name not in ("LocalRelation", "OneRowRelation", "Range")
    return any(_reaches_scan_without_aggregate(c) for c in kids)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_only_and_windows_are_bounded(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    qe = df._jdf.queryExecution()
    physical = qe.executedPlan().toString()
    for marker in ("EvalPython", "InPandas", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in physical, f"{name} evaluates Python: {marker}"
    for node in _walk(qe.optimizedPlan()):
        if node.nodeName() == "Window" and node.partitionSpec().size() == 0:
            assert not _reaches_scan_without_aggregate(node.child()), f"{name}: unpartitioned window over raw rows"


def test_scan_reads_only_used_columns(spark, small_dir):
    plan = jobs.hourly_activity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<timestamp:timestamp_ntz,cost_usd:double>" in s for s in scan)


@pytest.mark.parametrize("name", ["derive_sessions", "merge_sessions_incremental", "replayed_spend", "etl_run_report"])
def test_events_are_never_sorted(spark, small_dir, name):
    """Text and structs force sorted aggregates; these may only follow after the events are summed up."""
    if name == "merge_sessions_incremental":
        df = normalize.merge_sessions(spark.read.parquet(f"{small_dir}/session_facts.parquet"), jobs.derive_sessions(spark, small_dir))
    else:
        df = getattr(jobs, name)(spark, small_dir)
    for node in _walk(df._jdf.queryExecution().sparkPlan()):
        if node.nodeName() == "SortAggregate":
            assert any(below.nodeName() == "HashAggregate" for below in _walk(node))


def test_spreading_lines_changes_no_result(spark, odd_dir):
    for name in ("ingest_stats", "derive_sessions"):
        plain, dealt = (getattr(jobs, name)(spark, odd_dir, tasks=tasks).collect() for tasks in (None, 5))
        assert_same_rows(plain, dealt)


def test_jobs_pass_their_parameters_on(spark, small_dir):
    assert jobs.power_users(spark, small_dir, top_n=3).count() == 3
    days = [jobs.forecast_costs(spark, small_dir, horizon=n).count() for n in (1, 60)]
    assert days[1] - days[0] == 59
    flagged = [jobs.anomaly_details(spark, small_dir, threshold=t).count() for t in (1.0, 4.0)]
    assert flagged[0] > flagged[1]
    with pytest.raises(ValueError, match="threshold"):
        jobs.detect_anomalies(spark, small_dir, threshold=5)
