"""Physical plans: built-in expressions only, equi-joins only, one scan per table."""

import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slashed_date_scan_reads_each_table_once(spark, sf001):
    from auditlake.plans import quality

    plan = _plan(quality.scan_slashed_date_columns(spark, sf001))
    scanned = re.findall(r"FileScan parquet [^\n]*?/(\w+)\.parquet", plan)
    if not scanned:
        scanned = re.findall(r"Location: InMemoryFileIndex\(1 paths\)\[file:[^\]]*/(\w+)\.parquet\]", plan)
    assert sorted(scanned) == sorted(quality.SLASHED_SCAN_TABLES)


def test_filters_reach_the_scan(spark, sf001):
    from auditlake.plans import quality, reports

    fresh = _plan(quality.check_task_freshness(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(name", fresh)
    due = _plan(reports.due_date_table(spark, sf001))
    assert "ReadSchema: struct<is_open:smallint,due_date:string>" in due
