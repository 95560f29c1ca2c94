"""Physical plans: no Python in the row path, pushed-down scans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from kopascore.plans import customers, ingest, profiling, scoring

JOBS = [customers.customer_features, customers.attach_customer_stats, customers.category_risk_rates,
        profiling.correlation_matrix, scoring.validate_requests, scoring.score_contributions]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(customers.customer_features(spark, small_dir))
    assert "ReadSchema: struct<CustomerId:string,Amount:double,TransactionStartTime:string>" in plan


def test_the_ledger_moves_rows_once(spark, small_dir):
    rows = ingest.ingest_transactions(spark, small_dir)
    plan = _plan(ingest.marked_versions(rows))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("Window")
    # Nothing but the rows themselves is moved.
    assert "Project" not in plan[plan.index("Exchange") :]


RANKED = [customers.riskiest_tenth, customers.fractional_rank]


@pytest.mark.parametrize("job", RANKED, ids=[j.__name__ for j in RANKED])
def test_windows_are_partitioned(spark, small_dir, job):
    import re

    global_window = r"Window \[[^\n]*\n[^\n]*Sort[^\n]*\n[^\n]*Exchange SinglePartition"
    in_one_task = spark.range(9).select(F.sum("id").over(Window.orderBy("id")))
    assert re.search(global_window, _plan(in_one_task))
    assert not re.search(global_window, _plan(job(spark, small_dir)))
