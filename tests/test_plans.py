"""Physical plan shapes: pruned scans, one shuffle for the log, no pairwise joins."""

import re

from daybook.hr.tables import HrTables
from daybook.operators.movements import value_drift
from daybook.operators.quality import column_profile
from daybook.operators.reports import department_stats


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_and_log_shuffle_the_lines_once(spark, sf001):
    t = HrTables(spark, sf001)
    plan = plan_text(t.log(t.employee))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    by_key = re.findall(r"Exchange hashpartitioning\([^)]*employee_id", plan)
    assert len(by_key) == 1, plan


def test_report_reads_only_needed_columns(spark, sf001):
    t = HrTables(spark, sf001)
    e = t.state(t.employee)
    d = t.state(t.department)
    plan = department_stats(e, d)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "extract_drops" in line]
    assert all("landed_at" not in s for s in scans)


def test_drift_deals_the_lines_out_once(spark, sf001):
    t = HrTables(spark, sf001)
    drift = value_drift(t.snapshot(t.employee), t.employee)
    assert drift.collect()
    assert "ReusedExchange" in plan_text(drift)


def test_profile_deals_the_lines_out_before_it_counts_values(spark, sf001):
    t = HrTables(spark, sf001)
    plan = plan_text(column_profile(t.lines(t.employee), t.employee))
    assert re.search(r"Generate .*Exchange .*FileScan", plan, re.DOTALL), plan


def test_snapshots_by_day_are_the_same_and_shuffled_once(spark, sf001):
    t = HrTables(spark, sf001)
    by_day, snapshot = t.snapshot_by_day(t.employee), t.snapshot(t.employee)
    assert len(re.findall("Exchange hashpartitioning", plan_text(by_day))) == 1
    assert by_day.columns == snapshot.columns and snapshot.count() == by_day.count()
    assert by_day.exceptAll(snapshot).count() == 0
