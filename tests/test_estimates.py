"""Approximate distinct counts and quantiles stay within their promised error."""

import math

from pyspark.sql import functions as F

from daybook.hr import queries
from daybook.hr.tables import HrTables


def test_distinct_estimate_within_five_percent(spark, odd):
    got = {r["department"]: r["approx_employees"]
           for r in queries.approx_distinct_employees_by_department(spark, odd).collect()}
    t = HrTables(spark, odd)
    exact = {r["department"]: r["n"] for r in t.snapshot(t.employee).groupBy("department")
             .agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        assert abs(got[dept] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, odd):
    got = {r["department"]: r for r in queries.approx_salary_quantiles_by_department(spark, odd).collect()}
    t = HrTables(spark, odd)
    live = t.state(t.employee).where(F.col("salary").isNotNull())
    groups = {}
    for r in live.select("department", "salary").collect():
        groups.setdefault(r["department"], []).append(r["salary"])
    assert set(got) == set(groups)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["employees"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got[dept][col] in values[lo - 1:hi], (dept, q, got[dept][col])
