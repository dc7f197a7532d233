"""Reports over live tables: salary against budget and its supporting views.

Employees reference departments by **name**, not by id, and names are
compared exactly (case and white space matter). Salaries are aggregated per
department text before any join, so the join sees one row per department
value; the aggregate combines map-side, which keeps a department holding a
large share of all employees from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def budget_ratio(total: Column, budget: Column) -> Column:
    """Salary total over budget as a fraction; null for a zero or null budget."""
    return F.try_divide(total.cast("double"), budget.cast("double"))


def total_by_group(df: DataFrame, group: str, measure: str, alias: str = "total",
                   count_alias: str | None = None) -> DataFrame:
    """Sum of ``measure`` per exact ``group`` value (null is a group).

    Null measures are skipped, and a group of only nulls sums to null.
    """
    aggs = [F.sum(measure).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(group).agg(*aggs)


def join_department_totals(departments: DataFrame, totals: DataFrame) -> DataFrame:
    """Live departments joined to salary totals whose department text equals their name exactly."""
    return departments.join(totals, departments["name"] == totals["department"], "inner")


def department_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``name, total_salary, budget, salary_pct_budget`` per live department with staff.

    Departments without a matching group give no row; employees whose
    department is null or unknown are not counted; two departments sharing a
    name each get the full total.
    """
    totals = total_by_group(employees, "department", "salary", "total_salary")
    joined = join_department_totals(departments, totals)
    return joined.select(
        departments["name"], F.col("total_salary").cast("bigint").alias("total_salary"),
        departments["budget"], budget_ratio(F.col("total_salary"), departments["budget"]).alias("salary_pct_budget"))


def departments_without_staff(employees: DataFrame, departments: DataFrame, columns: list[str]) -> DataFrame:
    names = employees.select(F.col("department").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    return departments.join(names, departments["name"] == names["_name"], "left_anti").select(*columns)


def employees_in_unknown_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    names = departments.select(F.col("name").alias("_name")).distinct()
    return (employees.join(names, employees["department"] == names["_name"], "left_anti")
            .select("employee_id", "department", "salary"))


def employee_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    d = departments.select(F.col("name").alias("_name"), "department_id", "budget")
    return (employees.join(d, employees["department"] == d["_name"], "left")
            .select("employee_id", "department", "salary", "department_id", "budget"))


def duplicate_names(departments: DataFrame, key: str = "department_id") -> DataFrame:
    """Names held by two or more live departments, with their ids sorted."""
    g = departments.groupBy("name").agg(F.count(F.lit(1)).alias("departments"),
                                        F.sort_array(F.collect_list(key)).alias("department_ids"))
    return g.where(F.col("departments") >= 2)


def hire_date_cohorts(employees: DataFrame) -> DataFrame:
    return (employees.groupBy(F.year("hire_date").alias("hire_year"), "department")
            .agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("total_salary")))


def tenure_by_group(df: DataFrame, group: str, start: str, as_of) -> DataFrame:
    """Rows per group, with the average and longest days from ``start`` to ``as_of``.

    Rows without a start date are counted but have no tenure.
    """
    days = F.datediff(F.lit(as_of).cast("date"), F.col(start))
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("employees"), F.avg(days).alias("avg_tenure_days"),
        F.max(days).alias("max_tenure_days"))


def approx_distinct_by_group(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``key`` per group (partial sketches merge map-side)."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_employees"))


def approx_quantiles_by_group(df: DataFrame, group: str, measure: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per group from mergeable quantile sketches.

    The rank error is at most ``1/accuracy`` of the group size, and the
    returned values are values of the group.
    """
    d = df.where(F.col(measure).isNotNull())
    q = F.percentile_approx(measure, [0.5, 0.9], accuracy)
    return (d.groupBy(group).agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"))
            .select(group, "employees", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def group_totals_by_day(states: DataFrame, day_col: str = "as_of") -> DataFrame:
    """Headcount and salary total per day and department from per-day states."""
    return (states.groupBy(day_col, "department")
            .agg(F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total_salary")))


def department_stats_by_day(totals: DataFrame, department_states: DataFrame, day_col: str = "as_of") -> DataFrame:
    """The salary-against-budget report for every day, from per-day salary totals by
    department text (``as_of, department, total``) and per-day live departments."""
    d = department_states.select(F.col(day_col).alias("_day"), "name", "budget")
    t = totals.select(F.col(day_col).alias("_tday"), "department", "total")
    j = d.join(t, (d["_day"] == t["_tday"]) & (d["name"] == t["department"]), "inner")
    return j.select(F.col("_day").alias("ds"), "name", F.col("total").cast("bigint").alias("total_salary"),
                    "budget", budget_ratio(F.col("total"), F.col("budget")).alias("salary_pct_budget"))


def attrition_by_group(log: DataFrame, key: str, group: str) -> DataFrame:
    """Per day and group value: joins, departures, and moves in and out.

    Each log row yields at most two events (its own, and for a move the
    departure from the old value), which are then counted per (day, value).
    """
    w = Window.partitionBy(key).orderBy("ds")
    prev = F.lag(group).over(w)
    kind = (F.when(F.col("ds_deleted").isNotNull(), F.lit("departed"))
            .when(F.col("ds_first") == F.col("ds"), F.lit("joined")).otherwise(F.lit("update")))
    x = log.select("ds", group, kind.alias("_kind"), prev.alias("_prev"))
    moved = (F.col("_kind") == "update") & ~F.col(group).eqNullSafe(F.col("_prev"))
    ev_struct = "struct<v:string,k:string>"
    own = (F.when(F.col("_kind") != "update", F.struct(F.col(group).alias("v"), F.col("_kind").alias("k")))
           .when(moved, F.struct(F.col(group).alias("v"), F.lit("moved_in").alias("k"))))
    out = F.when(moved, F.struct(F.col("_prev").alias("v"), F.lit("moved_out").alias("k")))
    events = (x.select("ds", F.explode(F.array(own.cast(ev_struct), out.cast(ev_struct))).alias("_e"))
              .where(F.col("_e").isNotNull()).select("ds", "_e.v", "_e.k"))
    counts = events.groupBy("ds", "v").agg(
        *[F.count(F.when(F.col("k") == k, 1)).alias(k) for k in ("joined", "departed", "moved_in", "moved_out")])
    return counts.select(F.to_date("ds").alias("ds"), F.col("v").alias(group),
                         *[F.col(k).cast("bigint") for k in ("joined", "departed", "moved_in", "moved_out")])
