"""Queries over the HR snapshot lake, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds the landing tables (``employee_lines``,
``department_lines``, ``extract_drops``, ``entity_columns``). Each query
derives what it needs (snapshots, change logs, states) with Spark and returns
a DataFrame; nothing is collected except single parameter days.

Where a query takes a day parameter, the function has keyword arguments with
the default used when it is called with ``(spark, tables_dir)`` only:
the newest snapshot day, or the middle of the extract period for
time-travel queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.compare import changed_columns
from daybook.hr.tables import HrTables
from daybook.operators import history as H
from daybook.operators import movements as M
from daybook.operators import quality as Q
from daybook.operators import reports as R
from daybook.operators.changes import (added_rows, change_kind, current_state, deleted_rows,
                                       modified_rows, stamp_snapshot)
from daybook.operators.lateness import late_day_impact
from daybook.operators.origins import report_sources, with_origin
from daybook.operators.overtime import join_over_time
from daybook.operators.privacy import groups_of_at_least
from daybook.operators.snapshot import duplicate_keys, line_quarantine
from daybook.sources.extracts import header_report, lines_of_accepted_drops, typed_lines


def _t(spark: SparkSession, tables_dir: str) -> HrTables:
    return HrTables(spark, tables_dir)


# ---------------------------------------------------------------- snapshots
def employee_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed full employee snapshot per extract day."""
    t = _t(spark, tables_dir)
    return t.snapshot(t.employee)


def department_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed full department snapshot per extract day."""
    t = _t(spark, tables_dir)
    return t.snapshot(t.department)


def employee_extract_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of accepted employee drops, typed, with the columns that failed to type."""
    t = _t(spark, tables_dir)
    spec = t.employee
    typed = typed_lines(lines_of_accepted_drops(t.lines(spec), t.drops, spec), spec)
    return typed.select("drop_id", "line_no", "ds", *spec.business_columns, "bad_columns")


def employee_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on several valid lines of one day, split into repeats and conflicts."""
    t = _t(spark, tables_dir)
    return duplicate_keys(t.lines(t.employee), t.drops, t.employee)


# ---------------------------------------------------------------- change log
def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee change log derived in one pass (not written)."""
    t = _t(spark, tables_dir)
    return t.log(t.employee)


def department_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.log(t.department)


def employee_change_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _change_counts(t, t.employee)


def department_change_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _change_counts(t, t.department)


def _change_counts(t: HrTables, spec) -> DataFrame:
    kind = change_kind()
    log = t.log(spec).groupBy(F.to_date("ds").alias("ds")).agg(
        F.count(F.when(kind == "insert", 1)).alias("inserts"),
        F.count(F.when(kind == "update", 1)).alias("updates"),
        F.count(F.when(kind == "delete", 1)).alias("tombstones"))
    sizes = t.snapshot(spec).groupBy("ds").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    days = t.days(spec).select("ds")
    j = days.join(sizes, "ds", "left").join(log, "ds", "left")
    z = F.lit(0)
    return j.select("ds", *[F.coalesce(c, z).cast("bigint").alias(c)
                            for c in ("snapshot_rows", "inserts", "updates", "tombstones")])


def salary_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salary change between consecutive versions of an employee."""
    t = _t(spark, tables_dir)
    e = H.value_change_events(t.log(t.employee), t.employee, "salary")
    return e.select("employee_id", F.to_date("ds").alias("ds"), F.col("prev.salary").alias("old_salary"),
                    F.col("salary").alias("new_salary"), (F.col("salary") - F.col("prev.salary")).alias("delta"))


def department_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an employee's department text between consecutive versions."""
    t = _t(spark, tables_dir)
    e = H.value_change_events(t.log(t.employee), t.employee, "department")
    return e.select("employee_id", F.to_date("ds").alias("ds"),
                    F.col("prev.department").alias("from_department"), F.col("department").alias("to_department"))


def returning_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.returning_keys(t.log(t.employee), t.employee)


def reverted_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.reverted_updates(t.log(t.employee), t.employee)


def changed_columns_per_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.changed_columns_per_update(t.log(t.employee), t.employee)


def column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.column_change_counts(t.log(t.employee), t.employee)


def hash_blind_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.hash_blind_updates(t.log(t.employee), t.employee)


def employee_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.change_feed(t.log(t.employee), t.employee)


def employee_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.validity_intervals(t.log(t.employee), t.employee)


def employee_presence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.presence_spans(t.snapshot(t.employee), t.days(t.employee), t.employee)


def attrition_by_department_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    a = R.attrition_by_group(t.log(t.employee), "employee_id", "department")
    return a.where((F.col("joined") + F.col("departed") + F.col("moved_in") + F.col("moved_out")) > 0)


def department_budget_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each budget value a department held, from the day it started to the next change or deletion."""
    t = _t(spark, tables_dir)
    spec = t.department
    p = H.previous_version(t.log(spec), spec)
    kind = change_kind()
    starts = (kind == "insert") | ((kind == "update") & ~F.col("budget").eqNullSafe(F.col("prev.budget")))
    marks = p.where(starts | (kind == "delete")).withColumn("_start", starts)
    from pyspark.sql import Window
    w = Window.partitionBy(spec.key).orderBy("ds")
    marks = marks.withColumn("_next", F.lead("ds").over(w))
    return marks.where("_start").select(
        "department_id", "name", "budget", F.to_date("ds").alias("valid_from"), F.to_date("_next").alias("valid_to"))


# ---------------------------------------------------------------- states
def employee_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.state(t.employee)


def employee_state_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.middle_day(t.employee)
    return t.state(t.employee, day)


def department_state_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day(t.department)
    return t.state(t.department, day)


def employee_log_before_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    t = _t(spark, tables_dir)
    d = day if day is not None else t.middle_day(t.employee)
    return H.log_before(t.log(t.employee, before=d), d)


def _state_before_and_snapshot(t: HrTables, day):
    spec = t.employee
    d = day if day is not None else t.newest_day(spec)
    before = current_state(t.log(spec, before=d), spec)
    snap = stamp_snapshot(t.snapshot(spec).where(F.col("ds") == F.lit(d)), spec, d)
    return spec, d, before, snap


def employee_deleted_on_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Employees live before the day and missing from its snapshot, as tombstones."""
    spec, d, before, snap = _state_before_and_snapshot(_t(spark, tables_dir), day)
    return deleted_rows(before, snap, spec, d)


def employee_added_on_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Employees in the day's snapshot that were not live before it."""
    spec, d, before, snap = _state_before_and_snapshot(_t(spark, tables_dir), day)
    return added_rows(before, snap, spec)


def employee_modified_on_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Employees live before the day whose values changed in its snapshot."""
    spec, d, before, snap = _state_before_and_snapshot(_t(spark, tables_dir), day)
    return modified_rows(before, snap, spec)


def employee_diff_between_days(spark: SparkSession, tables_dir: str, day1=None, day2=None) -> DataFrame:
    """What was added, removed or changed between the employee tables of two days."""
    t = _t(spark, tables_dir)
    spec = t.employee
    d1 = day1 if day1 is not None else t.first_day(spec)
    d2 = day2 if day2 is not None else t.newest_day(spec)
    log = t.log(spec)
    a = current_state(log, spec, d1).select(*[F.col(c).alias("a_" + c) for c in spec.business_columns],
                                           F.lit(True).alias("_a"))
    b = current_state(log, spec, d2).select(*[F.col(c).alias("b_" + c) for c in spec.business_columns],
                                           F.lit(True).alias("_b"))
    j = a.join(b, F.col("a_" + spec.key) == F.col("b_" + spec.key), "full_outer")
    j = j.withColumns({c: F.when(F.col("_b").isNotNull(), F.col("b_" + c)).otherwise(F.col("a_" + c))
                       for c in spec.business_columns})
    diff = changed_columns(spec.business_columns, None, None, left_prefix="a_", right_prefix="b_")
    every = F.array(*[F.lit(c) for c in spec.business_columns])
    change = (F.when(F.col("_a").isNull(), F.lit("added")).when(F.col("_b").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    j = j.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "changed", diff).otherwise(every))
    return j.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select(
        *spec.business_columns, "change", "changed_columns")


# ---------------------------------------------------------------- reports
def department_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary of live employees per live department against its budget, as of the newest day."""
    t = _t(spark, tables_dir)
    return department_stats_as_of(spark, tables_dir, as_of=t.newest_day_any())


def department_stats_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.middle_day(t.employee)
    return R.department_stats(t.state(t.employee, day), t.state(t.department, day))


def department_stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for every calendar day from the first to the last snapshot of either entity."""
    t = _t(spark, tables_dir)
    both = t.accepted(t.employee).select("ds").unionByName(t.accepted(t.department).select("ds"))
    bounds = both.agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    cal = bounds.select(F.explode(F.sequence("_a", "_b")).alias("ds"))
    from pyspark.sql import Window
    cal = cal.withColumn("ord", F.row_number().over(Window.orderBy("ds")))
    totals = H.group_totals_by_day(t.log(t.employee), cal, t.employee, "department", "salary")
    d = H.states_by_day(t.log(t.department), cal, t.department)
    return R.department_stats_by_day(totals, d)


def salary_total_by_department(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day(t.employee)
    return (R.total_by_group(t.state(t.employee, day), "department", "salary", "total_salary", "employees")
            .select("department", "total_salary", "employees"))


def headcount_by_department_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live headcount and salary total per department text for every employee snapshot day.

    The live table of a snapshot day is that day's snapshot, so it is grouped
    directly, one aggregate over all days.
    """
    t = _t(spark, tables_dir)
    return (t.snapshot(t.employee).groupBy("ds", "department")
            .agg(F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total_salary")))


def hire_date_cohorts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day(t.employee)
    return R.hire_date_cohorts(t.state(t.employee, day))


def departments_without_staff(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day_any()
    return R.departments_without_staff(t.state(t.employee, day), t.state(t.department, day),
                                       t.department.business_columns)


def employees_in_unknown_department(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day_any()
    return R.employees_in_unknown_department(t.state(t.employee, day), t.state(t.department, day))


def duplicate_department_names(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day(t.department)
    return R.duplicate_names(t.state(t.department, day))


def employee_with_department(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day_any()
    return R.employee_with_department(t.state(t.employee, day), t.state(t.department, day))


def approx_distinct_employees_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees per department text over every snapshot day."""
    t = _t(spark, tables_dir)
    return R.approx_distinct_by_group(t.snapshot(t.employee), "department", "employee_id")


def approx_salary_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile salary of live employees per department text."""
    t = _t(spark, tables_dir)
    return R.approx_quantiles_by_group(t.state(t.employee), "department", "salary")


# ---------------------------------------------------------------- landing checks
def extract_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return header_report(t.drops, t.registry)


def extract_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.drop_quality(t.lines(t.employee), t.drops, t.employee).unionByName(
        Q.drop_quality(t.lines(t.department), t.drops, t.department))


def employee_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.column_profile(t.lines(t.employee), t.employee)


def entity_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.registry_check(_t(spark, tables_dir).table("entity_columns"))


def missing_extract_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.missing_extract_days(t.drops, t.registry)


def out_of_order_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.out_of_order_drops(_t(spark, tables_dir).drops)


def redelivered_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.redelivered_drops(t.drops, t.registry)


# ---------------------------------------------------------------- generated tables
SYNTH_SEED = 42


def synthesize_employee_table(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED) -> DataFrame:
    """A seeded employee table as large as the delivered employee lines.

    Departments are drawn from the department names delivered in the
    department extracts, so the table joins the real departments.
    """
    from daybook.operators.synth import synthesize_table

    t = _t(spark, tables_dir)
    n = t.lines(t.employee).count()
    names = t.snapshot(t.department).select("name").where(F.col("name").isNotNull())
    return synthesize_table(spark, t.employee, n, seed, categories={"department": names})


def evolve_employee_snapshot(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED) -> DataFrame:
    """The newest employee snapshot evolved one day by seeded deletes, edits and inserts."""
    from daybook.operators.synth import evolve_snapshot

    t = _t(spark, tables_dir)
    spec = t.employee
    newest = t.snapshot(spec).where(F.col("ds") == F.lit(t.newest_day(spec))).select(*spec.business_columns)
    names = t.snapshot(t.department).select("name").where(F.col("name").isNotNull())
    return evolve_snapshot(newest, spec, generation=1, seed=seed, categories={"department": names})


# ---------------------------------------------------------------- monitoring
def quarantine_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines set aside per extract day, entity and reason, for data-quality monitoring."""
    t = _t(spark, tables_dir)
    parts = [line_quarantine(t.lines(spec), t.drops, spec).select("ds", F.lit(spec.name).alias("entity"), "reason")
             for spec in (t.employee, t.department)]
    return (parts[0].unionByName(parts[1]).groupBy("ds", "entity", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def employee_tenure_by_department(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Live employees per department text with their average and longest tenure in days, as of a day."""
    t = _t(spark, tables_dir)
    day = as_of if as_of is not None else t.newest_day(t.employee)
    return R.tenure_by_group(t.state(t.employee, day), "department", "hire_date", day)


# ---------------------------------------------------------------- day over day
def payroll_bridge_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each department's salary total changed: joiners, leavers, transfers and adjusted salaries."""
    t = _t(spark, tables_dir)
    return M.measure_bridge(t.snapshot(t.employee), t.days(t.employee), t.employee.key, "department", "salary")


def employee_salary_band_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an employee stayed in one salary quartile of one department."""
    t = _t(spark, tables_dir)
    return M.quartile_history(t.snapshot(t.employee), t.days(t.employee), t.employee.key, "department", "salary")


def snapshot_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far nulls and the mix of values of each column moved since the last snapshot, to catch broken extracts."""
    t = _t(spark, tables_dir)
    return M.drift_of_entities([(t.snapshot(s), s) for s in (t.employee, t.department)])


def late_landing_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each late or corrected extract day changed in the log of the days after it."""
    t = _t(spark, tables_dir)
    parts = [late_day_impact(t.lines(s), t.drops, s) for s in (t.employee, t.department)]
    return parts[0].unionByName(parts[1])


def extract_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all announced files of an extract day arrived whole, so that other days can be held back."""
    t = _t(spark, tables_dir)
    employees, departments = (Q.day_completeness(t.lines(s), t.drops, t.table("drop_controls"), s)
                              for s in (t.employee, t.department))
    return employees.unionByName(departments)


def employee_department_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's department, salary and department budget over time, for reports on any past day."""
    t = _t(spark, tables_dir)
    employees, departments = (H.validity_intervals(t.log(s), s) for s in (t.employee, t.department))
    return join_over_time(employees.select("employee_id", "department", "salary", "valid_from", "valid_to"), departments,
                          "department", "name", ["department_id", "budget"]).select(
        "employee_id", "department", "salary", "department_id", "budget", "valid_from", "valid_to")


def report_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered files behind each figure of the salary-against-budget report, as of the newest day."""
    t = _t(spark, tables_dir)
    newest = t.newest_day_any()
    employees, departments = (with_origin(t.state(s, newest), t.lines(s), t.drops, s) for s in (t.employee, t.department))
    return report_sources(employees, departments, t.drops)


def employee_anonymous_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Headcounts and salaries of the current workforce in groups of at least ``k`` people, for use outside."""
    t = _t(spark, tables_dir)
    people = t.state(t.employee).select("department", "job_title", F.year("hire_date").alias("hire_year"), "salary")
    levels = [["department", "job_title", "hire_year"], ["department", "hire_year"], ["department"], []]
    return groups_of_at_least(people, levels, "salary", k).withColumnsRenamed({"members": "employees", "total": "total_salary"})


def entity_declaration_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each column really has and whether it could be the key, beside what the registry declares."""
    t = _t(spark, tables_dir)
    employees, departments = (Q.declaration_review(t.lines(s), t.table("entity_columns"), s.name) for s in (t.employee, t.department))
    return employees.unionByName(departments)
