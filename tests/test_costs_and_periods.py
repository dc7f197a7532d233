"""Running costs, joins over time, half-delivered days, origins and group release, on small tables with results worked out by hand."""

import datetime as dt
import tempfile

from daybook.operators.history import backfill_history, only_whole_days_delete, snapshot_days
from daybook.operators.origins import report_sources
from daybook.operators.overtime import join_over_time
from daybook.operators.privacy import groups_of_at_least
from daybook.plans.costs import update_costs
from daybook.plans.ingest import backfill_to_lake, rebuild_history_from
from daybook.sources.lake import Lake
from daybook.spec import ColumnSpec, EntitySpec

STAFF = EntitySpec("employee", (ColumnSpec("employee_id", "employee_id", primary_key=True), ColumnSpec("department", "department"),
                                ColumnSpec("salary", "salary", "float", "bigint")), application="app", domain="dom")
TEAMS = EntitySpec("department", (ColumnSpec("department_id", "department_id", primary_key=True), ColumnSpec("name", "name"),
                                  ColumnSpec("budget", "budget", "float", "bigint")), application="app", domain="dom")


def day(n):
    return dt.date(2025, 3, n)


def snapshot(spark, spec, by_day):
    rows = [(*row, day(d)) for d, found in by_day.items() for row in found]
    return spark.createDataFrame(rows, ", ".join(f"{c.name} {c.lake_type}" for c in spec.columns) + ", ds date")


def drops(spark, days):
    return spark.createDataFrame([(day(d),) for d in days], "ds date")


def test_half_delivered_days_delete_nobody(spark):
    # days 2 and 3 are half-delivered
    people = {1: [("a", "x", 1), ("b", "x", 2), ("c", "x", 3), ("d", "x", 4)],
              2: [("a", "x", 9), ("e", None, None)],
              3: [("b", "x", 2), ("e", None, None)],
              4: [("b", "x", 2), ("c", "y", 3), ("e", None, None)],
              5: [("d", "x", 4)]}
    days = only_whole_days_delete(snapshot_days(drops(spark, people)), drops(spark, [1, 4]))
    log = backfill_history(snapshot(spark, STAFF, people), days, STAFF)
    got = {(r["employee_id"], int(r["ds"][-2:])): (r["department"], r["salary"], int(r["ds_first"][-2:]), r["ds_deleted"] is not None) for r in log.collect()}
    assert got == {("a", 1): ("x", 1, 1, False), ("b", 1): ("x", 2, 1, False), ("c", 1): ("x", 3, 1, False), ("d", 1): ("x", 4, 1, False),
                   ("a", 2): ("x", 9, 1, False), ("e", 2): (None, None, 2, False),
                   ("a", 4): ("x", 9, 1, True), ("c", 4): ("y", 3, 1, False), ("d", 4): ("x", 4, 1, True),
                   # day 5 isn't whole either: d returns, and the others stay
                   ("d", 5): ("x", 4, 5, False)}


def test_versions_joined_over_time(spark):
    left = spark.createDataFrame([("a", "Ops", day(1), day(9)), ("a", "Lab", day(9), None), ("b", None, day(1), None), ("c", "Bar", day(2), day(3))],
                                 "id string, team string, valid_from date, valid_to date")
    right = spark.createDataFrame([("1", "Ops", 5, day(2), day(4)), ("1", "Ops", 6, day(4), day(5)), ("2", "Ops", 7, day(3), day(6)), ("2", "Ops", 8, day(8), None),
                                   ("3", "Lab", None, day(1), None), ("4", None, 1, day(1), None)], "key string, name string, budget int, valid_from date, valid_to date")
    got = {tuple(r) for r in join_over_time(left, right, "team", "name", ["key", "budget"]).collect()}
    assert got == {("a", "Ops", None, None, day(1), day(2)), ("a", "Ops", "1", 5, day(2), day(4)), ("a", "Ops", "1", 6, day(4), day(5)),
                   ("a", "Ops", "2", 7, day(3), day(6)), ("a", "Ops", None, None, day(6), day(8)), ("a", "Ops", "2", 8, day(8), day(9)),
                   ("a", "Lab", "3", None, day(9), None), ("b", None, None, None, day(1), None), ("c", "Bar", None, None, day(2), day(3))}


def test_running_costs_follow_new_and_restated_days(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="daybook-costs-", dir="/tmp"))
    people = {1: [("a", "Ops", 10), ("b", "Ops", None)], 2: [("a", "Ops", 10), ("c", "Lab", 5)], 4: [("a", "Lab", 20)], 5: [("a", "Lab", 20), ("d", "Ops", 1)]}
    teams = {1: [("1", "Ops", 100)], 2: [("1", "Ops", 100), ("2", "Lab", None)], 4: [("2", "Lab", 50)], 5: [("1", "Ops", 10), ("2", "Lab", 50)]}

    def load(first, without=()):
        for spec, found in ((STAFF, people), (TEAMS, teams)):
            known = {d: rows for d, rows in found.items() if d not in without}
            accepted = drops(spark, known)
            if first == 1:
                backfill_to_lake(lake, snapshot(spark, spec, known), snapshot_days(accepted), spec)
            else:
                rebuild_history_from(lake, snapshot(spark, spec, known), accepted, spec, day(first))

    def costs(restated=None):
        return {(r["ds"].day, r["department_id"]): tuple(r)[2:6] for r in update_costs(lake, STAFF, TEAMS, restated).collect()}

    load(1, without=(2, 5))
    early = costs()
    assert early == {(1, "1"): ("Ops", 1, 10, 100), (2, "1"): ("Ops", 2, 20, 200), (3, "1"): ("Ops", 3, 30, 300), (4, "2"): ("Lab", 1, 20, 50)}
    load(2, without=(5,))  # day 2 lands late
    restated = {(1, "1"): ("Ops", 1, 10, 100), (2, "1"): ("Ops", 2, 20, 200), (3, "1"): ("Ops", 3, 30, 300),
                (2, "2"): ("Lab", 1, 5, 0), (3, "2"): ("Lab", 2, 10, 0), (4, "2"): ("Lab", 3, 30, 50)}
    assert costs(day(2)) == restated
    before = lake.written_as(f"{lake.gold_dir('dom', 'payroll_cost_to_date')}/year=2025/month=03/day=04")
    load(5)
    # Ops is back and goes on from its totals of day 3
    whole = {**restated, (5, "1"): ("Ops", 4, 31, 310), (5, "2"): ("Lab", 4, 50, 100)}
    assert costs() == whole
    assert costs() == whole  # nothing new
    assert before == lake.written_as(f"{lake.gold_dir('dom', 'payroll_cost_to_date')}/year=2025/month=03/day=04")


def test_groups_of_at_least(spark):
    rows = ([("x", "p", 1)] * 3 + [("x", "q", 2)] * 2 + [("x", None, None)] + [("y", "p", 4)] * 2 + [("z", None, 7)] * 2)
    people = spark.createDataFrame(rows, "team string, job string, pay int")
    levels = [["team", "job"], ["team"], []]
    assert {tuple(r) for r in groups_of_at_least(people, levels, "pay", 3).collect()} == {
        (1, "x", "p", 3, 3), (2, "x", None, 3, None), (3, None, None, 4, 22)}
    assert groups_of_at_least(people.where("team = 'y'"), levels, "pay", 3).count() == 0
    assert groups_of_at_least(people.where("false"), levels, "pay", 3).count() == 0


def test_report_sources(spark):
    people = spark.createDataFrame([("a", "Ops", 1, 7), ("b", "Ops", None, 8), ("c", "Ops", 2, 7), ("d", None, 5, 7), ("e", "Bar", 5, 7)],
                                   "employee_id string, department string, salary long, drop_id long")
    teams = spark.createDataFrame([("1", "Ops", 50, 9), ("2", "Ops", None, 10), ("3", "Lab", 1, 9)], "department_id string, name string, budget long, drop_id long")
    files = spark.createDataFrame([(n, f"{n}.csv", day(n)) for n in range(7, 11)], "drop_id long, file_name string, ds date")
    got = {(r["department_id"], r["figure"], r["drop_id"]): (r["records"], r["amount"], r["file_name"]) for r in report_sources(people, teams, files).collect()}
    salaries = {7: (2, 3, "7.csv"), 8: (1, None, "8.csv")}
    assert got == {**{(d, "total_salary", n): v for d in "12" for n, v in salaries.items()},
                   ("1", "budget", 9): (1, 50, "9.csv"), ("2", "budget", 10): (1, None, "10.csv")}
