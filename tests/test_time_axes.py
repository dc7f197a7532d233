"""Late days, budget periods and monthly extracts, on small tables with results worked out by hand."""

import datetime as dt

from daybook.operators.lateness import late_day_impact
from daybook.plans.overruns import overrun_periods
from daybook.operators.history import backfill_history, snapshot_days
from daybook.sales.orders import OPEN_ORDER, extract_days, open_orders
from daybook.sources.extracts import DROPS_SCHEMA, lines_schema
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("staff", (ColumnSpec("staff_id", "staff_id", primary_key=True), ColumnSpec("pay", "pay", "float", "bigint")))


def day(n, month=3):
    return dt.date(2025, month, n)


def test_late_day_impact(spark):
    # (drop, day, hour it lands, {key: pay}); days 2 and 1 have late files
    files = [(1, 1, 1, {"a": 1, "b": 1}), (2, 3, 3, {"a": 2, "b": 1}), (3, 4, 4, {"a": 2, "b": 3}),
             (4, 2, 5, {"a": 2}), (5, 1, 6, {"c": 7}), (6, 1, 7, {"c": 7})]
    at = lambda h: dt.datetime(2025, 3, 9, h)
    drops = spark.createDataFrame([(i, "staff", day(d), f"{i}.csv", "staff_id,pay", at(h)) for i, d, h, _ in files], DROPS_SCHEMA)
    lines = spark.createDataFrame([(i, n + 2, day(d), k, str(v), at(h)) for i, d, h, rows in files for n, (k, v) in enumerate(rows.items())],
                                  lines_schema(SPEC))
    found = {r["ds"]: tuple(r)[3:] for r in late_day_impact(lines, drops, SPEC).collect()}
    assert found == {
        # day 2 without b: a's update moves from day 3 to day 2, b returns on day 3 and so starts anew in its update of day 4
        day(2): ("late", 2, 1, 1, 1, 3),
        # c on day 1 leaves on day 2, which is a new row there
        day(1): ("corrected", 3, 1, 0, 0, 1)}


def test_overrun_periods(spark):
    log = lambda rows, columns: spark.createDataFrame(rows, columns + ", ds_deleted string, ds string")
    ds = lambda n: f"2025-03-{n:02}"
    log([("a", "Ops", 60, None, ds(1)), ("b", "Ops", 50, None, ds(2)), ("b", "Ops", 50, ds(4), ds(4)), ("c", "Ops", None, None, ds(1)),
         ("b", "Ops", 70, None, ds(6)), ("d", "Lab", 1, None, ds(3))],
        "employee_id string, department string, salary long").createOrReplaceTempView("employee")
    log([("1", "Ops", 100, None, ds(1)), ("2", "Ops", 55, None, ds(1)), ("2", "Old Ops", 55, None, ds(5)), ("3", "Lab", 0, None, ds(1)),
         ("4", "Lab", None, None, ds(1)), ("3", "Lab", 0, ds(5), ds(5))],
        "department_id string, name string, budget long").createOrReplaceTempView("department")
    assert {tuple(r) for r in overrun_periods(spark, day(1), day(7)).collect()} == {
        ("1", "Ops", day(2), day(3), 10, day(2), False),
        ("1", "Ops", day(6), day(7), 30, day(6), True),
        ("2", "Ops", day(1), day(4), 55, day(2), False),
        ("3", "Lab", day(3), day(4), 1, day(3), False)}


def test_open_orders_at_month_ends(spark):
    at = lambda d: d and dt.datetime.combine(d, dt.time(13))
    orders = spark.createDataFrame([(1, 9, at(day(31, 1))), (2, 9, at(day(5, 2))), (3, 8, None), (4, 8, at(day(1, 2)))],
                                   "o_orderkey long, o_custkey long, o_orderdate timestamp")
    ships = [(1, day(31, 1)), (1, day(10)), (1, day(10)), (1, day(2, 4)), (1, None), (2, day(28, 2)), (3, day(1, 4)), (4, day(1))]
    lineitem = spark.createDataFrame([(k, at(d)) for k, d in ships], "l_orderkey long, l_shipdate timestamp")
    assert sorted(r["ds"] for r in extract_days(orders, lineitem).collect()) == [day(31, 1), day(28, 2), day(31), day(30, 4)]
    assert {tuple(r) for r in open_orders(orders, lineitem).collect()} == {
        (1, 9, 3, day(10), day(31, 1)), (1, 9, 3, day(10), day(28, 2)), (1, 9, 1, day(2, 4), day(31)), (4, 8, 1, day(1), day(28, 2))}


def test_open_orders_and_their_log_deal_lines_out_once(spark):
    orders = spark.createDataFrame([(1, 9, day(1))], "o_orderkey long, o_custkey long, o_orderdate date")
    lineitem = spark.createDataFrame([(1, day(2, 4))], "l_orderkey long, l_shipdate date")
    days = snapshot_days(extract_days(orders, lineitem))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = backfill_history(open_orders(orders, lineitem), days, OPEN_ORDER)
        plan = log._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(order_key") == 2, plan  # the lines, and the orders they belong to
