"""Day-over-day reports and completeness of deliveries, on small made-up tables with rows worked out by hand."""

import datetime as dt

from daybook.hr import queries
from daybook.operators.history import snapshot_days
from daybook.operators.movements import measure_bridge, quartile_history, value_drift
from daybook.operators.quality import day_completeness
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("staff", (ColumnSpec("id", "id", primary_key=True), ColumnSpec("team", "team"),
                            ColumnSpec("pay", "pay", "float", "bigint")), application="app", domain="dom")


def day(n):
    return dt.date(2024, 1, n)


def snapshots(spark, rows):
    s = spark.createDataFrame([(k, t, p, day(d)) for d, k, t, p in rows], "id string, team string, pay bigint, ds date")
    return s, snapshot_days(spark.createDataFrame([(day(d),) for d in (1, 2, 4)], "ds date"))


def test_bridge(spark):
    s, days = snapshots(spark, [(1, "a", "x", 10), (1, "b", "x", 20), (1, "c", None, None),
                                (2, "a", "x", 15), (2, "b", "y", 25), (2, "d", None, 7),
                                (4, "a", "x", None)])
    got = {(r["ds"].day, r["team"]): tuple(r)[2:] for r in measure_bridge(s, days, "id", "team", "pay").collect()}
    # opening, joined, departed, moved_in, moved_out, adjusted, closing
    assert got == {(2, "x"): (30, 0, 0, 0, 20, 5, 15), (2, "y"): (0, 0, 0, 25, 0, 0, 25), (2, None): (0, 7, 0, 0, 0, 0, 7),
                   (4, "x"): (15, 0, 0, 0, 0, -15, 0), (4, "y"): (25, 0, 25, 0, 0, 0, 0), (4, None): (7, 0, 7, 0, 0, 0, 0)}


def test_quartiles(spark):
    team = [(d, k, None, p) for d in (1, 2) for k, p in zip("abcde", (1, 2, 2, 4, 9))]
    s, days = snapshots(spark, [*team, (1, "n", None, None), (4, "a", None, 1), (4, "e", None, 9)])
    got = {tuple(r) for r in quartile_history(s, days, "id", "team", "pay").collect()}
    # two colleagues left on day 4: e falls from band 4 to band 3, and a stays in band 1 throughout
    assert got == {("a", None, 1, day(1), None), ("b", None, 1, day(1), day(4)), ("c", None, 1, day(1), day(4)),
                   ("d", None, 3, day(1), day(4)), ("e", None, 4, day(1), day(4)), ("e", None, 3, day(4), None)}


def test_drift(spark):
    s, _ = snapshots(spark, [(1, "a", "x", 1), (1, "b", None, 1), (4, "a", "x", 1), (4, "b", "x", 2), (4, "c", None, 2), (4, "d", None, 2)])
    got = {r["column_name"]: tuple(r)[3:] for r in value_drift(s, SPEC).collect()}
    assert got == {"id": (4, 2, 0.0, 0.0, 0.5), "team": (4, 2, 0.5, 0.5, 0.0), "pay": (4, 2, 0.0, 0.0, 0.75)}


def test_completeness(spark):
    good, at = "id,team,pay", dt.datetime(2024, 1, 9)
    drops = spark.createDataFrame(
        [(1, "staff", day(1), "a.csv", good, at), (2, "staff", day(1), "b.csv", good, at), (3, "staff", day(1), "b.csv", good, at),
         (4, "staff", day(2), "a.csv", good, at), (5, "staff", day(2), "b.csv", "id", at), (6, "staff", day(4), "a.csv", None, at),
         (7, "other", day(4), "z.csv", good, at)],
        "drop_id bigint, entity string, ds date, file_name string, header string, landed_at timestamp")
    lines = spark.createDataFrame([(d, 2) for d in (1, 3, 4)], "drop_id bigint, line_no int")
    controls = spark.createDataFrame(
        [(1, ["a.csv", "b.csv", None], 1, None, 5), (2, None, 9, 5, 5), (3, [], 1, 5, 5), (4, ["a.csv", "c.csv"], 1, 6, 5)],
        "drop_id bigint, export_files array<string>, sent_lines bigint, sent_bytes bigint, received_bytes bigint")
    got = {r["ds"].day: tuple(r)[2:] for r in day_completeness(lines, drops, controls, SPEC).collect()}
    assert got == {1: (2, [], [], True), 2: (3, ["b.csv", "c.csv"], ["a.csv"], False), 4: (1, ["a.csv"], [], False)}


def test_bridge_adds_up_on_the_tables(spark, odd):
    rows = queries.payroll_bridge_daily(spark, odd).collect()
    assert rows
    for r in rows:
        assert r["closing"] == r["opening"] + r["joined"] - r["departed"] + r["moved_in"] - r["moved_out"] + r["adjusted"]
