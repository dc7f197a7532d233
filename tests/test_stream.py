"""The drop stream gives the one-pass log whatever the landing order, batch sizes or restarts."""

import datetime as dt
from collections import Counter

from daybook.operators.history import backfill_history, snapshot_days
from daybook.operators.snapshot import build_snapshot
from daybook.plans.ingest import _distinct_by_key, _valued_on, with_values
from daybook.sources.extracts import DROPS_SCHEMA, accepted_drops, lines_schema
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("staff", (ColumnSpec("staff_id", "staff_id", primary_key=True),
                            ColumnSpec("pay", "pay", "float", "bigint")), application="app", domain="dom")
HEADER = "staff_id,pay"
T0 = dt.datetime(2025, 3, 2, 1, 0)


def day(n):
    return dt.date(2025, 3, n)


# (drop, day, hours after T0 it lands, header, [(key, pay)])
DROPS = [
    (1, day(1), 0, HEADER, [("a", "1"), ("b", "2")]),
    (2, day(2), 24, HEADER, [("a", "1")]),
    (3, day(4), 72, HEADER, [("a", "3"), ("c", "5")]),          # day 3 is still missing
    (4, day(3), 80, HEADER, [("b", "2")]),                      # day 3 lands late, in two files
    (5, day(3), 81, HEADER, [("c", "4"), ("c", "4")]),
    (6, day(2), 200, HEADER + ",export_ts", [("z", "9")]),      # redelivery with an extra column
    (7, day(5), 96, HEADER, []),                                # header only: everybody leaves
]


def tables(spark):
    drops = spark.createDataFrame(
        [(i, "staff", d, f"f{i}.csv", h, T0 + dt.timedelta(hours=hrs)) for i, d, hrs, h, _ in DROPS], DROPS_SCHEMA)
    lines = spark.createDataFrame(
        [(i, n + 2, d, k, p, T0 + dt.timedelta(hours=hrs))
         for i, d, hrs, _, rows in DROPS for n, (k, p) in enumerate(rows)], lines_schema(SPEC))
    return drops, lines


def expected(spark):
    drops, lines = tables(spark)
    return backfill_history(build_snapshot(lines, drops, SPEC), snapshot_days(accepted_drops(drops, SPEC)), SPEC)


def rows(df):
    return Counter(tuple(r) for r in df.select(*SPEC.log_columns).collect())


def test_log_rows_get_their_values_from_the_snapshots(spark):
    drops, lines = tables(spark)
    days, snapshot = snapshot_days(accepted_drops(drops, SPEC)), build_snapshot(lines, drops, SPEC)
    changes = _valued_on(expected(spark), days, SPEC)
    assert "pay" not in changes.columns
    for most_changes in (1, 1000):  # days with many changes, and with few
        assert rows(with_values(changes, snapshot, SPEC, most_changes)) == rows(expected(spark))


def test_daily_snapshots_are_dealt_out_once(spark):
    snapshot = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "staff_id string, pay long")
    once = _distinct_by_key(snapshot, SPEC)
    assert once.groupBy("staff_id").count()._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert sorted(r["staff_id"] for r in once.collect()) == ["a", "b"]
