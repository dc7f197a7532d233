"""The change log on a small hand-traced history, built in one pass and day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators.changes import (added_rows, current_state, deleted_rows, modified_rows, snapshot_delta,
                                       stamp_snapshot, union_changes)
from daybook.operators.history import backfill_history, snapshot_days
from daybook.plans.ingest import LoadError, bronze_to_silver, rebuild_history_from, snapshots_to_bronze
from daybook.session import new_work_dir
from daybook.sources.lake import Lake
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("thing", (ColumnSpec("id", "id", primary_key=True), ColumnSpec("v", "v", "float", "bigint")),
                  application="app", domain="dom")


def day(n):
    return dt.date(2024, 1, n)


# day -> snapshot; day 4 repeats day 3 and day 5 is empty
SNAPSHOTS = {
    1: {"a": 1, "b": 2, "c": 3},
    2: {"a": 1, "b": 20, "d": 4},
    3: {"a": 1, "b": 2, "c": 3, "d": 4},
    4: {"a": 1, "b": 2, "c": 3, "d": 4},
    5: {},
}

# (id, v, ds_first, ds_deleted, ds) written per day
EXPECTED = {
    ("b", 20, 1, None, 2), ("c", 3, 1, 2, 2), ("d", 4, 2, None, 2),
    ("a", 1, 1, None, 1), ("b", 2, 1, None, 1), ("c", 3, 1, None, 1),
    ("b", 2, 1, None, 3), ("c", 3, 3, None, 3),
    ("a", 1, 1, 5, 5), ("b", 2, 1, 5, 5), ("c", 3, 3, 5, 5), ("d", 4, 2, 5, 5),
}


def as_tuples(df):
    def n(s):
        return None if s is None else dt.date.fromisoformat(s).day
    return {(r["id"], r["v"], n(r["ds_first"]), n(r["ds_deleted"]), n(r["ds"])) for r in df.collect()}


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [(k, v, day(d)) for d, snap in SNAPSHOTS.items() for k, v in snap.items()]
    return spark.createDataFrame(rows, "id string, v bigint, ds date")


@pytest.fixture(scope="module")
def days(spark):
    return snapshot_days(spark.createDataFrame([(day(d),) for d in SNAPSHOTS], "ds date"))


def test_one_pass_log(snapshot, days):
    log = backfill_history(snapshot, days, SPEC)
    assert as_tuples(log) == EXPECTED


def test_state_replays_every_snapshot(snapshot, days):
    log = backfill_history(snapshot, days, SPEC)
    for d, snap in SNAPSHOTS.items():
        state = current_state(log, SPEC, day(d))
        assert {(r["id"], r["v"]) for r in state.collect()} == set(snap.items())


def test_day_without_snapshot_changes_nothing(spark, snapshot):
    # day 4 missing from the days: nothing happens on it, day 5 still deletes all
    days = snapshot_days(spark.createDataFrame([(day(d),) for d in (1, 2, 3, 5)], "ds date"))
    log = backfill_history(snapshot.where(F.col("ds") != day(4)), days, SPEC)
    assert as_tuples(log) == EXPECTED


def test_delta_equals_union_of_the_three_joins(spark, snapshot):
    first = snapshot_days(spark.createDataFrame([(day(1),)], "ds date"))
    log = backfill_history(snapshot.where(F.col("ds") == day(1)), first, SPEC)
    current = current_state(log, SPEC)
    snap2 = stamp_snapshot(snapshot.where(F.col("ds") == day(2)), SPEC, day(2))
    delta = snapshot_delta(current, snap2, SPEC, day(2))
    parts = union_changes(deleted_rows(current, snap2, SPEC, day(2)), added_rows(current, snap2, SPEC),
                          modified_rows(current, snap2, SPEC))
    assert as_tuples(delta) == as_tuples(parts) == {t for t in EXPECTED if t[4] == 2}


@pytest.fixture()
def lake(spark):
    return Lake(spark, new_work_dir(spark, "test-lake"))


def load_bronze(lake, snapshot, d):
    lake.write_bronze(stamp_snapshot(snapshot.where(F.col("ds") == day(d)), SPEC, day(d)), SPEC, day(d))


def test_day_by_day_loads_equal_one_pass(lake, snapshot):
    for d in SNAPSHOTS:
        load_bronze(lake, snapshot, d)
        bronze_to_silver(lake, SPEC, day(d))
    assert as_tuples(lake.read_history(SPEC)) == EXPECTED
    assert lake.days_in(lake.silver_dir(SPEC)) == [day(d) for d in SNAPSHOTS]


def test_rerun_of_newest_day_is_idempotent(lake, snapshot):
    for d in (1, 2):
        load_bronze(lake, snapshot, d)
        bronze_to_silver(lake, SPEC, day(d))
    bronze_to_silver(lake, SPEC, day(2))
    assert as_tuples(lake.read_history(SPEC)) == {t for t in EXPECTED if t[4] <= 2}
    # corrected extract for day 2 equal to day 1: the partition is recomputed and empty
    lake.write_bronze(stamp_snapshot(snapshot.where(F.col("ds") == day(1)).withColumn("ds", F.lit(day(2))),
                                     SPEC, day(2)), SPEC, day(2))
    assert bronze_to_silver(lake, SPEC, day(2)).count() == 0


def test_older_day_is_refused(lake, snapshot):
    for d in (1, 3):
        load_bronze(lake, snapshot, d)
    bronze_to_silver(lake, SPEC, day(1))
    bronze_to_silver(lake, SPEC, day(3))
    load_bronze(lake, snapshot, 2)
    before = as_tuples(lake.read_history(SPEC))
    with pytest.raises(LoadError):
        bronze_to_silver(lake, SPEC, day(2))
    assert as_tuples(lake.read_history(SPEC)) == before


def test_late_day_restates_the_log(spark, lake, snapshot, days):
    # days 1, 3, 4, 5 are loaded first; day 2 lands late
    early = [1, 3, 4, 5]
    early_days = snapshot_days(spark.createDataFrame([(day(d),) for d in early], "ds date"))
    lake.write_history(backfill_history(snapshot.where(F.col("ds") != day(2)), early_days, SPEC), SPEC,
                       [day(d) for d in early])
    accepted = spark.createDataFrame([(day(d),) for d in SNAPSHOTS], "ds date")
    rebuild_history_from(lake, snapshot, accepted, SPEC, day(2))
    assert as_tuples(lake.read_history(SPEC)) == EXPECTED


def test_null_or_repeated_key_is_refused(spark, lake):
    bad = spark.createDataFrame([("a", 1, day(1)), ("a", 2, day(1))], "id string, v bigint, ds date")
    lake.write_bronze(stamp_snapshot(bad, SPEC, day(1)), SPEC, day(1))
    with pytest.raises(LoadError):
        bronze_to_silver(lake, SPEC, day(1))
    assert lake.days_in(lake.silver_dir(SPEC)) == []


def test_logs_are_queryable_with_sql(spark, lake, snapshot, days):
    lake.write_history(backfill_history(snapshot, days, SPEC), SPEC, [day(d) for d in SNAPSHOTS])
    assert lake.register_views([SPEC]) == ["thing"]
    live = spark.sql("""
        SELECT id, v FROM (
          SELECT *, rank() OVER (PARTITION BY id ORDER BY ds DESC) AS r FROM thing WHERE ds <= '2024-01-03')
        WHERE r = 1 AND ds_deleted IS NULL""")
    assert {(r["id"], r["v"]) for r in live.collect()} == set(SNAPSHOTS[3].items())
