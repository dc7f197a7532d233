"""Daily jobs: landing to bronze, bronze to silver, and restating the log.

Each job is a function of an entity spec, a lake and a day. Days are loaded
in ds order; a rerun of a day recomputes it from the days before it only, so
reruns are idempotent, and a day is refused when a later day is already in the
log (a late day is restated with :func:`rebuild_history_from` instead).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.hashing import row_hash, values_digest
from daybook.operators.changes import current_state, ds_text, snapshot_delta, stamp_snapshot
from daybook.operators.history import backfill_history, snapshot_days
from daybook.operators.snapshot import line_quarantine, repeated_keys, snapshot_by_day, snapshot_in_place
from daybook.session import BROADCAST_MAX_ROWS
from daybook.sources.extracts import accepted_drops
from daybook.sources.lake import Lake
from daybook.spec import ColumnSpec, EntitySpec


class LoadError(RuntimeError):
    """A load was refused; nothing was written."""


def _day(day) -> dt.date:
    return dt.date.fromisoformat(ds_text(day))


def landing_to_bronze(lake: Lake, lines: DataFrame, drops: DataFrame, spec: EntitySpec, day) -> DataFrame:
    """Load one day's extract into a typed, fingerprinted bronze partition.

    Only drops whose header equals the declared columns are read. Invalid and
    conflicting lines go to the quarantine partition of the day with their
    reason. Fails, writing nothing, when the day has no accepted drop: a
    missing extract is never an empty one. Replaces only that day.
    """
    d = _day(day)
    day_drops = drops.where(F.col("ds") == F.lit(d))
    if accepted_drops(day_drops, spec).limit(1).count() == 0:
        raise LoadError(f"{spec.name}: no accepted extract for {d}")
    lines_to_bronze(lake, lines.where(F.col("ds") == F.lit(d)), day_drops, spec, [d], [d], keep_empty_quarantine=True)
    return lake.read_bronze(spec, d)


def _day_groups(sizes: dict[dt.date, int], most: int) -> list[list[dt.date]]:
    """The days in order, in groups whose sizes add up to ``most`` at most; a larger day stands alone."""
    groups, room = [], 0
    for d in sorted(sizes):
        if not groups or sizes[d] > room:
            groups.append([])
            room = most
        groups[-1].append(d)
        room -= sizes[d]
    return groups


def lines_to_bronze(lake: Lake, lines: DataFrame, drops: DataFrame, spec: EntitySpec, days: list[dt.date], snapshot_days: list[dt.date],
                    keep_empty_quarantine: bool = False, lines_once: bool = True, most_repeated: int = BROADCAST_MAX_ROWS) -> None:
    """Write the quarantine of ``days`` and the bronze snapshots of ``snapshot_days`` from all lines of these days.

    The keys that a day holds more than once are found first. They are sent to
    every executor, for as many days at a time as ``most_repeated`` allows, so
    that all other lines are written from where they lie. A day with more of
    them has its lines dealt out by key. ``lines_once`` is off if a line may come
    twice under the same number; it is then set aside once.
    """
    repeated = repeated_keys(lines, drops, spec).persist()
    try:
        sizes = dict.fromkeys(days, 0) | {r["ds"]: r["count"] for r in repeated.groupBy("ds").count().collect()}
        for group in _day_groups({d: sizes[d] for d in days}, most_repeated):
            few = sum(sizes[d] for d in group) <= most_repeated
            known = repeated.where(F.col("ds").isin(group))
            known = F.broadcast(known) if few else known
            rejected = line_quarantine(lines.where(F.col("ds").isin(group)), drops, spec, known)
            if not lines_once:
                rejected = rejected.dropDuplicates(["drop_id", "line_no"])
            lake.write_days(rejected, lake.quarantine_dir(spec), rejected.schema, group, keep_new_empty=keep_empty_quarantine)
            loaded = [d for d in group if d in snapshot_days]
            if loaded:
                mine = lines.where(F.col("ds").isin(loaded))
                snapshot = snapshot_in_place(mine, drops, spec, known) if few else snapshot_by_day(mine, drops, spec)
                lake.write_days(stamp_snapshot(snapshot, spec), lake.bronze_dir(spec), spec.log_schema, loaded, by_day=True)
    finally:
        repeated.unpersist()


def _distinct_by_key(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """The distinct rows, dealt out by key, so that a join by key doesn't move them again."""
    return rows.repartition(spec.key).dropDuplicates()


def _check_keys(snapshot: DataFrame, spec: EntitySpec) -> None:
    digests = snapshot.select(spec.key, values_digest(snapshot.columns).alias("_row"))
    bad = digests.groupBy(spec.key).agg(F.min("_row").alias("lo"), F.max("_row").alias("hi")).where(
        F.col(spec.key).isNull() | (F.col("lo") != F.col("hi")))
    if bad.limit(1).count():
        raise LoadError(f"{spec.name}: snapshot holds null keys, or keys with different rows")


def bronze_to_silver(lake: Lake, spec: EntitySpec, day) -> DataFrame:
    """Diff the day's bronze snapshot against the log before it and write the day's changes.

    With no earlier partition the snapshot bootstraps the log (every key an
    insert). The day's partition is replaced even when it is empty.
    """
    d = _day(day)
    later = [x for x in lake.days_in(lake.silver_dir(spec)) if x > d]
    if later:
        raise LoadError(f"{spec.name}: {d} precedes loaded day {later[-1]}; restate the log instead")
    snapshot = lake.read_bronze(spec, d)
    _check_keys(snapshot, spec)
    delta = snapshot_delta(state_before(lake, spec, d), _distinct_by_key(snapshot, spec), spec, d)
    lake.write_silver(delta, spec, d)
    return lake.spark.read.schema(spec.log_schema).parquet(lake.silver_dir(spec, d))


def snapshots_to_bronze(lake: Lake, snapshot: DataFrame, spec: EntitySpec, days: list, by_day: bool = False) -> DataFrame:
    """Write many days' clean snapshots to bronze in one job, one partition per day.

    ``by_day`` says that the rows already lie together by day.
    ``days`` lists every snapshot day covered; a day without rows still gets
    its (empty) partition. Returns the written days read back.
    """
    lake.write_days(stamp_snapshot(snapshot, spec), lake.bronze_dir(spec), spec.log_schema, days, by_day=by_day)
    if not days:
        return lake.spark.createDataFrame([], spec.log_schema)
    lo, hi = min(days), max(days)
    return lake.read_bronze_days(spec, since=lo, upto=hi)


def bronze_as_snapshot(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Bronze rows as a snapshot: business columns and the day as a date."""
    return bronze.select(*spec.business_columns, F.to_date("ds").alias("ds"))


def state_before(lake: Lake, spec: EntitySpec, day) -> DataFrame:
    """The live table before ``day``, from the newest stored state before it and the log rows since.

    The stored current table (see :mod:`daybook.plans.maintenance`) keeps its
    state as of every merged day. A state whose log days have changed since
    isn't used. Without any, the whole log before ``day`` is ranked.
    """
    from daybook.plans.maintenance import current_version_dir, merged_days

    d = _day(day)
    merged = [x for x in merged_days(lake, spec) if x < d]
    if not merged:
        return current_state(lake.read_history(spec, before=d), spec)
    state = lake.spark.read.schema(spec.log_schema).parquet(current_version_dir(lake, spec, merged[-1]))
    since = merged[-1] + dt.timedelta(days=1)
    if not any(since <= x < d for x in lake.days_in(lake.silver_dir(spec))):
        return state
    return current_state(state.unionByName(lake.read_history(spec, since=since, before=d)), spec)


def state_as_of(lake: Lake, spec: EntitySpec, day) -> DataFrame:
    """The live table at the end of ``day``: one stored state and the log rows of the days after it."""
    return state_before(lake, spec, _day(day) + dt.timedelta(days=1))


def backfill_to_lake(lake: Lake, snapshot: DataFrame, days: DataFrame, spec: EntitySpec) -> DataFrame:
    """Build the whole log in one pass and write it, one partition per snapshot day."""
    day_list = [r[0] for r in days.select("ds").collect()]
    lake.write_history(backfill_history(snapshot, days, spec), spec, day_list)
    return lake.read_history(spec)


def rebuild_history_from(lake: Lake, snapshot: DataFrame, accepted: DataFrame, spec: EntitySpec, day, stored: bool = False) -> DataFrame:
    """Restate the log from ``day`` on, leaving earlier partitions untouched.

    The state before ``day`` is read from the stored log and continued with
    the snapshots from ``day`` on, in one pass: the state enters as a
    snapshot on its own day ordinal so that the same presence rules apply.
    ``stored`` says that the snapshots are cheap to read again; changes are then
    found from digests of the values, and the values stay where they lie.
    """
    d = _day(day)
    rows = snapshot.where(F.col("ds") >= F.lit(d)).select(*spec.business_columns, "ds")
    day_rows = accepted.where(F.col("ds") >= F.lit(d)).select("ds")
    earlier = [x for x in lake.days_in(lake.silver_dir(spec)) if x < d]
    if earlier:
        seed_day = earlier[-1]
        state = current_state(lake.read_history(spec, before=d), spec)
        rows = state.select(*spec.business_columns, F.lit(seed_day).alias("ds")).unionByName(rows)
        day_rows = day_rows.unionByName(lake.spark.createDataFrame([(seed_day,)], "ds date"))
    days = snapshot_days(day_rows)
    if stored:
        digests = rows.select(spec.key, values_digest(spec.value_columns).alias("_values"), "ds")
        log = backfill_history(digests, days, EntitySpec(spec.name, (spec.column(spec.key), ColumnSpec("_values", "_values"))))
    else:
        log = backfill_history(rows, days, spec)
    log = log.where(F.col("ds") >= F.lit(ds_text(d)))
    if earlier:
        # the seed's own run start must survive: carry ds_first over from the stored state
        first = state.select(spec.key, F.col("ds_first").alias("_ds_first"))
        log = (log.join(first, spec.key, "left")
               .withColumn("ds_first", F.when(F.col("ds_first") == F.lit(ds_text(seed_day)),
                                              F.coalesce("_ds_first", "ds_first")).otherwise(F.col("ds_first")))
               .drop("_ds_first"))
    day_list = [r[0] for r in days.where(F.col("ds") >= F.lit(d)).select("ds").collect()]
    changes = _valued_on(log, days, spec).persist() if stored else None
    try:
        lake.write_history(log if changes is None else with_values(changes, rows, spec), spec, day_list, since=d)
    finally:
        if changes is not None:
            changes.unpersist()
    return lake.read_history(spec, since=d)


def _valued_on(log: DataFrame, days: DataFrame, spec: EntitySpec) -> DataFrame:
    """Log rows without their values, and the snapshot day that has these: a tombstone's is the one before it."""
    previous = days.select(F.date_format("ds", "yyyy-MM-dd").alias("ds"), "prev_ds")
    valued = F.when(F.col("ds_deleted").isNotNull(), F.col("prev_ds")).otherwise(F.to_date("ds"))
    return log.join(F.broadcast(previous), "ds").select(spec.key, "ds_first", "ds_deleted", "ds", valued.alias("_valued"))


def with_values(changes: DataFrame, snapshot: DataFrame, spec: EntitySpec, most_changes: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Log rows with their values from the snapshots, which aren't moved on days with few changes.

    ``changes`` are sent to every executor, in groups of days with up to
    ``most_changes`` rows. A day with more, such as the first, is joined by key.
    """
    sizes = {r["_valued"]: r["count"] for r in changes.groupBy("_valued").count().collect()}
    values = snapshot.select(*spec.business_columns, row_hash(spec).alias("row_hash"), F.col("ds").alias("_valued"))
    parts = []
    for group in _day_groups(sizes, most_changes) or [[]]:
        mine = changes.where(F.col("_valued").isin(group))
        few = sum(sizes[d] for d in group) <= most_changes
        parts.append(values.where(F.col("_valued").isin(group)).join(F.broadcast(mine) if few else mine, [spec.key, "_valued"]))
    return reduce(DataFrame.unionByName, parts).select(*spec.log_columns)


def restate_from_bronze(lake: Lake, spec: EntitySpec, first: dt.date) -> None:
    """Append to the log or restate it from ``first`` on, with every bronze day from then on."""
    days = [d for d in lake.days_in(lake.bronze_dir(spec)) if d >= first]
    snapshot = bronze_as_snapshot(lake.read_bronze_days(spec, since=first), spec)
    rebuild_history_from(lake, snapshot, lake.spark.createDataFrame([(d,) for d in days], "ds date"), spec, first, stored=True)
