"""The change log of many days, built in one pass, and views over it.

``backfill_history`` derives the same log as loading the days one at a time,
in ds order, but from all snapshots together: one shuffle on the key, one
sort, and window functions over each key's presence on the numbered snapshot
days. A key's rows per day are at most one (snapshots are unique per key and
day), so a window partition never grows beyond the number of snapshot days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.compare import changed_columns, same_values
from daybook.functions.hashing import row_hash
from daybook.operators.changes import change_kind, ds_text
from daybook.spec import EntitySpec

_UNBOUNDED = Window.unboundedPreceding


def snapshot_days(accepted_drops: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Numbered snapshot days: ``ds, ord, prev_ds, next_ds, next_ord``.

    Taken from the accepted drops, not from the lines, because a snapshot with
    no valid line is still a snapshot (it deletes every live key). One row per
    day, so ordering them in a single partition is cheap and bounded.
    """
    w = Window.partitionBy(*by).orderBy("ds")
    return (accepted_drops.select(*by, "ds").distinct()
            .withColumn("ord", F.row_number().over(w))
            .withColumn("prev_ds", F.lag("ds").over(w))
            .withColumn("next_ds", F.lead("ds").over(w))
            .withColumn("next_ord", F.when(F.col("next_ds").isNotNull(), F.col("ord") + 1)))


def only_whole_days_delete(days: DataFrame, whole: DataFrame) -> DataFrame:
    """The same days, of which only those in ``whole`` (a column ``ds``) tell that a key has left.

    ``next_ds`` and ``next_ord`` then name the next whole day. A key that is missing
    from the days before it stays live with its last values.
    """
    marked = days.join(whole.select("ds", F.lit(True).alias("_whole")).distinct(), "ds", "left")
    later = Window.orderBy("ord").rowsBetween(1, Window.unboundedFollowing)
    following = F.first(F.when(F.col("_whole"), F.struct("ds", "ord")), ignorenulls=True).over(later)
    return marked.select("ds", "ord", "prev_ds", following.alias("_next")).select(
        "ds", "ord", "prev_ds", F.col("_next.ds").alias("next_ds"), F.col("_next.ord").alias("next_ord"))


def backfill_history(snapshot: DataFrame, days: DataFrame, spec: EntitySpec, by: tuple[str, ...] = ()) -> DataFrame:
    """The full change log from snapshots (``key, values..., ds date``) and their days.

    Per key, ordered by snapshot ordinal: a row is an insert when the key was
    absent from the previous snapshot day, an update when it was present with
    different values (null-safe), and nothing otherwise. When the key is
    absent from the next snapshot day, a tombstone with the row's values is
    emitted on that day. ``ds_first`` is the start of the current run of
    presence. A day without snapshot is not in ``days`` and changes nothing.
    The day that tells whether a key has left is the next snapshot day, or the
    next whole one after :func:`only_whole_days_delete`.

    With ``by``, snapshots and days carry these columns too, and every
    combination of their values gets a log of its own.
    """
    key, vals = spec.key, spec.value_columns
    d = F.broadcast(days.select(*by, "ds", "ord", "next_ds", "next_ord"))
    s = snapshot.select(*by, key, *vals, "ds").join(d, [*by, "ds"])
    w = Window.partitionBy(*by, key).orderBy("ord")
    version = F.struct(*vals)
    s = s.select(
        *by, key, *vals, "ds", "ord", "next_ds", "next_ord",
        F.lag("ord").over(w).alias("_prev_ord"),
        F.lag("next_ord").over(w).alias("_left_ord"),
        F.lag(version).over(w).alias("_prev"),
        F.lead("ord").over(w).alias("_next_ord"),
    )
    s = s.withColumn("_insert", F.col("_prev_ord").isNull() | F.coalesce(F.col("_left_ord") < F.col("ord"), F.lit(False)))
    s = s.withColumn("_run_start",
                     F.max(F.when(F.col("_insert"), F.col("ds"))).over(w.rowsBetween(_UNBOUNDED, 0)))
    changed = ~F.col("_insert") & ~version.eqNullSafe(F.col("_prev"))
    leaves = F.col("next_ds").isNotNull() & (F.col("_next_ord").isNull()
                                              | (F.col("_next_ord") > F.col("next_ord")))
    first = F.date_format("_run_start", "yyyy-MM-dd")
    day = F.date_format("ds", "yyyy-MM-dd")
    gone = F.date_format("next_ds", "yyyy-MM-dd")
    payload = [F.col(v) for v in vals]
    change = F.when(F.col("_insert") | changed, F.struct(
        *payload, first.alias("ds_first"), F.lit(None).cast("string").alias("ds_deleted"), day.alias("ds")))
    tomb = F.when(leaves, F.struct(
        *payload, first.alias("ds_first"), gone.alias("ds_deleted"), gone.alias("ds")))
    # the key passes through the generator unchanged, so the output keeps the
    # window's partitioning by key and later per-key steps need no new shuffle
    rows = (s.select(*by, key, F.explode(F.array(change, tomb)).alias("_r")).where(F.col("_r").isNotNull())
            .select(*by, key, "_r.*"))
    return rows.select(*by, *spec.business_columns, row_hash(spec).alias("row_hash"), "ds_first", "ds_deleted", "ds")


def previous_version(log: DataFrame, spec: EntitySpec, offset: int = 1, prefix: str = "prev") -> DataFrame:
    """Attach the key's log row ``offset`` positions earlier as struct ``prefix``."""
    w = Window.partitionBy(spec.key).orderBy("ds")
    row = F.struct(*spec.business_columns, "row_hash", "ds_first", "ds_deleted", "ds")
    return log.withColumn(prefix, F.lag(row, offset).over(w))


def updates_with_previous(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Update rows of the log, each with the key's previous log row as ``prev``."""
    return previous_version(log, spec).where(change_kind() == "update")


def changed_columns_per_update(log: DataFrame, spec: EntitySpec) -> DataFrame:
    u = updates_with_previous(log, spec)
    return u.select(spec.key, F.to_date("ds").alias("ds"),
                    changed_columns(spec.business_columns, None, "prev").alias("changed_columns"))


def column_change_counts(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per value column (declared order, zero rows included): updates changing it, and to null."""
    u = updates_with_previous(log, spec)
    aggs = []
    for c in spec.value_columns:
        diff = ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))
        aggs.append(F.count(F.when(diff, 1)).alias(f"u_{c}"))
        aggs.append(F.count(F.when(diff & F.col(c).isNull(), 1)).alias(f"n_{c}"))
    totals = u.agg(*aggs)
    stack = ", ".join(f"'{c}', u_{c}, n_{c}" for c in spec.value_columns)
    ordered = totals.selectExpr(f"stack({len(spec.value_columns)}, {stack}) as (column_name, updates, to_null)")
    return ordered.select("column_name", F.col("updates").cast("bigint"), F.col("to_null").cast("bigint"))


def value_change_events(log: DataFrame, spec: EntitySpec, column: str) -> DataFrame:
    """Updates whose ``column`` differs (null-safe) from the key's previous row."""
    u = updates_with_previous(log, spec)
    return u.where(~F.col(column).eqNullSafe(F.col(f"prev.{column}")))


def hash_blind_updates(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Updates a fingerprint-only comparison would miss: values differ, hash equal."""
    u = updates_with_previous(log, spec)
    u = u.where((F.col("row_hash") == F.col("prev.row_hash"))
                & ~same_values(spec.business_columns, None, "prev"))
    return u.select(spec.key, F.to_date("ds").alias("ds"),
                    changed_columns(spec.business_columns, None, "prev").alias("changed_columns"))


def returning_keys(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Inserts that follow a tombstone of the same key, with the absence."""
    p = previous_version(log, spec)
    r = p.where((change_kind() == "insert") & F.col("prev.ds_deleted").isNotNull())
    left, back = F.to_date("prev.ds"), F.to_date("ds")
    return r.select(spec.key, left.alias("left_on"), back.alias("returned_on"),
                    F.datediff(back, left).alias("days_away"),
                    same_values(spec.business_columns, None, "prev").alias("same_values"))


def reverted_updates(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Updates restoring the values of two versions earlier, across an update."""
    p = previous_version(previous_version(log, spec, 1, "prev"), spec, 2, "prev2")
    r = p.where((change_kind() == "update") & (change_kind("prev") == "update")
                & F.col("prev2").isNotNull()
                & same_values(spec.business_columns, None, "prev2"))
    return r.select(spec.key, F.to_date("ds").alias("ds"), F.to_date("prev.ds").alias("reverted_ds"))


def change_feed(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """The log with an explicit operation and the day of the key's previous row."""
    w = Window.partitionBy(spec.key).orderBy("ds")
    return log.select(*spec.business_columns, change_kind().alias("op"),
                      F.to_date("ds").alias("change_day"),
                      F.to_date(F.lag("ds").over(w)).alias("previous_day"))


def validity_intervals(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Versioned rows: each non-tombstone row valid from its day to the key's next row (exclusive)."""
    w = Window.partitionBy(spec.key).orderBy("ds")
    v = log.withColumn("_next", F.lead("ds").over(w)).where(F.col("ds_deleted").isNull())
    return v.select(*spec.business_columns, F.to_date("ds").alias("valid_from"),
                    F.to_date("_next").alias("valid_to"))


def presence_spans(snapshot: DataFrame, days: DataFrame, spec: EntitySpec) -> DataFrame:
    """Maximal runs of consecutive snapshot days on which each key is present.

    Gaps and islands: within a key, ``ord - row_number`` is constant along a
    run. The aggregate by ``(key, run)`` reuses the window's partitioning on
    the key, so no second shuffle is needed.
    """
    last_ord = _last_ordinal(days)
    s = snapshot.select(spec.key, "ds").join(F.broadcast(days.select("ds", "ord")), "ds")
    w = Window.partitionBy(spec.key).orderBy("ord")
    s = s.withColumn("_run", F.col("ord") - F.row_number().over(w))
    spans = s.groupBy(spec.key, "_run").agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"), F.max("ord").alias("_end_ord"))
    return spans.select(spec.key, "first_day", "last_day", "days_present",
                        (F.col("_end_ord") < F.lit(last_ord)).alias("ended"))


def log_before(log: DataFrame, day) -> DataFrame:
    return log.where(F.col("ds") < F.lit(ds_text(day)))


def minimality_report(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row: log size, duplicate key-days, updates that change nothing, orphan tombstones.

    One aggregate over the log after windows by key (the key-day count
    shares the key's partitioning).
    """
    p = previous_version(log, spec)
    same_day = Window.partitionBy(spec.key, "ds")
    p = p.withColumn("_n", F.count(F.lit(1)).over(same_day)).withColumn(
        "_first", F.row_number().over(same_day.orderBy("ds_deleted", "row_hash")) == 1)
    kind = change_kind()
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("log_rows"),
        F.count(F.when((F.col("_n") > 1) & F.col("_first"), 1)).cast("bigint").alias("duplicate_key_days"),
        F.count(F.when((kind == "update") & F.col("prev").isNotNull()
                       & same_values(spec.business_columns, None, "prev"), 1)).cast("bigint").alias("noop_updates"),
        F.count(F.when((kind == "delete") & (F.col("prev").isNull() | F.col("prev.ds_deleted").isNotNull()), 1))
        .cast("bigint").alias("orphan_tombstones"),
    )


def _last_ordinal(days: DataFrame) -> int:
    """The greatest day ordinal (the day list is one row per day)."""
    return days.agg(F.max("ord")).first()[0] or 0


def states_by_day(log: DataFrame, days: DataFrame, spec: EntitySpec) -> DataFrame:
    """The live table as of every day in ``days`` (``ds, ord``), tagged with ``as_of``.

    Every log day must be one of ``days``. Each non-tombstone log row is valid
    from its day up to the key's next row; its span is mapped onto day
    ordinals and expanded with ``sequence``, which is linear in the output (the
    sum of the daily table sizes) and needs no range join. ``days`` is one row
    per day and is broadcast.
    """
    ordered = days.select(F.col("ds").alias("_day"), "ord")
    last = _last_ordinal(days)
    w = Window.partitionBy(spec.key).orderBy("ds")
    v = log.withColumn("_next", F.lead("ds").over(w)).where(F.col("ds_deleted").isNull())
    v = v.withColumn("_from", F.to_date("ds")).withColumn("_to", F.to_date("_next"))
    lo = F.broadcast(ordered.select(F.col("_day").alias("_from"), F.col("ord").alias("_lo")))
    hi = F.broadcast(ordered.select(F.col("_day").alias("_to"), (F.col("ord") - 1).alias("_hi")))
    span = (v.join(lo, "_from").join(hi, "_to", "left")
            .withColumn("_hi", F.coalesce("_hi", F.lit(last))))
    expanded = span.where(F.col("_lo") <= F.col("_hi")).withColumn("ord", F.explode(F.sequence("_lo", "_hi")))
    out = expanded.join(F.broadcast(ordered), "ord")
    return out.select(*log.columns, F.col("_day").alias("as_of"))


def group_totals_by_day(log: DataFrame, days: DataFrame, spec: EntitySpec, group: str, measure: str) -> DataFrame:
    """Per day of ``days`` and exact ``group`` value: live rows and the sum of ``measure``.

    A sweep instead of per-day states: each log version adds its row (and
    measure) to its group on the ordinal of its day and withdraws it on the
    ordinal of the key's next log row. Deltas are summed per (group, ordinal),
    combining map-side, and a running sum per group gives the totals; each
    group then holds at most two rows per day, however many rows it has.
    Every log day must be one of ``days``. ``total`` is null for a group whose
    measures are all null, as a SQL sum is.
    """
    ordered = days.select(F.col("ds").alias("_day"), "ord")
    last = _last_ordinal(days)
    w = Window.partitionBy(spec.key).orderBy("ds")
    v = log.withColumn("_next", F.lead("ds").over(w)).where(F.col("ds_deleted").isNull())
    v = v.withColumn("_from", F.to_date("ds")).withColumn("_to", F.to_date("_next"))
    lo = F.broadcast(ordered.select(F.col("_day").alias("_from"), F.col("ord").alias("_lo")))
    hi = F.broadcast(ordered.select(F.col("_day").alias("_to"), F.col("ord").alias("_hi")))
    spans = v.join(lo, "_from").join(hi, "_to", "left").select(group, measure, "_lo", "_hi")
    known = F.col(measure).isNotNull().cast("long")
    value = F.coalesce(F.col(measure), F.lit(0)).cast("long")
    adds = spans.select(group, F.col("_lo").alias("ord"), F.lit(1).alias("_n"), known.alias("_k"),
                        value.alias("_m"))
    drops = spans.where(F.col("_hi").isNotNull()).select(
        group, F.col("_hi").alias("ord"), F.lit(-1).alias("_n"), (-known).alias("_k"), (-value).alias("_m"))
    deltas = adds.unionByName(drops).groupBy(group, "ord").agg(
        F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.sum("_m").alias("_m"))
    g = Window.partitionBy(group).orderBy("ord")
    run = g.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(
        group, "ord", F.sum("_n").over(run).alias("rows"), F.sum("_k").over(run).alias("_known"),
        F.sum("_m").over(run).alias("_sum"), F.lead("ord").over(g).alias("_until"))
    held = levels.withColumn("ord", F.explode(F.sequence("ord", F.coalesce(F.col("_until") - 1, F.lit(last)))))
    out = held.where(F.col("rows") > 0).join(F.broadcast(ordered), "ord")
    return out.select(F.col("_day").alias("as_of"), group, F.col("rows").cast("bigint").alias("rows"),
                      F.when(F.col("_known") > 0, F.col("_sum")).cast("bigint").alias("total"))
