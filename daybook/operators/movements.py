"""What moves between one daily snapshot and the next: sums per group, pay bands, the mix of values.

Snapshots hold one row per key and day (``ds``). ``days`` numbers the snapshot
days (see :func:`daybook.operators.history.snapshot_days`) and is broadcast, as
it has one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.spec import EntitySpec

BRIDGE_PARTS = ["opening", "joined", "departed", "moved_in", "moved_out", "adjusted", "closing"]


def measure_bridge(snapshot: DataFrame, days: DataFrame, key: str, group: str, measure: str) -> DataFrame:
    """Per snapshot day but the first, and per group: how ``measure`` went from the day before's sum to this one's.

    ``closing = opening + joined - departed + moved_in - moved_out + adjusted``.
    Every row of a snapshot adds its parts to its own day and to the next one,
    so groups of any size are summed before they are shuffled. A null measure
    counts 0; null is a group of its own.
    """
    w = Window.partitionBy(key).orderBy("ord")
    rows = (snapshot.select(key, group, F.coalesce(measure, F.lit(0)).cast("bigint").alias("_m"), "ds")
            .join(F.broadcast(days.select("ds", "ord", "next_ds")), "ds"))
    version = F.struct("ord", F.col(group).alias("group"), F.col("_m").alias("m"))
    rows = rows.withColumn("_before", F.lag(version).over(w)).withColumn("_after", F.lead(version).over(w))
    stayed = F.coalesce(F.col("_before.ord") == F.col("ord") - 1, F.lit(False))
    stays = F.coalesce(F.col("_after.ord") == F.col("ord") + 1, F.lit(False))
    same_before = F.col("_before.group").eqNullSafe(F.col(group))
    same_after = F.col("_after.group").eqNullSafe(F.col(group))

    def parts(day, **given):
        return F.struct(day.alias("ds"), *[given.get(p, F.lit(0)).cast("bigint").alias(p) for p in BRIDGE_PARTS])

    def amount(condition, value=F.col("_m")):
        return F.when(condition, value).otherwise(0)

    own = F.when(F.col("ord") > 1, parts(
        F.col("ds"), closing=F.col("_m"), joined=amount(~stayed), moved_in=amount(stayed & ~same_before),
        adjusted=amount(stayed & same_before, F.col("_m") - F.col("_before.m"))))
    following = F.when(F.col("next_ds").isNotNull(), parts(
        F.col("next_ds"), opening=F.col("_m"), departed=amount(~stays), moved_out=amount(stays & ~same_after)))
    moves = rows.select(group, F.explode(F.array(own, following)).alias("_p")).where(F.col("_p").isNotNull())
    return moves.groupBy("_p.ds", group).agg(*[F.sum(f"_p.{p}").alias(p) for p in BRIDGE_PARTS])


def quartile_history(snapshot: DataFrame, days: DataFrame, key: str, group: str, measure: str) -> DataFrame:
    """Periods in which a key stayed in one quartile (``band`` 1 to 4) of its group's ``measure``.

    Band 1 is the lowest quarter; equal values share a band. Positions come
    from the counts of distinct values per day and group, so a group's rows are
    never sorted in one task. ``valid_to`` is the snapshot day after the
    period, null while it lasts.
    """
    s = snapshot.where(F.col(measure).isNotNull()).select(key, group, measure, "ds")
    counts = s.groupBy("ds", group, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("ds", group)
    below = F.coalesce(F.sum("_n").over(w.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bands = counts.select(
        F.col("ds").alias("_ds"), F.col(group).alias("_group"), F.col(measure).alias("_measure"),
        (1 + F.floor(4 * below / F.sum("_n").over(w))).cast("int").alias("band"))
    placed = s.join(bands, (F.col("ds") == F.col("_ds")) & F.col(group).eqNullSafe(F.col("_group"))
                    & (F.col(measure) == F.col("_measure"))).select(key, group, "band", "ds")
    placed = placed.join(F.broadcast(days.select("ds", "ord", "next_ds")), "ds")

    by_key = Window.partitionBy(key).orderBy("ord")
    before = F.lag(F.struct("ord", F.col(group).alias("group"), "band")).over(by_key)
    placed = placed.withColumn("_before", before)
    goes_on = ((F.col("_before.ord") == F.col("ord") - 1) & F.col("_before.group").eqNullSafe(F.col(group))
               & (F.col("_before.band") == F.col("band")))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = placed.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_key))
    return runs.groupBy(key, "_run").agg(
        F.first(group).alias(group), F.first("band").alias("band"), F.min("ds").alias("valid_from"),
        F.max_by("next_ds", "ord").alias("valid_to")).drop("_run")


def value_drift(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per day and column: row counts, shares of nulls and the shift in the mix of values since the day before.

    ``value_shift`` is 0 if both days hold the same mix and 1 if they share no
    value. A day is compared with the nearest earlier one that has rows; the
    first has none to compare with.
    """
    snapshot = snapshot.where(F.col("ds").isNotNull())  # stated for both uses, so that the lines are dealt out once
    w = Window.orderBy("ds")
    days = snapshot.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
    days = days.select("ds", "rows", F.lag("rows").over(w).alias("rows_before"), F.lag("ds").over(w).alias("previous_ds"), F.lead("ds").over(w).alias("next_ds"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in spec.business_columns]))
    counts = (snapshot.select("ds", cells.alias("c")).groupBy("ds", "c.column_name", "c.value")
              .agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(days.select("ds", "previous_ds", "next_ds")), "ds"))
    # a value has one row a day; on the day after its last one it counts 0
    v = Window.partitionBy("column_name", "value").orderBy("ds")
    held = counts.select("column_name", "value", "ds", "next_ds", "n",
                         F.when(F.lag("ds").over(v) == F.col("previous_ds"), F.lag("n").over(v)).alias("n_before"), F.lead("ds").over(v).alias("seen_next"))
    zero = F.lit(0).cast("bigint")
    both = F.explode(F.array(F.struct("ds", F.col("n").alias("now"), F.coalesce("n_before", zero).alias("before")),
                             F.when(~F.col("seen_next").eqNullSafe(F.col("next_ds")), F.struct(F.col("next_ds").alias("ds"), zero.alias("now"), F.col("n").alias("before")))))
    pairs = held.select("column_name", "value", both.alias("b")).select("column_name", "value", "b.*")
    now, before = F.col("now") / F.col("rows"), F.col("before") / F.col("rows_before")
    absent = F.col("value").isNull()
    return (pairs.join(F.broadcast(days.where(F.col("rows_before").isNotNull()).drop("next_ds")), "ds")
            .groupBy("ds", "column_name").agg(
                F.first("rows").alias("row_count"), F.first("rows_before").alias("previous_row_count"),
                F.sum(F.when(absent, now).otherwise(0.0)).alias("null_share"),
                F.sum(F.when(absent, before).otherwise(0.0)).alias("previous_null_share"),
                (F.sum(F.abs(now - before)) / 2).alias("value_shift"))
            .select(F.lit(spec.name).alias("entity"), "*"))


def drift_of_entities(snapshots: list[tuple[DataFrame, EntitySpec]]) -> DataFrame:
    """:func:`value_drift` of several entities, one below the other."""
    return reduce(DataFrame.unionByName, [value_drift(s, spec) for s, spec in snapshots])
