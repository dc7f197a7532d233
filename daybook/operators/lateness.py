"""What late deliveries change: logs as they were known before and after a late day landed.

A log has two time axes: the day a row describes, and the time at which it
became known. For every extract day with late files two logs are compared, one
from all files that had landed before, and one with the day's late files added.
All of them are built in one pass: each is a set of files, and lines are
dealt to the sets that hold their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.history import backfill_history, snapshot_days
from daybook.operators.quality import out_of_order_drops
from daybook.operators.snapshot import clean_snapshot
from daybook.sources.extracts import accepted_drops, typed_lines
from daybook.spec import EntitySpec


def late_day_impact(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per extract day with late files: how many log rows of later days they changed.

    A file is late if one for a later day landed before it. ``landed_at`` is
    when the day's first late file landed, and ``kind`` tells a ``late`` day from
    one that had files before (``corrected``). ``restated_days`` counts the later
    days known by then. Rows are matched by key and day.
    """
    accepted = accepted_drops(drops, spec).select("drop_id", "entity", "ds", "landed_at")
    late = out_of_order_drops(accepted).select("drop_id", F.col("ds").alias("late_ds"))
    days = late.join(accepted, "drop_id").groupBy("late_ds").agg(F.min("landed_at").alias("late_at"))
    # files are metadata: sets of them stay small next to the lines
    known = accepted.crossJoin(F.broadcast(days)).where(F.col("landed_at") < F.col("late_at"))
    both = F.explode(F.array(F.lit(False), F.lit(True)))
    sets = known.select("late_ds", both.alias("after"), "drop_id", "ds").unionByName(
        late.select("late_ds", F.lit(True).alias("after"), "drop_id", F.col("late_ds").alias("ds")))
    by = ("late_ds", "after")
    typed = typed_lines(lines, spec).where("valid").join(F.broadcast(sets.drop("ds")), "drop_id")
    log = backfill_history(clean_snapshot(typed, spec, by), snapshot_days(sets, by), spec, by)

    version = lambda after: F.max(F.when(F.col("after") == after, F.struct(*spec.log_columns)))
    rows = (log.where(F.to_date("ds") > F.col("late_ds")).groupBy("late_ds", spec.key, "ds")
            .agg(version(False).alias("old"), version(True).alias("new")))
    count = lambda condition: F.count(F.when(condition, 1))
    changes = rows.groupBy("late_ds").agg(
        count(F.col("old").isNull()).alias("rows_added"), count(F.col("new").isNull()).alias("rows_removed"),
        count(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"))
    before = known.groupBy("late_ds").agg(
        F.max(F.col("ds") == F.col("late_ds")).alias("had_files"),
        F.count_distinct(F.when(F.col("ds") > F.col("late_ds"), F.col("ds"))).alias("restated_days"))
    found = days.join(before, "late_ds", "left").join(changes, "late_ds", "left")
    counted = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("restated_days", "rows_added", "rows_removed", "rows_changed")}
    return found.select(
        F.lit(spec.name).alias("entity"), F.col("late_ds").alias("ds"), F.col("late_at").alias("landed_at"),
        F.when(F.col("had_files"), "corrected").otherwise("late").alias("kind"),
        *[c.alias(name) for name, c in counted.items()],
        (counted["rows_added"] + counted["rows_removed"] + counted["rows_changed"]).alias("changed_rows"))
