"""Checks over the landing zone: deliveries, headers, line quality, the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.typing import fails_to_type, typed_column
from daybook.sources.extracts import header_ok, header_report
from daybook.spec import EntitySpec


def out_of_order_drops(drops: DataFrame) -> DataFrame:
    """Drops that landed after a drop for a later day of the same entity had landed.

    ``newest_ds_before`` is the greatest ds among the entity's drops that
    landed strictly earlier. The drops table has one row per delivered file.
    """
    w = (Window.partitionBy("entity").orderBy(F.unix_micros("landed_at"))
         .rangeBetween(Window.unboundedPreceding, -1))
    d = drops.withColumn("newest_ds_before", F.max("ds").over(w))
    return (d.where(F.col("newest_ds_before") > F.col("ds"))
            .select("drop_id", "entity", "ds", "landed_at", "newest_ds_before"))


def redelivered_drops(drops: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    checked = drops.join(header_report(drops, specs).select("drop_id", "header_ok"), "drop_id")
    g = checked.groupBy("entity", "file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count(F.when(F.col("header_ok"), 1)).alias("accepted_deliveries"))
    return g.where(F.col("deliveries") >= 2)


def missing_extract_days(drops: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """Calendar days inside each entity's delivery period with no accepted drop.

    The calendar is generated per entity with ``sequence`` (one row per day of
    the period) and compared with the per-day drop counts.
    """
    checked = drops.join(header_report(drops, specs).select("drop_id", "header_ok"), "drop_id")
    per_day = checked.groupBy("entity", "ds").agg(
        F.count(F.when(F.col("header_ok"), 1)).alias("accepted"),
        F.count(F.when(~F.col("header_ok"), 1)).alias("rejected_drops"))
    period = drops.groupBy("entity").agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    cal = period.select("entity", F.explode(F.sequence("_a", "_b")).alias("missing_day"))
    j = cal.join(per_day, (cal["entity"] == per_day["entity"]) & (cal["missing_day"] == per_day["ds"]), "left")
    return (j.where(F.coalesce("accepted", F.lit(0)) == 0)
            .select(cal["entity"], "missing_day", F.coalesce("rejected_drops", F.lit(0)).cast("bigint")
                    .alias("rejected_drops")))


def registry_check(entity_columns: DataFrame) -> DataFrame:
    """Per entity: column and key counts, duplicate names, position gaps, renames, validity."""
    names = entity_columns.groupBy("entity", "name").agg(F.count(F.lit(1)).alias("_n"))
    dup = names.groupBy("entity").agg(F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_names"))
    g = entity_columns.groupBy("entity").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count(F.when(F.col("primary_key"), 1)).alias("key_columns"),
        F.min("column_pos").alias("_lo"), F.max("column_pos").alias("_hi"),
        F.count_distinct("column_pos").alias("_positions"),
        F.count(F.when(~F.col("source_name").eqNullSafe(F.col("name")), 1)).alias("renamed"))
    j = g.join(dup, "entity")
    gaps = ~((F.col("_lo") == 1) & (F.col("_hi") == F.col("column_count"))
             & (F.col("_positions") == F.col("column_count")))
    return j.select(
        "entity", F.col("column_count").cast("bigint"), F.col("key_columns").cast("bigint"),
        F.col("duplicate_names").cast("bigint"), gaps.alias("position_gaps"), F.col("renamed").cast("bigint"),
        ((F.col("key_columns") == 1) & (F.col("duplicate_names") == 0) & ~gaps).alias("valid"))


def declaration_review(lines: DataFrame, entity_columns: DataFrame, entity: str, share: int = 95) -> DataFrame:
    """What the delivered values of each declared column look like, beside what the registry says.

    ``found_type`` is ``date`` or ``float`` if at least ``share`` percent of the values
    are written so (outer spaces aside), else ``str``; ``misfits`` counts the
    others. A column is ``identifying`` if on every day at least ``share`` percent of
    the lines have a value in it that no different line of the day has. Both
    are null where there is nothing to judge by.

    Equal lines are merged first and then equal values, so that each value is
    judged once a day, and a value or null that most lines share is no burden.
    """
    names = [r["source_name"] for r in entity_columns.where(F.col("entity") == entity).select("source_name").distinct().collect()]
    names = sorted(set(names) & set(lines.columns))
    different = lines.groupBy("ds", *[F.col(f"`{c}`") for c in names]).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(*[F.struct(F.lit(c).alias("source_name"), F.col(f"`{c}`").alias("value")) for c in names])
    values = (different.select("ds", "_n", F.inline(pairs)).groupBy("ds", "source_name", "value")
              .agg(F.count(F.lit(1)).alias("_lines"), F.sum("_n").alias("_n")))
    text = F.trim("value")
    is_date = typed_column(text, "date").isNotNull()
    is_float = text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    given = F.col("value").isNotNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    daily = values.groupBy("ds", "source_name").agg(
        total(given).alias("given"), total(is_date).alias("dates"), total(is_float).alias("floats"),
        (total(given & (F.col("_lines") == 1)) * 100 >= F.sum("_n") * share).alias("identifying"))
    found = daily.groupBy("source_name").agg(*[F.sum(c).alias(c) for c in ("given", "dates", "floats")], F.min("identifying").alias("identifying"))
    fits = lambda c: F.col(c) * 100 >= F.col("given") * share
    kind = F.when(F.col("given") > 0, F.when(fits("dates"), "date").when(fits("floats"), "float").otherwise("str"))
    misfits = F.when(kind == "date", F.col("given") - F.col("dates")).when(kind == "float", F.col("given") - F.col("floats")).otherwise(0)
    return entity_columns.where(F.col("entity") == entity).join(found, "source_name", "left").select(
        "entity", F.col("name").alias("column_name"), "declared_type", kind.alias("found_type"), misfits.cast("bigint").alias("misfits"),
        "primary_key", "identifying")


def column_profile(lines: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per day and business column: lines, nulls, blanks, distinct texts, longest text.

    The lines are unpivoted to ``(ds, column_name, value)``; exact distinct
    counts are planned by Spark as an aggregate on ``(ds, column, value)``
    followed by a count per ``(ds, column)``, both combining map-side.
    """
    pairs = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.col(c.source_name).alias("value"))
                      for c in spec.columns])
    dealt = lines.select("ds", *spec.source_names).repartition("ds", *spec.source_names)
    long = dealt.select("ds", F.inline(pairs))
    blank = F.col("value").isNotNull() & F.col("value").rlike(r"^\s*$")
    return long.groupBy("ds", "column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(blank, 1)).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def drop_quality(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per delivered drop of the entity: line, null-key, bad-value, repeat and conflict counts.

    Lines collapse to distinct raw tuples per drop first (combining map-side),
    then to keys per drop, then to drops; each step shrinks the data.
    """
    key = spec.column(spec.key).source_name
    raw = [c.source_name for c in spec.columns]
    bad = F.lit(False)
    for c in spec.columns:
        if c.lake_type != "string":
            text = F.col(c.source_name)
            bad = bad | fails_to_type(text, typed_column(text, c.lake_type))
    flagged = lines.select("drop_id", *raw, bad.alias("_bad"))
    tuples = flagged.groupBy("drop_id", *raw).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("_bad").cast("int")).alias("_bad"))
    keys = tuples.groupBy("drop_id", key).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("_bad") * F.col("_n")).alias("_bad"))
    per_drop = keys.groupBy("drop_id").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum("_bad").alias("bad_values"),
        F.sum("_versions").alias("_tuples"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), 1)).alias("conflicting_keys"))
    own = drops.where(F.col("entity") == F.lit(spec.name))
    header = header_report(own, {spec.name: spec}).select("drop_id", F.col("header_ok").alias("accepted"))
    j = own.join(header, "drop_id").join(per_drop, "drop_id", "left")
    zero = F.lit(0)
    return j.select(
        "drop_id", "entity", "ds", "accepted",
        F.coalesce("lines", zero).cast("bigint").alias("lines"),
        F.coalesce("null_keys", zero).cast("bigint").alias("null_keys"),
        F.coalesce("bad_values", zero).cast("bigint").alias("bad_values"),
        (F.coalesce("lines", zero) - F.coalesce("_tuples", zero)).cast("bigint").alias("repeated_lines"),
        F.coalesce("conflicting_keys", zero).cast("bigint").alias("conflicting_keys"))


def day_completeness(lines: DataFrame, drops: DataFrame, controls: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per extract day of an entity: whether every announced file arrived whole.

    A day expects the files delivered for it and those that their control
    records announce. A file is missing if no accepted drop brought it, and
    truncated if each that did has fewer lines or bytes than were sent. Only
    the count of lines per drop is taken from the lines.
    """
    mine = drops.where(F.col("entity") == spec.name).withColumn(
        "_accepted", F.coalesce(header_ok(spec), F.lit(False)))
    received = lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("_lines"))
    checked = (controls.join(mine.select("drop_id").distinct(), "drop_id", "left_semi").join(received, "drop_id", "left"))
    short = ((F.col("sent_lines") > F.coalesce("_lines", F.lit(0))) | (F.col("sent_bytes") > F.col("received_bytes")))
    cut = checked.groupBy("drop_id").agg(F.max(F.coalesce(short, F.lit(False))).alias("_cut"))
    delivered = mine.join(cut, "drop_id", "left").select(
        "ds", F.col("file_name").alias("_file"), "_accepted",
        (F.col("_accepted") & ~F.coalesce("_cut", F.lit(False))).alias("_whole"))
    announced = (mine.select("drop_id", "ds").join(controls, "drop_id")
                 .select("ds", F.explode("export_files").alias("_file"))
                 .select("ds", "_file", F.lit(False).alias("_accepted"), F.lit(False).alias("_whole")))
    files = delivered.unionByName(announced).groupBy("ds", "_file").agg(
        F.max("_accepted").alias("_accepted"), F.max("_whole").alias("_whole"))
    # collect_list skips nulls; a day has as many names as files
    names = lambda condition: F.sort_array(F.collect_list(F.when(condition, F.col("_file"))))
    return (files.groupBy("ds").agg(
        F.count("_file").alias("expected_files"), names(~F.col("_accepted")).alias("missing_files"),
        names(F.col("_accepted") & ~F.col("_whole")).alias("truncated_files"))
        .select(F.lit(spec.name).alias("entity"), "*",
                ((F.size("missing_files") == 0) & (F.size("truncated_files") == 0)).alias("complete")))
