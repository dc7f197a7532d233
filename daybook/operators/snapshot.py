"""Clean daily snapshots from delivered lines.

Per extract day, valid typed lines with identical values count once, and a key
delivered with two or more different versions is left out that day. Both are
decided by one aggregate per ``(ds, key)``: the smallest and largest version
of the key's values. They are equal exactly when all lines agree. The
aggregate combines map-side, so repeated lines collapse before the shuffle
and a key delivered many times does not load one task with all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.hashing import values_digest
from daybook.sources.extracts import lines_of_accepted_drops, typed_lines
from daybook.spec import EntitySpec


#: Parts that the rows of a day are dealt into before they are written, each of them a file or more.
DAY_SHARES = 8


def key_versions(valid_lines: DataFrame, spec: EntitySpec, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(ds, key)``, and any columns in ``by``: line count, smallest and largest version, conflict flag."""
    version = F.struct(*spec.value_columns)
    return (
        valid_lines.groupBy(*by, "ds", spec.key)
        .agg(F.count(F.lit(1)).alias("lines"), F.min(version).alias("lo"), F.max(version).alias("hi"))
        .withColumn("conflicting", ~F.col("lo").eqNullSafe(F.col("hi")))
    )


def clean_snapshot(valid_lines: DataFrame, spec: EntitySpec, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(key, ds)`` whose lines all agree; columns in declared order, then ``ds``."""
    v = key_versions(valid_lines, spec, by).where(~F.col("conflicting"))
    return v.select(
        *by,
        *[F.col(spec.key) if c == spec.key else F.col(f"lo.{c}").alias(c) for c in spec.business_columns],
        "ds",
    )


def build_snapshot(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Typed, de-duplicated full snapshot per extract day of an entity.

    Lines are dealt out by key before anything is computed. The aggregate per
    day and key, and later steps per key such as the change log, keep that
    partitioning, so this is the only shuffle of the lines.
    """
    key = spec.column(spec.key).source_name
    lines = lines_of_accepted_drops(lines, drops, spec).where(F.col(key).isNotNull()).repartition(key)
    typed = typed_lines(lines, spec)
    return clean_snapshot(typed.where("valid"), spec)


def snapshot_by_day(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """The rows of :func:`build_snapshot`, dealt out by day and share of the keys.

    So they can be written to one folder per day without another shuffle.
    """
    return _clean_by_day(_valid_lines(lines, drops, spec), spec)


def _valid_lines(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    return typed_lines(lines_of_accepted_drops(lines, drops, spec), spec).where("valid").select(*spec.business_columns, "ds")


def _clean_by_day(valid_lines: DataFrame, spec: EntitySpec) -> DataFrame:
    shares = valid_lines.withColumn("_share", F.pmod(F.xxhash64(spec.key), F.lit(DAY_SHARES))).repartition("ds", "_share")
    return clean_snapshot(shares, spec, ("_share",)).drop("_share")


def repeated_keys(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys with two or more valid lines on a day, and whether these lines differ (``conflicting``).

    Lines meet by day and key with a digest of their values, not the values.
    """
    digests = _valid_lines(lines, drops, spec).select("ds", spec.key, values_digest(spec.value_columns).alias("_values"))
    per_key = digests.groupBy("ds", spec.key).agg(
        F.count(F.lit(1)).alias("lines"), F.min("_values").alias("lo"), F.max("_values").alias("hi"))
    return per_key.where(F.col("lines") > 1).select("ds", spec.key, (F.col("lo") != F.col("hi")).alias("conflicting"))


def snapshot_in_place(lines: DataFrame, drops: DataFrame, spec: EntitySpec, repeated: DataFrame) -> DataFrame:
    """The rows of :func:`build_snapshot`, given the :func:`repeated_keys` of the lines.

    A line whose key comes once that day is taken from where it lies. Only the
    others are brought together, so that each key gets one row.
    """
    valid = _valid_lines(lines, drops, spec)
    once = valid.join(repeated, ["ds", spec.key], "left_anti")
    agreeing = valid.join(repeated.where(~F.col("conflicting")), ["ds", spec.key], "left_semi")
    return once.select(*spec.business_columns, "ds").unionByName(_clean_by_day(agreeing, spec))


def duplicate_keys(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys delivered on two or more valid lines of one day.

    ``versions`` counts distinct typed tuples (nulls equal); a key is
    conflicting when there is more than one, and it is then left out of that
    day's snapshot. Two aggregates: lines per version (combining map-side),
    then versions per key on the same partitioning.
    """
    typed = typed_lines(lines_of_accepted_drops(lines, drops, spec), spec).where("valid")
    per_version = typed.groupBy("ds", spec.key, *spec.value_columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy("ds", spec.key).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("lines") >= 2).select(
        "ds", spec.key, "lines", "versions", (F.col("versions") > 1).alias("conflicting"))


def line_quarantine(lines: DataFrame, drops: DataFrame, spec: EntitySpec, repeated: DataFrame | None = None) -> DataFrame:
    """Every delivered line that does not reach the clean snapshot, with the first reason.

    Reasons in order: ``bad_header`` (its drop is not accepted), ``malformed``
    (a record of a file with too few or too many fields), ``null_key``,
    ``bad_<column>`` for each typed column in declared order, and
    ``conflicting_key``. Identical repeats of a valid line are not set aside.
    ``repeated`` are the :func:`repeated_keys` of the lines, if they are known already.
    """
    from daybook.sources.extracts import accepted_drops

    accepted = accepted_drops(drops, spec).select("drop_id", F.lit(True).alias("_accepted"))
    typed = typed_lines(lines, spec).join(F.broadcast(accepted), "drop_id", "left")
    typed = typed.withColumn("_accepted", F.coalesce("_accepted", F.lit(False)))
    repeated = repeated_keys(lines, drops, spec) if repeated is None else repeated
    conflicts = repeated.where("conflicting").select("ds", spec.key, F.lit(True).alias("_conflicting"))
    flagged = typed.join(conflicts, ["ds", spec.key], "left")
    reason = F.when(~F.col("_accepted"), F.lit("bad_header"))
    if "malformed" in typed.columns:
        reason = reason.when(F.col("malformed"), F.lit("malformed"))
    reason = reason.when(F.col(spec.key).isNull(), F.lit("null_key"))
    for c in spec.columns:
        if c.lake_type != "string":
            reason = reason.when(F.array_contains("bad_columns", c.name), F.lit(f"bad_{c.name}"))
    reason = reason.when(F.col("_conflicting"), F.lit("conflicting_key"))
    key_text = F.col(spec.key)
    return (flagged.select("drop_id", "line_no", "ds", key_text.alias(spec.key), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
