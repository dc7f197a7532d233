"""Change data capture from full snapshots.

The change log holds one row per key per day on which the key changed:

* insert    - new values, ``ds_first = ds``, ``ds_deleted`` null;
* update    - new values, ``ds_first`` carried over from the live row;
* tombstone - the last live values, ``ds_deleted = ds``.

A tombstone keeps the last values, personal data included: deletion in the
log is not erasure (see :mod:`daybook.operators.privacy`).

The current state is the newest log row per key unless that row is a
tombstone. Changes are detected by comparing values null-safely, never by
``row_hash`` alone, because the hash skips nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.compare import rows_differ
from daybook.functions.hashing import row_hash
from daybook.spec import EntitySpec


def ds_text(day) -> str:
    """A day as the ``yyyy-MM-dd`` text used by the audit columns."""
    if isinstance(day, str):
        return dt.date.fromisoformat(day).isoformat()
    if isinstance(day, dt.datetime):
        return day.date().isoformat()
    return day.isoformat()


def change_kind(prefix: str | None = None) -> Column:
    """'delete' for a tombstone, 'insert' when ds_first = ds, else 'update'."""
    p = (prefix + ".") if prefix else ""
    return (F.when(F.col(p + "ds_deleted").isNotNull(), F.lit("delete"))
            .when(F.col(p + "ds_first") == F.col(p + "ds"), F.lit("insert"))
            .otherwise(F.lit("update")))


def stamp_snapshot(snapshot: DataFrame, spec: EntitySpec, ds=None) -> DataFrame:
    """Add ``row_hash``, ``ds_first = ds``, a null ``ds_deleted`` and ``ds``.

    With ``ds`` given, every row is stamped with that day; otherwise each row's
    own ``ds`` date column is used, so many days can be stamped at once.
    """
    day = F.lit(ds_text(ds)) if ds is not None else F.date_format("ds", "yyyy-MM-dd")
    return snapshot.select(
        *spec.business_columns,
        row_hash(spec).alias("row_hash"),
        day.alias("ds_first"),
        F.lit(None).cast("string").alias("ds_deleted"),
        day.alias("ds"),
    )


def project_entity(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keep exactly the declared columns followed by the audit columns."""
    return df.select(*spec.log_columns)


def live_rows(df: DataFrame) -> DataFrame:
    """Drop tombstones. Apply after :func:`latest_per_key`, or deleted keys come back."""
    return df.where(F.col("ds_deleted").isNull())


def to_tombstones(df: DataFrame, ds) -> DataFrame:
    day = F.lit(ds_text(ds))
    return df.withColumns({"ds_deleted": day, "ds": day})


def latest_per_key(log: DataFrame, key: str, order_col: str = "ds") -> DataFrame:
    """Rows ranked first by ``order_col`` descending within each key; ties all stay.

    Spark plans the rank-equals-one filter as a group limit before and after
    the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return log.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given so the preview is repeatable.

    Ordered previews use Spark's top-k (each partition keeps its ``n`` best
    rows before they are merged), never a full sort.
    """
    return (df.orderBy(order_by) if order_by else df).limit(n)


def current_state(log: DataFrame, spec: EntitySpec, as_of=None) -> DataFrame:
    """The live table rebuilt from the change log, optionally as of a day."""
    if as_of is not None:
        log = log.where(F.col("ds") <= F.lit(ds_text(as_of)))
    return live_rows(latest_per_key(log, spec.key))


def deleted_rows(current: DataFrame, snapshot: DataFrame, spec: EntitySpec, ds) -> DataFrame:
    """Live keys missing from the snapshot, as tombstones."""
    gone = current.join(snapshot.select(spec.key), spec.key, "left_anti")
    return project_entity(to_tombstones(gone, ds), spec)


def added_rows(current: DataFrame, snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Snapshot keys that are not live: new or returning. Snapshot values, as stamped."""
    return project_entity(snapshot.join(current.select(spec.key), spec.key, "left_anti"), spec)


def modified_rows(current: DataFrame, snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys in both whose values differ (null-safe) and whose snapshot is not older.

    New values and hash, with ``ds_first`` carried from the live row.
    """
    s, c = snapshot.alias("s"), current.alias("c")
    cond = ((F.col(f"s.{spec.key}") == F.col(f"c.{spec.key}"))
            & rows_differ(spec.value_columns, "s", "c")
            & (F.col("s.ds") >= F.col("c.ds")))
    return s.join(c, cond, "inner").select(
        *[F.col(f"s.{x}") for x in spec.business_columns],
        F.col("s.row_hash"), F.col("c.ds_first"), F.col("s.ds_deleted"), F.col("s.ds"),
    )


def union_changes(deleted: DataFrame, added: DataFrame, modified: DataFrame) -> DataFrame:
    """Distinct union of the three change sets."""
    return deleted.unionByName(added).unionByName(modified).distinct()


def snapshot_delta(current: DataFrame, snapshot: DataFrame, spec: EntitySpec, ds) -> DataFrame:
    """The day's changes in one full outer join of live state and stamped snapshot.

    Presence is decided by a marker on each side, never by a payload column
    that may be null. Equal to ``union_changes`` of the three joins above, with
    one scan of each input and a single shuffle on the key.
    """
    day = F.lit(ds_text(ds))
    s = snapshot.select(*[F.col(c).alias("s_" + c) for c in spec.log_columns], F.lit(True).alias("_in_s"))
    c = current.select(*[F.col(x).alias("c_" + x) for x in spec.log_columns], F.lit(True).alias("_in_c"))
    j = s.join(c, F.col("s_" + spec.key) == F.col("c_" + spec.key), "full_outer")
    in_s, in_c = F.col("_in_s").isNotNull(), F.col("_in_c").isNotNull()
    differ = F.lit(False)
    for v in spec.value_columns:
        differ = differ | ~F.col("s_" + v).eqNullSafe(F.col("c_" + v))
    kind = (F.when(in_s & ~in_c, F.lit("insert"))
            .when(~in_s & in_c, F.lit("delete"))
            .when(in_s & in_c & differ & (F.col("s_ds") >= F.col("c_ds")), F.lit("update")))
    j = j.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    take_new = F.col("_kind") != "delete"
    cols = [F.when(take_new, F.col("s_" + x)).otherwise(F.col("c_" + x)).alias(x)
            for x in spec.business_columns + ["row_hash"]]
    return j.select(
        *cols,
        F.when(F.col("_kind") == "insert", F.col("s_ds_first")).otherwise(F.col("c_ds_first")).alias("ds_first"),
        F.when(F.col("_kind") == "delete", day).otherwise(F.lit(None).cast("string")).alias("ds_deleted"),
        day.alias("ds"),
    )
