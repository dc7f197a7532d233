"""The HR lake's jobs, each runnable as a function of ``(spark, tables_dir)``.

Every call writes a fresh lake below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and returns what the job wrote, read back from
storage. Library users call the underlying plans with their own
:class:`~daybook.sources.lake.Lake` instead.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.hashing import values_digest
from daybook.hr.tables import HrTables
from daybook.operators import history as H
from daybook.operators.changes import ds_text
from daybook.operators.history import only_whole_days_delete, snapshot_days
from daybook.operators.changes import preview
from daybook.operators.privacy import pseudonymize
from daybook.operators.quality import day_completeness
from daybook.operators.snapshot import line_quarantine
from daybook.plans import ingest as I
from daybook.plans import maintenance as M
from daybook.plans.costs import update_costs
from daybook.plans.overruns import overrun_periods
from daybook.session import new_work_dir
from daybook.sources.csvfiles import read_landing_csv, write_landing_csv
from daybook.sources.lake import Lake

#: Spark hides the values of settings whose names hold "secret".
PSEUDONYM_KEY_CONF = "spark.daybook.pseudonymize.secret"


def _setup(spark: SparkSession, tables_dir: str) -> tuple[HrTables, Lake]:
    return HrTables(spark, tables_dir), Lake(spark, new_work_dir(spark, "lake"))


def _backfill(t: HrTables, lake: Lake, spec) -> DataFrame:
    return I.backfill_to_lake(lake, t.snapshot(spec), t.days(spec), spec)


# ---------------------------------------------------------------- backfill
def employee_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole employee change log in one pass and write it by day."""
    t, lake = _setup(spark, tables_dir)
    return _backfill(t, lake, t.employee)


def department_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole department change log in one pass and write it by day."""
    t, lake = _setup(spark, tables_dir)
    return _backfill(t, lake, t.department)


def employee_log_without_false_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the employee log so that a half-delivered day adds and updates, but deletes nobody."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    whole = day_completeness(t.lines(spec), t.drops, t.table("drop_controls"), spec).where("complete")
    return I.backfill_to_lake(lake, t.snapshot(spec), only_whole_days_delete(t.days(spec), whole), spec)


# ---------------------------------------------------------------- daily jobs
def _landing_to_bronze(spark, tables_dir, entity, day=None):
    t, lake = _setup(spark, tables_dir)
    spec = t.spec(entity)
    d = day if day is not None else t.newest_day(spec)
    return I.landing_to_bronze(lake, t.lines(spec), t.drops, spec, d)


def employee_landing_to_bronze(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Load one day's employee extract (default: the newest) into bronze."""
    return _landing_to_bronze(spark, tables_dir, "employee", day)


def department_landing_to_bronze(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Load one day's department extract (default: the newest) into bronze."""
    return _landing_to_bronze(spark, tables_dir, "department", day)


def _line_quarantine(spark, tables_dir, entity):
    t, lake = _setup(spark, tables_dir)
    spec = t.spec(entity)
    rows = line_quarantine(t.lines(spec), t.drops, spec)
    lake.write_quarantine_days(rows, spec)
    return lake.read_quarantine(spec, rows.schema)


def employee_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the employee lines that do not reach the snapshot next to bronze, with the first reason."""
    return _line_quarantine(spark, tables_dir, "employee")


def department_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the department lines that do not reach the snapshot next to bronze, with the first reason."""
    return _line_quarantine(spark, tables_dir, "department")


def _bronze_to_silver(spark, tables_dir, entity, day=None):
    """Land the snapshots up to ``day`` in bronze, log the days before it, then run the daily job."""
    t, lake = _setup(spark, tables_dir)
    spec = t.spec(entity)
    d = day if day is not None else t.newest_day(spec)
    upto = [x for x in t.snapshot_day_list(spec) if x <= _as_date(d)]
    bronze = I.snapshots_to_bronze(lake, t.snapshot_by_day(spec, upto=d), spec, upto, by_day=True)
    earlier = t.accepted(spec).where(F.col("ds") < F.lit(d))
    if len(upto) > 1:
        snap = I.bronze_as_snapshot(bronze, spec).where(F.col("ds") < F.lit(d))
        I.backfill_to_lake(lake, snap, snapshot_days(earlier), spec)
    return I.bronze_to_silver(lake, spec, d)


def employee_bronze_to_silver(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The day's employee changes against the log of the days before it."""
    return _bronze_to_silver(spark, tables_dir, "employee", day)


def department_bronze_to_silver(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The day's department changes against the log of the days before it."""
    return _bronze_to_silver(spark, tables_dir, "department", day)


def load_day_by_day(t: HrTables, lake: Lake, spec) -> DataFrame:
    """Run landing-to-bronze and bronze-to-silver for every snapshot day in ds order."""
    for d in t.snapshot_day_list(spec):
        I.landing_to_bronze(lake, t.lines(spec), t.drops, spec, d)
        I.bronze_to_silver(lake, spec, d)
    return lake.read_history(spec)


def employee_late_day_rebuild(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Restate the employee log from a day whose extract landed after later days were loaded.

    The log first holds all earlier days, and the later ones whose accepted
    drops landed before that day's; then it is restated from that day on.
    """
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    d = day if day is not None else t.late_day(spec)
    if d is None:
        d = t.newest_day(spec)
    accepted = t.accepted(spec)
    landed = accepted.where(F.col("ds") == F.lit(d)).agg(F.min("landed_at")).first()[0]
    before = accepted.where((F.col("ds") < F.lit(d)) | ((F.col("landed_at") < F.lit(landed)) & (F.col("ds") > F.lit(d))))
    snap = t.snapshot(spec)
    if before.limit(1).count():
        known = before.select("ds").distinct()
        I.backfill_to_lake(lake, snap.join(known, "ds", "left_semi"), snapshot_days(before), spec)
    return I.rebuild_history_from(lake, snap, accepted, spec, d)


# ---------------------------------------------------------------- gold
def department_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the salary-against-budget report as of the newest day of either log."""
    from daybook.plans.gold import publish_department_stats

    t, lake = _setup(spark, tables_dir)
    e, d = t.employee, t.department
    return publish_department_stats(lake, t.log(e), t.log(d), e, d, t.newest_day_any())


def payroll_cost_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running salary costs per department and day, stored and kept up to date as extracts arrive.

    The logs first lack the newest day, and the employee log also the first
    day that landed late. Both are then loaded, and the stored totals follow.
    """
    t, lake = _setup(spark, tables_dir)
    newest, late = t.newest_day_any(), t.late_day(t.employee)
    early = {s.name: [d for d in t.snapshot_day_list(s) if d != newest and (s.name != t.employee.name or d != late)] for s in (t.employee, t.department)}
    for spec in (t.employee, t.department):
        accepted = t.accepted(spec).where(F.col("ds").isin(early[spec.name]))
        I.backfill_to_lake(lake, t.snapshot(spec).where(F.col("ds").isin(early[spec.name])), snapshot_days(accepted), spec)
    update_costs(lake, t.employee, t.department)
    if late is not None and late != newest:
        I.rebuild_history_from(lake, t.snapshot(t.employee, before=newest), t.accepted(t.employee).where(F.col("ds") < F.lit(newest)), t.employee, late)
        update_costs(lake, t.employee, t.department, late)
    for spec in (t.employee, t.department):
        if newest in t.snapshot_day_list(spec):
            I.landing_to_bronze(lake, t.lines(spec), t.drops, spec, newest)
            I.bronze_to_silver(lake, spec, newest)
    return update_costs(lake, t.employee, t.department)


# ---------------------------------------------------------------- maintenance
def compact_employee_log(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Write the log, then fold all history up to a cutoff (default: mid-period) into one partition."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    c = cutoff if cutoff is not None else t.middle_snapshot_day(spec)
    _backfill(t, lake, spec)
    return M.compact_log(lake, spec, c)


def erase_departed_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log, then strip personal data from every row of departed employees."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    _backfill(t, lake, spec)
    return M.erase_departed_pii(lake, spec)


def erase_departed_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, then strip personal data of people who left from all of its snapshots."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    I.snapshots_to_bronze(lake, t.snapshot_by_day(spec), spec, t.snapshot_day_list(spec), by_day=True)
    return M.erase_departed_from_bronze(lake, spec)


def budget_overrun_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both change logs, offer them as SQL views, and report from these when salaries exceeded budgets."""
    t, lake = _setup(spark, tables_dir)
    for spec in (t.employee, t.department):
        _backfill(t, lake, spec)
    lake.register_views([t.employee, t.department])
    days = t.snapshot_day_list(t.employee) + t.snapshot_day_list(t.department)
    return overrun_periods(spark, min(days), max(days))


def materialize_employee_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log, then merge it day by day into the stored current employee table."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    _backfill(t, lake, spec)
    return M.materialize_current(lake, spec, t.snapshot_day_list(spec))


# ---------------------------------------------------------------- exports and views
def employee_export_landing_csv(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Export a day's clean employee snapshot as a headed CSV extract and read it back typed."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    d = day if day is not None else t.newest_day(spec)
    path = lake.landing_dir(spec, d)
    write_landing_csv(t.snapshot(spec).where(F.col("ds") == F.lit(d)), spec, path)
    return read_landing_csv(spark, path, spec)


def _pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        key = os.urandom(32).hex()
        spark.conf.set(PSEUDONYM_KEY_CONF, key)
    return key.encode("utf-8")


def pii_pseudonymized_snapshot(spark: SparkSession, tables_dir: str, day=None, secret: bytes | None = None
                               ) -> DataFrame:
    """A day's employee snapshot with personal columns replaced by keyed tokens.

    The key is ``secret``, else the session setting
    ``spark.daybook.pseudonymize.secret``; when neither is given a random key is
    created and kept in the session, so tokens are stable within it.
    """
    t = HrTables(spark, tables_dir)
    spec = t.employee
    d = day if day is not None else t.newest_day(spec)
    snap = t.snapshot(spec).where(F.col("ds") == F.lit(d)).select(*spec.business_columns)
    return pseudonymize(snap, spec, secret if secret is not None else _pseudonym_key(spark))


def preview_employee_snapshot(spark: SparkSession, tables_dir: str, day=None, n: int = 20) -> DataFrame:
    """The first ``n`` rows by key of a day's bronze snapshot; run only on request."""
    bronze = employee_landing_to_bronze(spark, tables_dir, day)
    return preview(bronze, n, "employee_id")


# ---------------------------------------------------------------- checks
def log_minimality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate key-days, no-op updates and orphan tombstones in the written employee log."""
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    return H.minimality_report(_backfill(t, lake, spec), spec)


def reconcile_log(log: DataFrame, snapshot: DataFrame, days: DataFrame, spec) -> DataFrame:
    """Per snapshot day: the state rebuilt from ``log`` against that day's snapshot.

    Rows meet by key and day with a digest of their values, not the values.
    """
    states = H.states_by_day(log.withColumn("_values", values_digest(spec.value_columns)), days, spec)
    s = snapshot.select(F.col(spec.key).alias("s_key"), values_digest(spec.value_columns).alias("s_values"),
                        F.col("ds").alias("s_day"), F.lit(True).alias("_in_s"))
    r = states.select(F.col(spec.key).alias("r_key"), F.col("_values").alias("r_values"), F.col("as_of").alias("_day"),
                      F.lit(True).alias("_in_r"))
    j = s.join(r, (F.col("s_key") == F.col("r_key")) & (F.col("s_day") == F.col("_day")), "full_outer")
    differ = F.col("s_values") != F.col("r_values")
    day = F.coalesce("s_day", "_day")
    counts = j.groupBy(day.alias("ds")).agg(
        F.count("_in_s").alias("snapshot_rows"), F.count("_in_r").alias("state_rows"),
        F.count(F.when(F.col("_in_r").isNull(), 1)).alias("missing_keys"),
        F.count(F.when(F.col("_in_s").isNull(), 1)).alias("extra_keys"),
        F.count(F.when(F.col("_in_s").isNotNull() & F.col("_in_r").isNotNull() & differ, 1))
        .alias("differing_keys"))
    out = days.select("ds").join(counts, "ds", "left")
    z = F.lit(0)
    return out.select("ds", *[F.coalesce(c, z).cast("bigint").alias(c) for c in
                              ("snapshot_rows", "state_rows", "missing_keys", "extra_keys", "differing_keys")])


def replay_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every employee snapshot in bronze, log them, and check each day against the log.

    The snapshots are computed once and read back from bronze for both the
    log and the comparison.
    """
    t, lake = _setup(spark, tables_dir)
    spec = t.employee
    day_list = t.snapshot_day_list(spec)
    bronze = I.bronze_as_snapshot(I.snapshots_to_bronze(lake, t.snapshot_by_day(spec), spec, day_list, by_day=True), spec)
    days = t.days(spec)
    log = I.backfill_to_lake(lake, bronze, days, spec)
    return reconcile_log(log, bronze, days, spec)


def compare_logs(reference: DataFrame, other: DataFrame, method: str, spec) -> DataFrame:
    """Rows of ``other``, and rows missing from or extra to ``reference``, compared on all columns.

    Both logs are tagged and counted per distinct row in one aggregate, so
    repeated rows count as often as they occur on each side.
    """
    cols = spec.log_columns
    tagged = reference.select(*cols, F.lit(1).alias("_r"), F.lit(0).alias("_o")).unionByName(
        other.select(*cols, F.lit(0).alias("_r"), F.lit(1).alias("_o")))
    per_row = tagged.groupBy(*cols).agg(F.sum("_r").alias("_r"), F.sum("_o").alias("_o"))
    return per_row.agg(
        F.sum("_o").cast("bigint").alias("log_rows"),
        F.sum(F.greatest(F.col("_r") - F.col("_o"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("_o") - F.col("_r"), F.lit(0))).cast("bigint").alias("extra_rows"),
    ).select(F.lit(method).alias("method"), F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
             F.coalesce("missing_rows", F.lit(0)).alias("missing_rows"),
             F.coalesce("extra_rows", F.lit(0)).alias("extra_rows"))


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(ds_text(value))
