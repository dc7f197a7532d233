"""The HR snapshot lake's landing tables and the frames derived from them.

The landing zone holds, per entity, every delivered line as text
(``<entity>_lines``), the delivered files (``extract_drops``) and the entity
registry (``entity_columns``). Everything else (snapshots, change logs,
states, reports) is derived from these with Spark.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.changes import current_state, ds_text
from daybook.operators.history import backfill_history, snapshot_days
from daybook.operators.snapshot import build_snapshot, snapshot_by_day
from daybook.session import scalar
from daybook.sources.extracts import accepted_drops
from daybook.spec import HR_LAKE_TYPES, EntitySpec, registry_from_table

EMPLOYEE = "employee"
DEPARTMENT = "department"


class HrTables:
    """Reads the landing tables below ``tables_dir`` and derives the lake's frames."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._days: dict[str, list] = {}

    def table(self, name: str) -> DataFrame:
        """A landing table; the reader (file listing and footer schema) is set up once per name."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.tables_dir}/{name}.parquet")
        return self._tables[name]

    @cached_property
    def registry(self) -> dict[str, EntitySpec]:
        return registry_from_table(self.table("entity_columns"), HR_LAKE_TYPES)

    @property
    def employee(self) -> EntitySpec:
        return self.registry[EMPLOYEE]

    @property
    def department(self) -> EntitySpec:
        return self.registry[DEPARTMENT]

    def spec(self, entity: str) -> EntitySpec:
        return self.registry[entity]

    @property
    def drops(self) -> DataFrame:
        return self.table("extract_drops")

    def lines(self, spec: EntitySpec) -> DataFrame:
        return self.table(f"{spec.name}_lines")

    def accepted(self, spec: EntitySpec) -> DataFrame:
        return accepted_drops(self.drops, spec)

    def snapshot(self, spec: EntitySpec, upto=None, before=None) -> DataFrame:
        """Clean snapshots of every extract day, optionally bounded (the bound reaches the scan)."""
        return build_snapshot(_bounded(self.lines(spec), upto, before), _bounded(self.drops, upto, before), spec)

    def snapshot_by_day(self, spec: EntitySpec, upto=None) -> DataFrame:
        """The same snapshots, lying together by day, to be written to one folder per day."""
        return snapshot_by_day(_bounded(self.lines(spec), upto), _bounded(self.drops, upto), spec)

    def days(self, spec: EntitySpec, upto=None, before=None) -> DataFrame:
        return snapshot_days(_bounded(self.accepted(spec), upto, before))

    def log(self, spec: EntitySpec, upto=None, before=None) -> DataFrame:
        """The change log; bounded to days up to (or before) a day it only reads those snapshots,
        since a log row depends on its own and earlier snapshots only."""
        return backfill_history(self.snapshot(spec, upto, before), self.days(spec, upto, before), spec)

    def state(self, spec: EntitySpec, as_of=None) -> DataFrame:
        return current_state(self.log(spec, upto=as_of), spec)

    # ---- days used as default parameters ---------------------------------
    def snapshot_day_list(self, spec: EntitySpec) -> list[dt.date]:
        """Snapshot days of an entity, ascending (one row per day, read into the driver once)."""
        key = f"days:{spec.name}"
        if key not in self._days:
            rows = self.accepted(spec).select("ds").distinct().collect()
            self._days[key] = sorted(r[0] for r in rows)
        return self._days[key]

    def newest_day(self, spec: EntitySpec) -> dt.date | None:
        days = self.snapshot_day_list(spec)
        return days[-1] if days else None

    def first_day(self, spec: EntitySpec) -> dt.date | None:
        days = self.snapshot_day_list(spec)
        return days[0] if days else None

    def newest_day_any(self) -> dt.date:
        return max(self.newest_day(self.employee), self.newest_day(self.department))

    def middle_day(self, spec: EntitySpec) -> dt.date:
        """The calendar day halfway through the entity's snapshot period."""
        a, b = self.first_day(spec), self.newest_day(spec)
        return a + dt.timedelta(days=(b - a).days // 2)

    def middle_snapshot_day(self, spec: EntitySpec) -> dt.date:
        """The latest snapshot day on or before the middle of the period."""
        m = self.middle_day(spec)
        return max(d for d in self.snapshot_day_list(spec) if d <= m)

    def late_day(self, spec: EntitySpec) -> dt.date | None:
        """The earliest snapshot day whose accepted drop landed after a later day's drop."""
        from daybook.operators.quality import out_of_order_drops
        late = out_of_order_drops(self.accepted(spec))
        return scalar(late.agg(F.min("ds")))


def _bounded(df: DataFrame, upto=None, before=None) -> DataFrame:
    if upto is not None:
        df = df.where(F.col("ds") <= F.lit(ds_text(upto)).cast("date"))
    if before is not None:
        df = df.where(F.col("ds") < F.lit(ds_text(before)).cast("date"))
    return df
