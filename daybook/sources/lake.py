"""Lake layout and the readers and writers of its layers.

Paths below a root URI (any Hadoop-compatible file system)::

    landing/app=<application>/entity=<entity>/ds=YYYY-MM-DD/<file>
    bronze/domain=<domain>/entity=<entity>/year=YYYY/month=MM/day=DD/
    bronze/domain=<domain>/quarantine=<entity>/year=YYYY/month=MM/day=DD/
    silver/domain=<domain>/entity=<entity>/year=YYYY/month=MM/day=DD/
    gold/domain=<domain>/product=<product>/

Day directories are always zero-padded. A day is written by overwriting its
own directory, so reruns replace exactly that day, and an empty day still
leaves a Parquet file carrying the schema. Writes are not atomic: one writer
per entity is assumed, and a day is rerun after a crash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.changes import ds_text
from daybook.session import checkpoint_root
from daybook.spec import EntitySpec

_PARTS = ("year", "month", "day")

#: Codec of stored lines and day partitions, whatever the session's default; texts take much less room than with Spark's own.
STORED_CODEC = "zstd"


def day_suffix(day) -> str:
    d = dt.date.fromisoformat(ds_text(day))
    return f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


class Lake:
    """A root URI and the layout of the four layers below it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths -----------------------------------------------------------
    def landing_dir(self, spec: EntitySpec, day=None) -> str:
        base = f"{self.root}/landing/app={spec.application}/entity={spec.name}"
        return base if day is None else f"{base}/ds={ds_text(day)}"

    def bronze_dir(self, spec: EntitySpec, day=None) -> str:
        base = f"{self.root}/bronze/domain={spec.domain}/entity={spec.name}"
        return base if day is None else f"{base}/{day_suffix(day)}"

    def quarantine_dir(self, spec: EntitySpec, day=None) -> str:
        base = f"{self.root}/bronze/domain={spec.domain}/quarantine={spec.name}"
        return base if day is None else f"{base}/{day_suffix(day)}"

    def silver_dir(self, spec: EntitySpec, day=None) -> str:
        base = f"{self.root}/silver/domain={spec.domain}/entity={spec.name}"
        return base if day is None else f"{base}/{day_suffix(day)}"

    def gold_dir(self, domain: str, product: str) -> str:
        return f"{self.root}/gold/domain={domain}/product={product}"

    # ---- file system -----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def written_as(self, path: str) -> str:
        """The names of the data files directly under ``path``; every write gives new ones."""
        fs, p = self._fs(path)
        return " ".join(sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getLen())) if fs.exists(p) else ""

    def make_dir(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def days_in(self, base: str) -> list[dt.date]:
        """Days with a data file in their ``year=/month=/day=`` directory under ``base`` (a listing, no scan)."""
        fs, p = self._fs(base)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        files = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base + "/year=*/month=*/day=*/part-*"))
        folders = {st.getPath().getParent().toString() for st in files or []}
        parts = (dict(x.split("=", 1) for x in folder.split("/")[-3:]) for folder in folders)
        return sorted(dt.date(int(p["year"]), int(p["month"]), int(p["day"])) for p in parts)

    # ---- readers and writers ---------------------------------------------
    def write_day(self, df: DataFrame, path: str) -> None:
        """Replace one day directory; files are sized by adaptive rebalancing."""
        df.hint("rebalance").write.mode("overwrite").option("compression", STORED_CODEC).parquet(path)

    def write_empty_day(self, schema, path: str) -> None:
        """Reset one day directory to a single empty file carrying the schema."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def write_no_day(self, schema, path: str) -> None:
        """Leave one day directory without any data file: it no longer counts as a day."""
        self.spark.createDataFrame([], schema).write.partitionBy(schema.fieldNames()[0]).mode("overwrite").parquet(path)

    def read_days(self, base: str, schema, before=None, since=None, upto=None) -> DataFrame:
        """Read day partitions under ``base`` as one table, optionally bounded.

        Bounds are on the partition columns, so they prune directories. A
        missing ``base`` means no days yet and gives an empty typed table.
        """
        if not self.exists(base) or not self.days_in(base):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", base).schema(_with_parts(schema)).parquet(base)
        day = F.make_date("year", "month", "day")
        if before is not None:
            df = df.where(day < F.lit(ds_text(before)).cast("date"))
        if since is not None:
            df = df.where(day >= F.lit(ds_text(since)).cast("date"))
        if upto is not None:
            df = df.where(day <= F.lit(ds_text(upto)).cast("date"))
        return df.drop(*_PARTS)

    def rewrite_days(self, base: str, schema, affected, change, by_day: bool = False) -> list[dt.date]:
        """Rewrite, in place, the day partitions under ``base`` that hold a row chosen by ``affected``.

        ``affected`` filters the table to the rows that need a change, and
        ``change`` gives the new contents of the partitions concerned; it must
        keep the columns. Only those partitions are read in full and replaced, as a
        checkpoint in the shared folder, so that nothing is overwritten while it
        is being read. With ``by_day``, ``change`` leaves the rows in the order of the
        files, where they lie together by day, and they are written as they are.
        Returns their days.
        """
        if not self.exists(base) or not self.days_in(base):
            return []
        table = self.spark.read.option("basePath", base).schema(_with_parts(schema)).parquet(base)
        table = table.withColumn("_day", F.make_date(*_PARTS)).drop(*_PARTS)
        days = sorted(r["_day"] for r in affected(table).select("_day").distinct().collect())
        if not days:
            return []
        checkpoint_root(self.spark)
        rows = change(table.where(F.col("_day").isin(days))).checkpoint()
        parts = rows.withColumns({p: F.date_format("_day", f) for p, f in zip(_PARTS, ("yyyy", "MM", "dd"))}).drop("_day")
        ((parts if by_day else _rebalanced(parts)).write.partitionBy(*_PARTS).mode("overwrite").option("compression", STORED_CODEC)
         .option("partitionOverwriteMode", "dynamic").parquet(base))
        return days

    # bronze
    def write_bronze(self, stamped: DataFrame, spec: EntitySpec, day) -> None:
        self.write_day(stamped.select(*spec.log_columns), self.bronze_dir(spec, day))

    def read_bronze(self, spec: EntitySpec, day) -> DataFrame:
        return self.spark.read.schema(spec.log_schema).parquet(self.bronze_dir(spec, day))

    def read_bronze_days(self, spec: EntitySpec, since=None, upto=None) -> DataFrame:
        return self.read_days(self.bronze_dir(spec), spec.log_schema, since=since, upto=upto)

    # silver
    def write_silver(self, delta: DataFrame, spec: EntitySpec, day) -> None:
        self.write_day(delta.select(*spec.log_columns), self.silver_dir(spec, day))

    def read_history(self, spec: EntitySpec, before=None, since=None, upto=None) -> DataFrame:
        """All days of an entity's change log as one table."""
        return self.read_days(self.silver_dir(spec), spec.log_schema, before=before, since=since, upto=upto)

    def write_days(self, rows: DataFrame, base: str, schema, days, keep_new_empty: bool = True, by_day: bool = False) -> None:
        """Replace the given day partitions under ``base`` with ``rows`` (which carry ``ds``).

        Days with rows are replaced by one dynamic-overwrite write; listed days
        left without rows are reset to an empty partition carrying the schema
        (with ``keep_new_empty`` off, only those that already exist, to clear
        them). Other days are not touched. Which days got rows is told by their
        new files, so the rows are computed once and never kept, however many.
        With ``by_day``, they already lie together by day and are written as they are.
        """
        before = {folder: self.written_as(folder) for folder in sorted({f"{base}/{day_suffix(d)}" for d in days})}
        parts = _with_day_parts(rows)
        ((parts if by_day else _rebalanced(parts)).write.partitionBy(*_PARTS).mode("overwrite").option("compression", STORED_CODEC)
         .option("partitionOverwriteMode", "dynamic").parquet(base))
        for folder, files in before.items():
            if self.written_as(folder) == files and (files or keep_new_empty):
                self.write_empty_day(schema, folder)

    def write_history(self, log: DataFrame, spec: EntitySpec, days: list | None = None,
                      since=None) -> None:
        """Write a log partitioned by day, one directory per day.

        Without ``since`` the whole log is replaced. With ``since``, the day
        directories from that day on are replaced and earlier days are left
        untouched. Every day in ``days``, and every stored day from ``since``
        on, ends with a directory; a day without rows gets an empty file
        carrying the schema.
        """
        base = self.silver_dir(spec)
        rows = log.select(*spec.log_columns)
        wanted = {dt.date.fromisoformat(ds_text(d)) for d in days or []}
        if since is None:
            _rebalanced(_with_day_parts(rows)).write.partitionBy(*_PARTS).mode("overwrite").option("compression", STORED_CODEC).parquet(base)
            for d in sorted(wanted - set(self.days_in(base))):
                self.write_empty_day(spec.log_schema, self.silver_dir(spec, d))
            return
        start = dt.date.fromisoformat(ds_text(since))
        rows = rows.where(F.col("ds") >= F.lit(start.isoformat()))
        reset = {d for d in set(self.days_in(base)) | wanted if d >= start}
        self.write_days(rows, base, spec.log_schema, reset)

    # SQL access
    def register_views(self, specs, layer: str = "silver") -> list[str]:
        """Expose each entity's log (or bronze snapshots) to Spark SQL as a temp view.

        Views are named after the lower-cased entity, with a ``_bronze``
        suffix for the bronze layer; returns the names registered.
        """
        names = []
        for spec in specs:
            if layer == "silver":
                df, name = self.read_history(spec), spec.name.lower()
            else:
                df, name = self.read_bronze_days(spec), f"{spec.name.lower()}_bronze"
            df.createOrReplaceTempView(name)
            names.append(name)
        return names

    # quarantine
    def write_quarantine(self, rows: DataFrame, spec: EntitySpec, day) -> None:
        self.write_day(rows, self.quarantine_dir(spec, day))

    def write_quarantine_days(self, rows: DataFrame, spec: EntitySpec) -> None:
        """Replace the quarantine partitions of all days that ``rows`` cover."""
        (_rebalanced(_with_day_parts(rows)).write.partitionBy(*_PARTS).mode("overwrite").option("compression", STORED_CODEC)
         .option("partitionOverwriteMode", "dynamic").parquet(self.quarantine_dir(spec)))

    def read_quarantine(self, spec: EntitySpec, schema) -> DataFrame:
        """All rejected lines of an entity, those without a day included."""
        base = self.quarantine_dir(spec)
        if not self.exists(base):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(_with_parts(schema)).parquet(base).drop(*_PARTS)

    # gold
    def write_gold(self, df: DataFrame, domain: str, product: str) -> None:
        df.write.mode("overwrite").parquet(self.gold_dir(domain, product))

    def read_gold(self, domain: str, product: str) -> DataFrame:
        return self.spark.read.parquet(self.gold_dir(domain, product))


def _rebalanced(parts: DataFrame) -> DataFrame:
    """Group rows by day before a partitioned write, so each task writes few day folders.

    Adaptive execution splits a large day over several tasks and merges
    small ones, so files stay near the advisory size instead of one small
    file per task and day.
    """
    return parts.hint("rebalance", *_PARTS)


def _with_day_parts(df: DataFrame) -> DataFrame:
    text = F.col("ds").cast("string")
    return df.withColumns({
        "year": F.substring(text, 1, 4), "month": F.substring(text, 6, 2), "day": F.substring(text, 9, 2)})


def _with_parts(schema):
    from pyspark.sql import types as T
    return T.StructType(list(schema.fields) + [T.StructField(p, T.IntegerType(), True) for p in _PARTS])
