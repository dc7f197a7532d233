"""Session settings and helpers shared by every job.

Jobs never pick a machine-local scratch folder: intermediate tables and
streaming state go under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime settings the jobs are written for: adaptive execution re-plans joins
# and shuffle sizes from real statistics and splits skewed join partitions;
# timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def tune(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. If it names none, a session in local mode gets a
    temporary folder, as driver and executors are one process there; on a
    cluster this raises, since a machine-local folder would not survive the
    loss of an executor.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
        return jsc.sc().getCheckpointDir().get()
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise let Spark choose.

    Used for sides that are metadata-sized by construction (days, drops,
    departments); the count makes that bound a checked one.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
