"""Periods in which a department's salaries exceeded its budget, in SQL over the change log views."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OVERRUN_SQL = Path(__file__).with_suffix(".sql")


def overrun_periods(spark: SparkSession, first_day, last_day) -> DataFrame:
    """Run the report from ``first_day`` to ``last_day`` over the views ``employee`` and ``department``.

    The views hold the change logs (see ``Lake.register_views``).
    """
    return spark.sql(OVERRUN_SQL.read_text(encoding="utf-8"), args={"first_day": first_day, "last_day": last_day})
