"""Joining versioned tables over time.

A version holds from ``valid_from`` up to, but not on, ``valid_to``, which is null
while it still holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before and after all others.
START, OPEN = dt.date(1000, 1, 1), dt.date.max


def _with_gaps(versions: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Versions as ``_name, _from, _to, _match``, and a row without match for every period in which no version has the name."""
    spans = versions.where(F.col(name).isNotNull()).select(
        F.col(name).alias("_name"), F.col("valid_from").alias("_from"), F.coalesce("valid_to", F.lit(OPEN)).alias("_to"),
        F.struct(*columns).alias("_match"))
    none = F.lit(None).cast(spans.schema["_match"].dataType).alias("_match")
    ends = spans.select("_name").distinct().select("_name", F.lit(OPEN).alias("_from"), F.lit(OPEN).alias("_to"), none)
    earlier = Window.partitionBy("_name").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (spans.unionByName(ends).withColumn("_reached", F.coalesce(F.max("_to").over(earlier), F.lit(START)))
            .where(F.col("_reached") < F.col("_from"))
            .select("_name", F.col("_reached").alias("_from"), F.col("_from").alias("_to"), none))
    return spans.unionByName(gaps)


def join_over_time(left: DataFrame, right: DataFrame, left_name: str, right_name: str, columns: list[str]) -> DataFrame:
    """Versions of ``left`` with ``columns`` of those of ``right`` that have the same name, for the days on which both hold.

    One row per pair of versions. The parts of a left version in which no right
    version has its name give rows with nulls, as does a null name. Such
    gaps are worked out per name on the right side, which is the smaller one
    (a dimension), so that left versions are joined once and never sorted.
    """
    spans = _with_gaps(right, right_name, columns)
    end = F.coalesce(left["valid_to"], F.lit(OPEN))
    meet = (left[left_name] == spans["_name"]) & (left["valid_from"] < spans["_to"]) & (spans["_from"] < end)
    return left.join(spans, meet, "left").select(
        *[left[c] for c in left.columns if c not in ("valid_from", "valid_to")], *[F.col(f"_match.{c}").alias(c) for c in columns],
        F.greatest(left["valid_from"], "_from").alias("valid_from"), F.nullif(F.least(end, "_to"), F.lit(OPEN)).alias("valid_to"))
