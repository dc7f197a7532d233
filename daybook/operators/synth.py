"""Seeded test tables that change from day to day, generated by Spark.

Every value is a pure function of the seed, the row number (or key), the
column and the generation, computed with ``xxhash64`` on the executors, so a
table does not depend on how it is partitioned and is the same on every run.
Keys are never edited.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.session import broadcast_if_small
from daybook.spec import EntitySpec

# Value ranges for generated columns, by lake type: amounts are whole
# thousands from 50,000 to 150,000; dates fall in the five years before the
# reference day.
AMOUNT_LOW, AMOUNT_HIGH, AMOUNT_STEP = 50_000, 150_000, 1_000
DATE_SPAN_DAYS = 5 * 365
REFERENCE_DAY = dt.date(2025, 1, 1)


def _h(*parts) -> Column:
    """A non-negative 62-bit hash of the parts."""
    return F.pmod(F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts]), F.lit(1 << 62))


def _uuid_text(h1: Column, h2: Column) -> Column:
    hexed = F.concat(F.lpad(F.hex(h1), 16, "0"), F.lpad(F.hex(h2), 16, "0"))
    return F.lower(F.concat_ws("-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4),
                               F.substring(hexed, 13, 4), F.substring(hexed, 17, 4), F.substring(hexed, 21, 12)))


def _value(spec: EntitySpec, name: str, seed: int, row: Column, generation: int) -> Column:
    c = spec.column(name)
    h = _h(seed, name, generation, row)
    if c.lake_type == "bigint":
        steps = (AMOUNT_HIGH - AMOUNT_LOW) // AMOUNT_STEP + 1
        return (F.lit(AMOUNT_LOW) + F.lit(AMOUNT_STEP) * F.pmod(h, F.lit(steps))).cast("bigint")
    if c.lake_type == "date":
        return F.date_sub(F.lit(REFERENCE_DAY), F.pmod(h, F.lit(DATE_SPAN_DAYS)).cast("int"))
    if c.lake_type == "double":
        return (F.pmod(h, F.lit(1_000_000)) / F.lit(100.0)).cast("double")
    return F.concat(F.lit(f"{name}-"), F.lpad(F.hex(F.pmod(h, F.lit(1 << 32))), 8, "0"))


def synthesize_table(spark: SparkSession, spec: EntitySpec, n_rows: int, seed: int,
                     categories: dict[str, DataFrame] | None = None, generation: int = 0) -> DataFrame:
    """A table of ``n_rows`` rows with the spec's columns, keys unique per seed and generation.

    ``categories`` maps a column to a one-column DataFrame of allowed values
    (for example the department names of a department table); each row picks
    one by hash through a join with the numbered values, broadcast after a
    size check.
    """
    rows = spark.range(n_rows).withColumnRenamed("id", "_row")
    cols = {}
    for c in spec.columns:
        if c.primary_key:
            cols[c.name] = _uuid_text(_h(seed, "key", generation, F.col("_row")),
                                      _h(seed, "key2", generation, F.col("_row")))
        else:
            cols[c.name] = _value(spec, c.name, seed, F.col("_row"), generation)
    out = rows.select("_row", *[v.alias(k) for k, v in cols.items()])
    for name, values in (categories or {}).items():
        out = _pick_category(out, name, values, _h(seed, name, "pick", generation, F.col("_row")))
    return out.select(*spec.business_columns)


def _pick_category(df: DataFrame, name: str, values: DataFrame, h: Column) -> DataFrame:
    numbered = values.select(F.col(values.columns[0]).alias("_v")).distinct()
    # one row per allowed value: numbering them in one partition is bounded
    numbered = numbered.withColumn("_i", F.row_number().over(Window.orderBy("_v")) - 1)
    n = numbered.count()
    if n == 0:
        return df
    numbered = broadcast_if_small(numbered)
    picked = df.withColumn("_i", F.pmod(h, F.lit(n)).cast("int")).join(numbered, "_i", "left")
    return picked.withColumn(name, F.col("_v")).drop("_i", "_v")


def evolve_snapshot(df: DataFrame, spec: EntitySpec, generation: int, seed: int,
                    delete_rate: float = 0.03, edit_rate: float = 0.03, insert_rate: float = 0.03,
                    edit_column_rate: float = 0.3, categories: dict[str, DataFrame] | None = None) -> DataFrame:
    """The next day's table: seeded deletes, edits and inserts at the given rates.

    Each key draws one number per generation: below ``delete_rate`` it is
    deleted, below ``delete_rate + edit_rate`` it is edited, where each value
    column is replaced with probability ``edit_column_rate`` (at least one).
    ``insert_rate`` of the table's size is added as new keys. The key column
    is never edited. ``categories`` gives the allowed values of a column, as
    in :func:`synthesize_table`; new and edited rows take theirs from it.
    """
    key = F.col(spec.key)
    unit = 1 << 20
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("row"), F.lit(generation), key), F.lit(unit)) / F.lit(unit)
    kept = df.withColumn("_u", draw).where(F.col("_u") >= F.lit(delete_rate))
    editing = F.col("_u") < F.lit(delete_rate + edit_rate)
    picks = {c: F.pmod(F.xxhash64(F.lit(seed), F.lit(c), F.lit(generation), key), F.lit(unit)) / F.lit(unit)
             < F.lit(edit_column_rate) for c in spec.value_columns}
    none_picked = ~F.greatest(*[p for p in picks.values()]) if len(picks) > 1 else ~list(picks.values())[0]
    first = spec.value_columns[0]
    drawn = {}
    for c, values in (categories or {}).items():
        kept = _pick_category(kept.withColumn(f"_new_{c}", F.lit(None).cast("string")), f"_new_{c}", values,
                              F.xxhash64(F.lit(seed), F.lit(c), F.lit("pick"), F.lit(generation), key))
        drawn[c] = F.col(f"_new_{c}")
    cols = []
    for c in spec.business_columns:
        if c == spec.key:
            cols.append(key.alias(c))
            continue
        edit_this = editing & (picks[c] | (none_picked if c == first else F.lit(False)))
        new = drawn[c] if c in drawn else _value(spec, c, seed, F.xxhash64(key), generation)
        cols.append(F.when(edit_this, new).otherwise(F.col(c)).alias(c))
    evolved = kept.select(*cols)
    n_new = int(round(df.count() * insert_rate))
    if n_new:
        fresh = synthesize_table(df.sparkSession, spec, n_new, seed, categories, generation=generation + 1)
        evolved = evolved.unionByName(fresh)
    return evolved
