"""Landing extracts: delivered files and their lines.

A delivery is described by one row of the drops table (``drop_id, entity,
ds, file_name, header, landed_at``); its data lines arrive field by field as
text, with the file's ``drop_id`` and ``line_no``. A drop is accepted when its
header is exactly the entity's declared source names in declared order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.compare import names_where
from daybook.functions.typing import fails_to_type, typed_column
from daybook.spec import EntitySpec

DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType(), True),
    T.StructField("entity", T.StringType(), True),
    T.StructField("ds", T.DateType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("header", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])


def lines_schema(spec: EntitySpec) -> T.StructType:
    """Schema of the delivered lines of an entity: file coordinates plus text fields."""
    return T.StructType(
        [T.StructField("drop_id", T.LongType(), True),
         T.StructField("line_no", T.IntegerType(), True),
         T.StructField("ds", T.DateType(), True)]
        + list(spec.text_schema.fields)
        + [T.StructField("landed_at", T.TimestampType(), True)]
    )


def header_ok(spec: EntitySpec) -> Column:
    return F.col("header") == F.lit(spec.header)


def entity_drops(drops: DataFrame, spec: EntitySpec) -> DataFrame:
    return drops.where(F.col("entity") == F.lit(spec.name))


def accepted_drops(drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Drops of the entity whose header equals the declared columns exactly."""
    return entity_drops(drops, spec).where(header_ok(spec))


def header_report(drops: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """Per drop: header_ok, undeclared header fields and missing declared fields.

    The declared list of each entity is a literal array, so the check is a
    narrow projection over the drops with no join.
    """
    declared = F.create_map(*[x for name, s in sorted(specs.items())
                              for x in (F.lit(name), F.array(*[F.lit(c) for c in s.source_names]))])
    expected = F.element_at(declared, F.col("entity"))
    fields = F.split(F.col("header"), ",", -1)
    empty = F.array().cast("array<string>")
    return drops.select(
        "drop_id", "entity", "ds",
        F.coalesce(F.array_join(expected, ",") == F.col("header"), F.lit(False)).alias("header_ok"),
        F.coalesce(F.filter(fields, lambda f: ~F.coalesce(F.array_contains(expected, f), F.lit(False))), empty)
        .alias("extra_columns"),
        F.coalesce(F.filter(expected, lambda c: ~F.array_contains(fields, c)), empty).alias("missing_columns"),
    )


def typed_lines(lines: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type every delivered line with the declared columns.

    Output: ``drop_id, line_no, ds``, the typed business columns under their
    lake names in declared order, ``bad_columns`` (declared order, columns whose
    non-null text failed to type) and ``valid`` (key present, nothing failed).
    Lines read from files carry ``malformed`` along; such a line isn't valid.
    """
    typed = []
    bad = []
    for c in spec.columns:
        text = F.col(c.source_name)
        value = typed_column(text, c.lake_type)
        typed.append(value.alias(c.name))
        if c.lake_type != "string":
            bad.append((c.name, fails_to_type(text, value)))
    key_present = F.col(spec.column(spec.key).source_name).isNotNull()
    valid = key_present
    for _, cond in bad:
        valid = valid & ~cond
    malformed = [c for c in ("malformed",) if c in lines.columns]
    for c in malformed:
        valid = valid & ~F.col(c)
    return lines.select("drop_id", "line_no", "ds", *typed,
                        names_where(bad).alias("bad_columns"), valid.alias("valid"), *malformed)


def lines_of_accepted_drops(lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Lines whose drop is an accepted drop of the entity (a semi join on drop_id).

    The drops table has one row per delivered file, so it is broadcast, whatever
    Spark's estimate of its size; the lines are never shuffled for this step.
    """
    ids = accepted_drops(drops, spec).select("drop_id")
    return lines.join(F.broadcast(ids), "drop_id", "left_semi")
