"""Null-safe row comparisons: nulls compare as values, text compares exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(prefix: str | None, name: str) -> Column:
    return F.col(f"{prefix}.{name}") if prefix else F.col(name)


def same_values(columns: list[str], left: str | None, right: str | None) -> Column:
    """True when every column is equal on both sides, nulls equal."""
    return reduce(lambda a, b: a & b, [_col(left, c).eqNullSafe(_col(right, c)) for c in columns])


def rows_differ(columns: list[str], left: str | None, right: str | None) -> Column:
    return ~same_values(columns, left, right)


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """The names whose condition holds, in the given order, as ``array<string>``.

    Built from ``concat`` of one- or zero-element arrays rather than a lambda
    filter, so the expression stays inside whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    if not flags:
        return empty
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in flags])


def changed_columns(columns: list[str], left: str | None, right: str | None,
                    left_prefix: str = "", right_prefix: str = "") -> Column:
    """Names of the columns whose values differ, null-safe, in the given order.

    Sides are struct columns (``left.c``) or, with prefixes, flat columns
    (``left_prefix + c``).
    """
    return names_where([(c, ~_col(left, left_prefix + c).eqNullSafe(_col(right, right_prefix + c)))
                        for c in columns])
