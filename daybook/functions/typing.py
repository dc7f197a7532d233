"""Typing of delivered text values, as JVM-side expressions.

Extracts arrive as text. A value that is null stays null; a non-null value
that does not match its declared form becomes null here, and callers flag it
with :func:`fails_to_type` so the line can be set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole amounts: digits, optionally followed by a decimal point and zeros only
# ("72000", " 72000 ", "72000.0"). Surrounding spaces are trimmed first.
INTEGRAL_TEXT = r"^[0-9]+(\.0+)?$"
# Calendar dates written yyyy-MM-dd; the date must also exist.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_integral(text: Column) -> Column:
    """Integer value of an amount written as text, else null."""
    t = F.trim(text)
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(INTEGRAL_TEXT), digits.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """A real date written exactly yyyy-MM-dd, else null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_double(text: Column) -> Column:
    return F.trim(text).try_cast("double")


_PARSERS = {
    "string": lambda c: c,
    "bigint": parse_integral,
    "date": parse_iso_date,
    "double": parse_double,
}


def typed_column(text: Column, lake_type: str) -> Column:
    """Typed value of a delivered text field for the given lake type."""
    return _PARSERS[lake_type](text)


def fails_to_type(text: Column, typed: Column) -> Column:
    """True when a non-null text did not produce a typed value."""
    return text.isNotNull() & typed.isNull()
