"""Column expressions shared by the operators: typing, fingerprints, comparisons."""

from daybook.functions.compare import changed_columns, rows_differ, same_values
from daybook.functions.hashing import row_hash
from daybook.functions.typing import parse_integral, parse_iso_date, typed_column

__all__ = [
    "changed_columns",
    "parse_integral",
    "parse_iso_date",
    "row_hash",
    "rows_differ",
    "same_values",
    "typed_column",
]
