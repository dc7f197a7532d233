"""Headed CSV extracts: reading delivered files and exporting snapshots as files.

Both sides use the same dialect: comma separated, fields quoted with ``"``
and embedded quotes doubled, a header line in every file, white space kept,
and null written as an empty unquoted field (an empty text is written as
``""``). The two characters backslash-n in addresses are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.spec import EntitySpec

DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

# When reading, an unquoted empty field is null and a quoted one ("") is an
# empty text; a null marker that cannot occur in a field keeps the two apart.
_READ_ONLY = {
    "multiLine": "true",
    "nullValue": "\u0000",
}

#: Reading any file record by record: the header counts as one, and no record stops the read.
RECORDS = _READ_ONLY | {"header": "false", "mode": "PERMISSIVE", "columnPruning": "false"}

_WRITE_ONLY = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _source_schema(spec: EntitySpec, typed: bool) -> T.StructType:
    return T.StructType([
        T.StructField(c.source_name, c.spark_type if typed else T.StringType(), True) for c in spec.columns])


def read_landing_csv(spark: SparkSession, path: str, spec: EntitySpec | None = None,
                     typed: bool = True) -> DataFrame:
    """Read a headed CSV extract.

    With a spec, the header must name the declared source columns in order
    (``enforceSchema`` off, so a reordered or extra column fails instead of
    being mapped by position), values are read with the declared types
    (``typed``) or as text, and a malformed value fails the read. Columns are
    renamed from source names to lake names. Without a spec, types are
    inferred and every column is kept.
    """
    reader = spark.read.options(**DIALECT).options(**_READ_ONLY)
    if spec is None:
        return reader.option("inferSchema", "true").csv(path)
    df = (reader.schema(_source_schema(spec, typed)).option("enforceSchema", "false")
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[F.col(c.source_name).alias(c.name) for c in spec.columns])


def write_landing_csv(df: DataFrame, spec: EntitySpec, path: str) -> None:
    """Export rows as a headed CSV extract under ``path`` (one or more headed part files)."""
    out = df.select(*[F.col(c.name).alias(c.source_name) for c in spec.columns])
    out.write.mode("overwrite").options(**DIALECT).options(**_WRITE_ONLY).csv(path)
