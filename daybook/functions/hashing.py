"""Row fingerprints.

``row_hash`` is 64-bit XXH64 chained over the typed business columns in
declared order, starting from seed 42: each non-null value is hashed with the
running hash as seed (text as UTF-8 bytes, bigint as 8 bytes, date as its
4-byte day count) and nulls are skipped. This is exactly Spark's built-in
``xxhash64`` over typed columns, so it stays inside whole-stage codegen.

Because nulls are skipped, ``('a', NULL)`` and ``(NULL, 'a')`` hash alike;
change detection therefore compares values, and the hash is only stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.spec import EntitySpec


def row_hash(spec: EntitySpec, prefix: str | None = None) -> Column:
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in spec.business_columns]
    return F.xxhash64(*cols)


def values_digest(columns: list[str]) -> Column:
    """The first 128 bits of SHA-256 over all columns, nulls included, to compare wide rows without moving them.

    Each value enters as its text with its length in bytes before it, so rows
    that differ anywhere never give the same input.
    """
    texts = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*marked), 256), 1, 32))
