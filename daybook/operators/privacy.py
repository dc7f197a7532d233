"""Personal data: keyed pseudonyms and erasure from the change log.

Columns flagged ``pii`` in the entity registry are the personal ones. A
tombstone keeps the last values, so deleting a key from the log does not
erase its personal data; :func:`daybook.plans.maintenance.erase_departed_pii` does.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.spec import EntitySpec

_BLOCK = 64  # SHA-256 block size in bytes


def _pads(secret: bytes) -> tuple[Column, Column]:
    """The inner-padded and outer-padded key.

    Both are looked up in a table of one row, so that neither ``explain()`` nor
    an event log shows the key, as it would a literal.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret
    key = key.ljust(_BLOCK, b"\0")
    pads = SparkSession.active().createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner_pad binary, outer_pad binary")
    return pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of the UTF-8 text as 64 hex digits; null stays null.

    Built from Spark's ``sha2`` so it runs JVM-side: the inner digest of the
    inner-padded key and the text, then the outer digest of the outer-padded
    key and that digest.
    """
    ipad, opad = _pads(secret)
    inner = F.unhex(F.sha2(F.concat(ipad, F.encode(text, "UTF-8")), 256))
    return F.when(text.isNotNull(), F.sha2(F.concat(opad, inner), 256))


def pseudonymize(df: DataFrame, spec: EntitySpec, secret: bytes) -> DataFrame:
    """Replace every personal column by its keyed token; other columns unchanged."""
    pii = set(spec.pii_columns)
    return df.select(*[keyed_token(F.col(c), secret).alias(c) if c in pii else F.col(c) for c in df.columns])


def groups_of_at_least(rows: DataFrame, levels: list[list[str]], measure: str, k: int) -> DataFrame:
    """Counts and totals of groups that hold at least ``k`` rows, so that nobody can be singled out.

    Rows are grouped by the columns of the first level. Groups that are too small
    are merged by the columns of the next one, and so on; each level's columns
    are among those of the level before. What is too small in the end is left
    out. Columns: ``level``, those of the first level (null where a level
    doesn't use them), ``members``, and ``total``, null unless it sums ``k`` values.
    Rows are counted once, and later levels only merge groups.
    """
    rest = rows.groupBy(*levels[0]).agg(
        F.count(F.lit(1)).alias("members"), F.count(measure).alias("_known"), F.sum(measure).alias("_sum"))
    types = {f.name: f.dataType for f in rest.schema}
    published = []
    for number, columns in enumerate(levels, 1):
        if number > 1:
            rest = rest.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in ("members", "_known", "_sum")])
        published.append(rest.where(F.col("members") >= k).select(
            F.lit(number).alias("level"), *[(F.col(c) if c in columns else F.lit(None).cast(types[c])).alias(c) for c in levels[0]],
            "members", F.when(F.col("_known") >= k, F.col("_sum")).alias("total")))
        rest = rest.where(F.col("members") < k)
    out = published[0]
    for part in published[1:]:
        out = out.unionByName(part)
    return out
