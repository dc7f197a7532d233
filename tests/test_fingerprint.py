"""row_hash is XXH64 chained over the typed values in declared order, seed 42, nulls skipped."""

import datetime as dt
import struct

import xxhash
from pyspark.sql import functions as F

from daybook.functions.hashing import row_hash, values_digest
from daybook.spec import ColumnSpec, EntitySpec


def reference_hash(values):
    h = 42
    for v in values:
        if v is None:
            continue
        if isinstance(v, str):
            data = v.encode("utf-8")
        elif isinstance(v, dt.date):
            data = struct.pack("<i", (v - dt.date(1970, 1, 1)).days)
        else:
            data = struct.pack("<q", v)
        h = xxhash.xxh64(data, seed=h).intdigest()
    return h - (1 << 64) if h >= 1 << 63 else h


SPEC = EntitySpec("person", (
    ColumnSpec("id", "id", primary_key=True),
    ColumnSpec("name", "name"),
    ColumnSpec("nick", "nick"),
    ColumnSpec("amount", "amount", "float", "bigint"),
    ColumnSpec("since", "since", "date", "date"),
))

ROWS = [
    ("k1", "Zoë-Ann", None, 72000, dt.date(2020, 2, 29)),
    ("k2", None, "Zoë-Ann", 72000, dt.date(2020, 2, 29)),
    ("k3", "", "", 0, None),
    ("k4", "O'Brien, \"Jr\"", "12\\n34", -5, dt.date(1969, 12, 31)),
]


def test_row_hash_matches_xxh64_chain(spark):
    df = spark.createDataFrame(ROWS, SPEC.schema)
    got = {r["id"]: r["h"] for r in df.select("id", row_hash(SPEC).alias("h")).collect()}
    for row in ROWS:
        assert got[row[0]] == reference_hash(row)


def test_moved_value_keeps_the_hash(spark):
    # a value moving to the neighbouring null column is invisible to the hash
    df = spark.createDataFrame(ROWS[:2], SPEC.schema).select(
        F.lit("same").alias("id"), "name", "nick", "amount", "since")
    hashes = {r[0] for r in df.select(row_hash(SPEC)).collect()}
    assert len(hashes) == 1


def test_values_digest_tells_moved_values_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", ""), ("-", None), ("1:a", None), ("a1:", "b"), ("a", "1:b")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(values_digest(["x", "y"]).alias("d")).where("d is not null").distinct().count() == len(rows)
