"""CSV extracts round-trip exactly; keyed tokens are HMAC-SHA256."""

import datetime as dt
import hashlib
import hmac

import pytest

from daybook.operators.privacy import keyed_token, pseudonymize
from daybook.session import new_work_dir
from daybook.sources.csvfiles import read_landing_csv, write_landing_csv
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("staff", (
    ColumnSpec("staff_id", "staff_id", primary_key=True),
    ColumnSpec("name", "name", pii=True),
    ColumnSpec("phone", "phone", pii=True),
    ColumnSpec("pay", "pay", "float", "bigint"),
    ColumnSpec("start", "start", "date", "date"),
    ColumnSpec("address", "address", pii=True),
))

ROWS = [
    ("a", "Zoë O'Neil", "0123456789", 72000, dt.date(2020, 1, 31), "1 Main St\\nTown, ST"),
    ("b", 'Say "hi", then', "  007 ext. 12", None, None, None),
    ("c", "", "", 0, dt.date(1999, 12, 31), "comma, and \"quote\"\\n"),
    ("d", "Łukasz-Żółć", None, 1, dt.date(2024, 2, 29), "line one\nline two"),
]


def test_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, SPEC.schema)
    path = new_work_dir(spark, "csv") + "/landing"
    write_landing_csv(df, SPEC, path)
    back = read_landing_csv(spark, path, SPEC)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_header_must_match(spark):
    df = spark.createDataFrame(ROWS, SPEC.schema).select("name", "staff_id", "phone", "pay", "start", "address")
    path = new_work_dir(spark, "csv") + "/reordered"
    df.write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_landing_csv(spark, path, SPEC).collect()


def test_keyed_token_is_hmac_sha256(spark):
    secret = b"made-up key for the test"
    df = spark.createDataFrame([(r[1],) for r in ROWS], "t string")
    got = [r[0] for r in df.select(keyed_token(df["t"], secret)).collect()]
    want = [hmac.new(secret, r[1].encode("utf-8"), hashlib.sha256).hexdigest() for r in ROWS]
    assert got == want
    assert df.select(keyed_token(df["t"], secret * 10)).count() == len(ROWS)


def test_plans_do_not_show_the_key(spark):
    secret = b"made-up key for the test"
    df = spark.createDataFrame(ROWS, SPEC.schema)
    out = pseudonymize(df, SPEC, secret)
    out.collect()
    plan = out._jdf.queryExecution().toString().upper()
    for pad in (0x36, 0x5C):
        assert bytes(b ^ pad for b in secret).hex().upper() not in plan
    assert "MADE-UP KEY" not in plan and "INNER_PAD" in plan


def test_pseudonymize_only_personal_columns(spark):
    df = spark.createDataFrame(ROWS, SPEC.schema)
    out = {r["staff_id"]: r for r in pseudonymize(df, SPEC, b"k").collect()}
    assert out["a"]["pay"] == 72000 and out["a"]["start"] == dt.date(2020, 1, 31)
    assert len(out["a"]["name"]) == 64 and out["b"]["address"] is None
    assert out["c"]["name"] == out["c"]["phone"]   # equal texts, equal tokens
