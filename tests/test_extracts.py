"""Typing, header checks, de-duplication and quarantine of delivered lines."""

import datetime as dt

import pytest

from daybook.operators.snapshot import build_snapshot, duplicate_keys, line_quarantine
from daybook.sources.extracts import DROPS_SCHEMA, header_report, lines_schema, typed_lines
from daybook.spec import ColumnSpec, EntitySpec, SpecError, registry_from_rows

SPEC = EntitySpec("staff", (
    ColumnSpec("staff_id", "staff_id", primary_key=True),
    ColumnSpec("name", "name", pii=True),
    ColumnSpec("pay", "pay", "float", "bigint"),
    ColumnSpec("start", "start", "date", "date"),
))
D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
T0 = dt.datetime(2025, 3, 2, 1, 0)
HEADER = "staff_id,name,pay,start"


def drops(spark):
    return spark.createDataFrame([
        (1, "staff", D1, "f1.csv", HEADER, T0),
        (2, "staff", D1, "f1.csv", HEADER + ",export_ts", T0 + dt.timedelta(days=7)),
        (3, "staff", D2, "f2.csv", HEADER, T0 + dt.timedelta(days=1)),
        (4, "staff", D2, "f3.csv", "name,staff_id,pay,start", T0 + dt.timedelta(days=1)),
    ], DROPS_SCHEMA)


def lines(spark):
    rows = [
        # drop, line, day, key, name, pay, start
        (1, 2, D1, "a", "Ann", "72000", "2020-01-31"),
        (1, 3, D1, "a", "Ann", "72000.0", "2020-01-31"),   # same typed values: counts once
        (1, 4, D1, "b", "Bo", " 50000 ", None),
        (1, 5, D1, "c", "Cy", "72,500", "2020-01-01"),      # bad pay
        (1, 6, D1, "d", "Di", "n/a", "2023-02-30"),         # bad pay first
        (1, 7, D1, "e", "Ed", "1", "31/12/2020"),           # bad date
        (1, 8, D1, None, "Nobody", "1", "2020-01-01"),      # no key
        (1, 9, D1, "f", "Fay", "1", "2020-01-01"),
        (1, 10, D1, "f", "Fay ", "1", "2020-01-01"),        # conflicting version of f
        (2, 2, D1, "g", "Gus", "1", "2020-01-01"),          # header with an extra column
        (3, 2, D2, "a", "Ann", "72000", "2020-01-31"),
        (3, 3, D2, "b", None, None, None),
        (4, 2, D2, "z", "Zed", "1", "2020-01-01"),          # reordered header
    ]
    return spark.createDataFrame([(d, n, day, k, nm, p, s, T0) for d, n, day, k, nm, p, s in rows],
                                 lines_schema(SPEC))


def test_typing(spark):
    got = {(r["drop_id"], r["line_no"]): r for r in typed_lines(lines(spark), SPEC).collect()}
    assert got[(1, 3)]["pay"] == 72000 and got[(1, 3)]["valid"]
    assert got[(1, 4)]["pay"] == 50000 and got[(1, 4)]["start"] is None and got[(1, 4)]["valid"]
    assert got[(1, 5)]["bad_columns"] == ["pay"]
    assert got[(1, 6)]["bad_columns"] == ["pay", "start"]
    assert got[(1, 7)]["bad_columns"] == ["start"]
    assert not got[(1, 8)]["valid"] and got[(1, 8)]["bad_columns"] == []


def test_snapshot(spark):
    snap = {(r["staff_id"], r["ds"]): r for r in build_snapshot(lines(spark), drops(spark), SPEC).collect()}
    assert set(snap) == {("a", D1), ("b", D1), ("a", D2), ("b", D2)}
    assert snap[("a", D1)]["pay"] == 72000 and snap[("a", D1)]["start"] == dt.date(2020, 1, 31)
    assert snap[("b", D2)]["name"] is None


def test_quarantine_reasons(spark):
    q = {(r["drop_id"], r["line_no"]): r["reason"]
         for r in line_quarantine(lines(spark), drops(spark), SPEC).collect()}
    assert q == {(1, 5): "bad_pay", (1, 6): "bad_pay", (1, 7): "bad_start", (1, 8): "null_key",
                 (1, 9): "conflicting_key", (1, 10): "conflicting_key", (2, 2): "bad_header",
                 (4, 2): "bad_header"}
    # every line is either quarantined or behind a snapshot row
    assert len(q) + 5 == lines(spark).count()


def test_duplicate_keys(spark):
    got = {(r["ds"], r["staff_id"]): (r["lines"], r["versions"], r["conflicting"])
           for r in duplicate_keys(lines(spark), drops(spark), SPEC).collect()}
    assert got == {(D1, "a"): (2, 1, False), (D1, "f"): (2, 2, True)}


def test_header_report(spark):
    got = {r["drop_id"]: (r["header_ok"], r["extra_columns"], r["missing_columns"])
           for r in header_report(drops(spark), {"staff": SPEC}).collect()}
    assert got == {1: (True, [], []), 2: (False, ["export_ts"], []), 3: (True, [], []), 4: (False, [], [])}


def test_registry_validation():
    base = dict(entity="e", declared_type="str", pii=False, optional=False, application="a", data_domain="d")
    rows = [dict(base, column_pos=1, name="k", source_name="k", primary_key=True),
            dict(base, column_pos=2, name="v", source_name="v", primary_key=False)]
    spec = registry_from_rows(rows)["e"]
    assert spec.key == "k" and spec.header == "k,v"
    with pytest.raises(SpecError):
        registry_from_rows([dict(r, primary_key=False) for r in rows])
