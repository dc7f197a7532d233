"""Delivered CSV files: awkward fields, bad lines and wrong files, split days, restarts and second streams."""

import datetime as dt
import os
from collections import Counter

import pytest

from daybook.operators.snapshot import line_quarantine
from daybook.plans.ingest import lines_to_bronze
from daybook.session import new_work_dir
from daybook.sources.deliveries import read_files, store_files, stored_drops
from daybook.sources.extracts import lines_of_accepted_drops
from daybook.sources.lake import Lake
from daybook.spec import ColumnSpec, EntitySpec
from daybook.streaming.files import csv_files_to_bronze, run_file_stream

SPEC = EntitySpec("staff", (ColumnSpec("staff_id", "staff_id", primary_key=True), ColumnSpec("note", "note"),
                            ColumnSpec("pay", "pay", "float", "bigint")), application="app", domain="dom")
HEADER = "staff_id,note,pay"
D1, D2, D3 = (dt.date(2025, 3, n) for n in (1, 2, 3))


@pytest.fixture
def landing(tmp_path):
    def land(drop_id, day, *records, name="staff.csv"):
        folder = tmp_path / "entity=staff" / f"ds={day}" / f"drop_id={drop_id}"
        os.makedirs(folder)
        (folder / name).write_text("\n".join(records) + "\n", encoding="utf-8", newline="")
    land.root = str(tmp_path)
    return land


@pytest.fixture
def lake(spark):
    return Lake(spark, new_work_dir(spark, "files-test"))


def quarantined(lake):
    rows = line_quarantine(*stored_drops(lake, SPEC, [D1]), SPEC)
    return Counter((r["drop_id"], r["line_no"], r["reason"]) for r in lake.read_quarantine(SPEC, rows.schema).collect())


def log_rows(lake):
    return {(r["staff_id"], r["pay"], r["ds_first"][-2:], r["ds_deleted"] and r["ds_deleted"][-2:], r["ds"][-2:])
            for r in lake.read_history(SPEC).collect()}


def test_fields_arrive_unchanged_and_bad_lines_are_set_aside(landing, lake):
    notes = {"a": 'say "hi", \\n', "b": "two\r\nlines\nof text", "c": " 007 ", "d": "Žluťoučký 🐎", "e": "", "f": None}
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    landing(1, D1, HEADER, *[f"{k},{quote(v)},10" for k, v in notes.items()])
    landing(2, D1, HEADER, "g,x,n/a", ",x,1", "h,x", "i,x,1,2", "j,x,1", "j,x,2", "k,,5.0", "k,,5")
    landing(3, D1, HEADER + ",export_ts", "z,x,1,t")
    landing(4, D2, "note,staff_id,pay", "x,z,1")
    rows = {r["staff_id"]: r for r in csv_files_to_bronze(lake, landing.root, SPEC).collect()}
    assert {k: rows[k]["note"] for k in notes} == notes
    assert set(rows) == {*notes, "k"} and rows["k"]["pay"] == 5
    assert quarantined(lake) == Counter({
        (2, 2, "bad_pay"): 1, (2, 3, "null_key"): 1, (2, 4, "malformed"): 1, (2, 5, "malformed"): 1,
        (2, 6, "conflicting_key"): 1, (2, 7, "conflicting_key"): 1, (3, 2, "bad_header"): 1, (4, 2, "bad_header"): 1})


def test_restarts_and_a_second_stream_change_nothing(spark, landing, lake):
    landing(1, D1, HEADER, "a,x,1", "b,x,2", "c,x,oops")
    run_file_stream(spark, lake, [SPEC], landing.root, f"{lake.root}/first")
    landing(3, D3, HEADER, "a,x,3")
    run_file_stream(spark, lake, [SPEC], landing.root, f"{lake.root}/first", max_files_per_trigger=1)
    landing(2, D2, HEADER, "a,x,1")  # late: b left a day earlier than it seemed
    run_file_stream(spark, lake, [SPEC], landing.root, f"{lake.root}/first")
    expected = {("a", 1, "01", None, "01"), ("b", 2, "01", None, "01"), ("b", 2, "01", "02", "02"), ("a", 3, "01", None, "03")}
    assert log_rows(lake) == expected
    run_file_stream(spark, lake, [SPEC], landing.root, f"{lake.root}/second")  # another stream over the same files
    assert log_rows(lake) == expected and lake.read_history(SPEC).count() == 4
    assert quarantined(lake) == Counter({(1, 4, "bad_pay"): 1})


def test_a_half_delivered_day_deletes_nobody(spark, landing, lake):
    controls = spark.createDataFrame(
        [(2, ["one.csv", "two.csv"], 1, None, 0)], "drop_id long, export_files array<string>, sent_lines long, sent_bytes long, received_bytes long")

    def run():
        run_file_stream(spark, lake, [SPEC], landing.root, f"{lake.root}/checkpoint", controls=lambda: controls)
        return log_rows(lake)

    landing(1, D1, HEADER, "a,x,1", "b,x,2")
    landing(2, D2, HEADER, "a,x,1", name="one.csv")
    first_day = {("a", 1, "01", None, "01"), ("b", 2, "01", None, "01")}
    assert run() == first_day
    landing(3, D2, HEADER, "b,x,5", name="two.csv")
    assert run() == first_day | {("b", 5, "01", None, "02")}


def test_lines_are_joined_to_their_files_where_they_lie(landing, lake):
    landing(1, D1, HEADER, "a,x,1", "b,x,2")
    csv_files_to_bronze(lake, landing.root, SPEC)
    lines, drops = stored_drops(lake, SPEC, [D1])
    for moved in (lines, lines_of_accepted_drops(lines, drops, SPEC)):
        assert "hashpartitioning" not in moved._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_repeated", [1, 1000])
def test_repeated_keys_may_be_few_or_many(landing, lake, most_repeated):
    landing(1, D1, HEADER, "a,x,1", "a,x,1", "b,x,1", "b,,1", "c,x,", "d,x,3")
    landing(2, D2, HEADER, "a,x,1", "a,x,1.0", "c,x,")
    landing(3, D3, HEADER, "a,x,1", "e,x,1", "e,x,2")
    store_files(lake, read_files(lake.spark.read, landing.root, [SPEC]))
    days = [D1, D2, D3]
    lines_to_bronze(lake, *stored_drops(lake, SPEC, days), SPEC, days, days, most_repeated=most_repeated)
    rows = sorted((r["ds"][-2:], r["staff_id"], r["note"], r["pay"]) for r in lake.read_bronze_days(SPEC).collect())
    assert rows == [("01", "a", "x", 1), ("01", "c", "x", None), ("01", "d", "x", 3), ("02", "a", "x", 1), ("02", "c", "x", None), ("03", "a", "x", 1)]
    assert quarantined(lake) == Counter({(1, 4, "conflicting_key"): 1, (1, 5, "conflicting_key"): 1,
                                         (3, 3, "conflicting_key"): 1, (3, 4, "conflicting_key"): 1})
