"""Types and keys found in delivered lines, beside what was declared."""

import datetime as dt

from daybook.hr import queries
from daybook.operators.quality import declaration_review


def test_review(spark):
    day = lambda n: dt.date(2025, 3, n)
    # 20 lines a day, one of them delivered twice; on day 2 two people share a badge
    rows = [(day(d), f"k{n}", None if n == 3 else f" {n}.50 " if n else "01.5", "2025-02-28" if n else "2025-02-30", f"b{max(n, 1) if d == 2 else n}",
             None, "x\n") for d in (1, 2) for n in [*range(20), 5]]
    lines = spark.createDataFrame(rows, "ds date, id string, pay string, since string, badge string, unused string, note string")
    columns = spark.createDataFrame([("staff", c, f"the_{c}", "str", c == "id") for c in lines.columns[1:]] + [("other", "id", "id", "str", True)],
                                    "entity string, source_name string, name string, declared_type string, primary_key boolean")
    got = {r["column_name"]: (r["found_type"], r["misfits"], r["identifying"]) for r in declaration_review(lines, columns, "staff").collect()}
    assert got == {"the_id": ("str", 0, True), "the_pay": ("float", 2, True), "the_since": ("date", 2, False), "the_badge": ("str", 0, False),
                   "the_unused": (None, 0, False), "the_note": ("str", 0, False)}
    nothing = declaration_review(lines.where("false"), columns, "staff").collect()
    assert len(nothing) == 6 and {(r["found_type"], r["misfits"], r["identifying"]) for r in nothing} == {(None, 0, None)}


def test_review_of_the_tables(spark, sf001):
    got = {(r["entity"], r["column_name"]): (r["found_type"], r["identifying"]) for r in queries.entity_declaration_review(spark, sf001).collect()}
    assert got["employee", "salary"][0] == got["department", "budget"][0] == "float" and got["employee", "hire_date"][0] == "date"
    assert got["employee", "employee_id"][1] and not got["employee", "department"][1]
