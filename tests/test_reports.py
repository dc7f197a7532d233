"""The salary-against-budget report and its supporting views on hand-made states."""

import pytest

from daybook.operators.reports import (department_stats, departments_without_staff, duplicate_names,
                                       employee_with_department, employees_in_unknown_department)

EMP = "employee_id string, department string, salary bigint"
DEPT = "department_id string, name string, budget bigint"


@pytest.fixture(scope="module")
def employees(spark):
    return spark.createDataFrame([
        ("e1", "Sales", 100), ("e2", "Sales", None), ("e3", "sales", 50), ("e4", "Sales ", 70),
        ("e5", None, 10), ("e6", "Ops", None), ("e7", "Twin", 30), ("e8", "Zero", 40), ("e9", "Nobudget", 5),
    ], EMP)


@pytest.fixture(scope="module")
def departments(spark):
    return spark.createDataFrame([
        ("d1", "Sales", 1000), ("d2", "Ops", 500), ("d3", "Twin", 100), ("d4", "Twin", 200),
        ("d5", "Zero", 0), ("d6", "Nobudget", None), ("d7", "Empty", 10),
    ], DEPT)


def test_department_stats(employees, departments):
    got = sorted(tuple(r) for r in department_stats(employees, departments).collect())
    assert got == sorted([
        ("Sales", 100, 1000, 0.1),        # null salary skipped; near-miss names not counted
        ("Ops", None, 500, None),         # only null salaries: null total
        ("Twin", 30, 100, 0.3), ("Twin", 30, 200, 0.15),  # shared name: both get the total
        ("Zero", 40, 0, None), ("Nobudget", 5, None, None),
    ])


def test_views(employees, departments):
    assert {r["department_id"] for r in
            departments_without_staff(employees, departments, departments.columns).collect()} == {"d7"}
    assert {r["employee_id"] for r in employees_in_unknown_department(employees, departments).collect()} == {
        "e3", "e4", "e5"}
    pairs = {(r["employee_id"], r["department_id"]) for r in
             employee_with_department(employees, departments).collect()}
    assert ("e7", "d3") in pairs and ("e7", "d4") in pairs and ("e5", None) in pairs
    dup = [tuple(r) for r in duplicate_names(departments).collect()]
    assert dup == [("Twin", 2, ["d3", "d4"])]
