"""Tracing live rows, and the figures reported from them, back to the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.extracts import lines_of_accepted_drops, typed_lines
from daybook.spec import EntitySpec


def with_origin(state: DataFrame, lines: DataFrame, drops: DataFrame, spec: EntitySpec) -> DataFrame:
    """Live log rows with the ``drop_id`` of the file that brought their values: the first, if several did.

    A key reaches the snapshot of a day only if all its valid lines agree, so each
    file with a valid line of the key on the day of its newest log row brought
    exactly these values.
    """
    valid = typed_lines(lines_of_accepted_drops(lines, drops, spec), spec).where("valid")
    first = valid.groupBy(spec.key, "ds").agg(F.min("drop_id").alias("drop_id"))
    return state.withColumn("ds", F.to_date("ds")).join(first, [spec.key, "ds"])


def report_sources(employees: DataFrame, departments: DataFrame, drops: DataFrame) -> DataFrame:
    """Which files the salary total and the budget of each reported department come from.

    Both inputs are live rows with their ``drop_id``. Salaries are summed per
    department text and file before anything is joined. Departments that share
    a name each list all employees of that name.
    """
    per_file = employees.groupBy("department", "drop_id").agg(F.count(F.lit(1)).alias("records"), F.sum("salary").cast("bigint").alias("amount"))
    named = departments.select("department_id", "name", "budget", F.col("drop_id").alias("own_drop"))
    figures = named.join(per_file, named["name"] == per_file["department"])
    salaries = figures.select("department_id", "name", F.lit("total_salary").alias("figure"), "drop_id", "records", "amount")
    budgets = figures.groupBy("department_id", "name").agg(F.first("own_drop").alias("drop_id"), F.first("budget").alias("amount")).select(
        "department_id", "name", F.lit("budget").alias("figure"), "drop_id", F.lit(1).cast("bigint").alias("records"), "amount")
    return salaries.unionByName(budgets).join(drops.select("drop_id", "file_name", "ds"), "drop_id").select(
        "department_id", "name", "figure", "drop_id", "file_name", "ds", "records", "amount")
