"""Gold products: the salary-against-budget report, published by replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.operators.changes import current_state, ds_text
from daybook.operators.reports import department_stats
from daybook.sources.lake import Lake
from daybook.spec import EntitySpec

PRODUCT = "department_stats"


def publish_department_stats(lake: Lake, employee_log: DataFrame, department_log: DataFrame,
                             employee: EntitySpec, department: EntitySpec, as_of=None) -> DataFrame:
    """Rebuild the report from both logs as of one day and replace the gold product."""
    report = department_stats(current_state(employee_log, employee, as_of),
                              current_state(department_log, department, as_of))
    lake.write_gold(report, employee.domain, PRODUCT)
    return lake.read_gold(employee.domain, PRODUCT)


def refresh_department_stats(lake: Lake, employee: EntitySpec, department: EntitySpec) -> bool:
    """Event-driven refresh: rebuild the report once both logs cover a common day.

    Both logs are read as of the newest day both have reached, so a report
    never mixes days. Returns False, leaving the product as it is, while
    either log is still empty.
    """
    e_days = lake.days_in(lake.silver_dir(employee))
    d_days = lake.days_in(lake.silver_dir(department))
    if not e_days or not d_days:
        return False
    as_of = min(e_days[-1], d_days[-1])
    publish_department_stats(lake, lake.read_history(employee, upto=as_of),
                             lake.read_history(department, upto=as_of), employee, department,
                             ds_text(as_of))
    return True
