"""What each department's salaries have cost so far against its budget, kept up to date day by day.

Two products are stored by day: the salary total of each department text, and
the running totals of every department there has been. A new day starts from the
stored totals of the day before and adds only what that day's log rows
change; a restated day does the same for itself and all later days. The result
is the one a full computation would give.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from daybook.operators.changes import ds_text
from daybook.plans.ingest import state_before
from daybook.sources.lake import Lake
from daybook.spec import EntitySpec

SALARIES = "salary_totals"
SALARIES_SCHEMA = StructType().add("department", StringType()).add("total", LongType()).add("ds", DateType())
COSTS = "payroll_cost_to_date"
#: ``live`` is false on days on which the department is absent; its totals stay for its return.
COSTS_SCHEMA = (StructType().add("department_id", StringType()).add("name", StringType()).add("budget", LongType()).add("live", BooleanType())
                .add("days", LongType()).add("salary_days", LongType()).add("budget_days", LongType()).add("ds", DateType()))
_ONE_DAY = dt.timedelta(days=1)


def _held_until_next(rows: DataFrame, key: str, since: dt.date, upto: dt.date) -> DataFrame:
    """Each row once for every day from its own (or ``since``) up to the key's next row."""
    following = F.lead("ds").over(Window.partitionBy(key).orderBy("ds"))
    spans = rows.withColumn("_from", F.greatest("ds", F.lit(since))).withColumn("_to", F.coalesce(F.date_sub(following, 1), F.lit(upto)))
    return spans.where(F.col("_from") <= F.col("_to")).withColumn("ds", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def salary_totals(log: DataFrame, before: DataFrame, stored: DataFrame, spec: EntitySpec, since: dt.date, upto: dt.date) -> DataFrame:
    """Salary total per department text for every day from ``since`` on, from the log rows of these days.

    ``before`` is the live table and ``stored`` the totals of the day before.
    Each change takes the old salary from the old department and adds the new
    one to the new. Texts whose salaries add up to 0 are left out.
    """
    columns = [spec.key, "department", "salary", "ds_deleted", "ds"]
    changed = before.join(log.select(spec.key).distinct(), spec.key, "left_semi")
    versions = changed.select(*columns).unionByName(log.select(*columns))
    amount = F.when(F.col("ds_deleted").isNull(), F.coalesce("salary", F.lit(0))).otherwise(0).cast("bigint")
    own = F.struct(F.col("department"), amount.alias("total"))
    steps = versions.select("ds", own.alias("new"), F.lag(own).over(Window.partitionBy(spec.key).orderBy("ds")).alias("old"))
    moved = steps.where(F.col("ds") >= ds_text(since)).select(F.to_date("ds").alias("ds"), F.explode(F.array(
        "new", F.struct(F.col("old.department"), (-F.col("old.total")).alias("total")))).alias("_m")).select("ds", "_m.*")
    sums = stored.select("ds", "department", "total").unionByName(moved).where("department is not null").groupBy("department", "ds").agg(F.sum("total").alias("total"))
    running = sums.withColumn("total", F.sum("total").over(Window.partitionBy("department").orderBy("ds")))
    return _held_until_next(running, "department", since, upto).where("total != 0").select(*SALARIES_SCHEMA.names)


def running_costs(log: DataFrame, stored: DataFrame, salaries: DataFrame, spec: EntitySpec, since: dt.date, upto: dt.date) -> DataFrame:
    """The running totals of each department for every day from ``since`` on, continued from those ``stored`` for the day before."""
    versions = stored.select(spec.key, "name", "budget", "live", "ds").unionByName(
        log.select(spec.key, "name", "budget", F.col("ds_deleted").isNull().alias("live"), F.to_date("ds").alias("ds")))
    daily = _held_until_next(versions, spec.key, since, upto)
    paid = salaries.select(F.col("department").alias("_name"), F.col("ds").alias("_ds"), "total")
    daily = daily.join(paid, (F.col("name") == F.col("_name")) & (F.col("ds") == F.col("_ds")), "left")
    if_live = lambda amount: F.when(F.col("live"), F.coalesce(amount, F.lit(0))).otherwise(0).cast("bigint")
    added = daily.select(spec.key, "name", "budget", "live", if_live(F.lit(1)).alias("days"), if_live(F.col("total")).alias("salary_days"),
                         if_live(F.col("budget")).alias("budget_days"), "ds")
    so_far = Window.partitionBy(spec.key).orderBy("ds")
    totals = added.unionByName(stored).withColumns({c: F.sum(c).over(so_far) for c in ("days", "salary_days", "budget_days")})
    return totals.where(F.col("ds") >= F.lit(since)).select(*COSTS_SCHEMA.names)


def update_costs(lake: Lake, employee: EntitySpec, department: EntitySpec, day=None) -> DataFrame:
    """Bring the stored totals up to the newest day of either change log, and return the product.

    With ``day``, that day was restated, and it and all later ones are computed
    anew. Otherwise the days after the last stored one are added. Earlier
    days are never written. A day without extract keeps the state before it.
    """
    salaries, costs = (lake.gold_dir(employee.domain, p) for p in (SALARIES, COSTS))
    logged = [d for s in (employee, department) for d in lake.days_in(lake.silver_dir(s))]
    # a run that stopped between its two writes is made up for
    done = [d for d in lake.days_in(costs) if day is None or d < dt.date.fromisoformat(ds_text(day))]
    since, upto = (done[-1] + _ONE_DAY if done else min(logged, default=None)), max(logged, default=None)
    if upto is not None and since <= upto:
        days = [since + n * _ONE_DAY for n in range((upto - since).days + 1)]
        eve = since - _ONE_DAY
        log = lambda spec: lake.read_history(spec, since=since, upto=upto)
        stored = lambda base, schema: lake.read_days(base, schema, since=eve, upto=eve)
        lake.write_days(salary_totals(log(employee), state_before(lake, employee, since), stored(salaries, SALARIES_SCHEMA), employee, since, upto),
                        salaries, SALARIES_SCHEMA, days)
        lake.write_days(running_costs(log(department), stored(costs, COSTS_SCHEMA), lake.read_days(salaries, SALARIES_SCHEMA, since=since, upto=upto),
                                      department, since, upto), costs, COSTS_SCHEMA, days)
    return lake.read_days(costs, COSTS_SCHEMA).where("live").select(
        "ds", department.key, "name", "days", "salary_days", "budget_days",
        F.try_divide(F.col("salary_days").cast("double"), F.col("budget_days").cast("double")).alias("cost_share"))
