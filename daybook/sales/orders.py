"""Open orders as a further entity: declared columns, and monthly extracts derived from the order tables.

Everything after the extract (snapshots, change log, states) is the same as
for any other entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.history import snapshot_days
from daybook.plans import ingest
from daybook.session import new_work_dir
from daybook.sources.lake import Lake
from daybook.spec import ColumnSpec, EntitySpec

OPEN_ORDER = EntitySpec("open_order", (
    ColumnSpec("order_key", "order_key", lake_type="bigint", primary_key=True),
    ColumnSpec("customer_key", "customer_key", lake_type="bigint"),
    ColumnSpec("open_lines", "open_lines", lake_type="bigint"),
    ColumnSpec("next_ship_date", "next_ship_date", "date", "date"),
), application="orders", domain="sales")


def extract_days(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """The last day of every month from the first order to the last shipment, as ``ds``."""
    first = orders.agg(F.min(F.to_date("o_orderdate")).alias("first"))
    last = lineitem.agg(F.max(F.to_date("l_shipdate")).alias("last"))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    return (first.crossJoin(last).where("first <= last_day(last)")
            .select(F.explode(months).alias("month")).select(F.last_day("month").alias("ds")))


def open_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per order and month end at which lines were still to be shipped.

    An order only gives rows for the months it was open. Its lines are counted
    by ship date first, so an order with very many lines stays small. They are
    dealt out by order once, for both counts, the join and the change log.
    """
    shipped = (lineitem.select(F.col("l_orderkey").alias("order_key"), F.to_date("l_shipdate").alias("day")).where("day is not null")
               .repartition("order_key").groupBy("order_key", "day").agg(F.count("*").alias("n")))
    ships = shipped.groupBy("order_key").agg(F.collect_list(F.struct("day", "n")).alias("ships"), F.max("day").alias("last"))
    dated = orders.select(F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"),
                          F.to_date("o_orderdate").alias("ordered")).where("last_day(ordered) is not null")
    months = F.sequence(F.trunc("ordered", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    at = (dated.join(ships, "order_key").where("last_day(ordered) < last")
          .select("order_key", "customer_key", "ships", "last", F.explode(months).alias("month"))
          .withColumn("ds", F.last_day("month")).where("ds < last"))
    at = at.withColumn("ahead", F.filter("ships", lambda s: s["day"] > F.col("ds")))
    return at.select("order_key", "customer_key",
                     F.aggregate("ahead", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("open_lines"),
                     F.array_min("ahead")["day"].alias("next_ship_date"), "ds")


def open_order_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly extracts of open orders, and build their change log from them.

    The extracts come out dealt by order, as the log needs them. Deriving them
    once more for the log moves less data than dealing out the stored ones again.
    """
    orders, lineitem = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("orders", "lineitem"))
    lake = Lake(spark, new_work_dir(spark, "lake"))
    days: list[dt.date] = [r["ds"] for r in extract_days(orders, lineitem).collect()]
    extracts = open_orders(orders, lineitem)
    ingest.snapshots_to_bronze(lake, extracts.hint("rebalance", "ds"), OPEN_ORDER, days, by_day=True)
    every = snapshot_days(spark.createDataFrame([(d,) for d in days], "ds date"))
    return ingest.backfill_to_lake(lake, extracts, every, OPEN_ORDER)
