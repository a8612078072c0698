"""Daily sales summaries that answer any range of days exactly, without reading orders.

Orders and sales add up over days, but customers don't: one who ordered on two
days counts once. The summary therefore counts a day's customers by the day of
their order before (``previous_day``, NULL for the first). A customer is then
counted once in a range, on the day whose previous one lies before the range.
No customer ids are kept, and the tables grow with days and stores, not orders.

Each figure is kept per store and for all stores together (``ALL``), where a
customer of several stores counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.operators.orders import is_live, order_day

ALL_STORES = "ALL"
MONEY = "decimal(22,2)"


def write_summaries(orders: DataFrame, folder: str) -> None:
    """Write the tables ``sales`` and ``customers`` of live orders with a creation time to a new ``folder``."""
    live = staged(orders.where(is_live()).where("created_at IS NOT NULL").select(
        "store_prefix", order_day().alias("day"), "total_price", "customer_id"), "live-orders")
    scoped = live.withColumn("store_prefix", F.explode(F.array("store_prefix", F.lit(ALL_STORES))))
    sales = scoped.groupBy("store_prefix", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY).alias("sales"))
    seen = scoped.where("customer_id IS NOT NULL").select("store_prefix", "customer_id", "day").distinct()
    previous = F.lag("day").over(Window.partitionBy("store_prefix", "customer_id").orderBy("day"))
    customers = (seen.select("store_prefix", "day", previous.alias("previous_day"))
                 .groupBy("store_prefix", "day", "previous_day").agg(F.count(F.lit(1)).alias("customers")))
    sales.write.parquet(f"{folder}/sales")
    customers.write.parquet(f"{folder}/customers")


def sales_between(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Orders, sales and distinct customers from ``first`` to ``last`` (both included), per store with orders and for all."""
    within = F.col("day").between(F.lit(first), F.lit(last))
    sales = (spark.read.parquet(f"{folder}/sales").where(within).groupBy("store_prefix")
             .agg(F.sum("orders").alias("orders"), F.sum("sales").cast(MONEY).alias("sales")))
    newly = F.col("previous_day").isNull() | (F.col("previous_day") < F.lit(first))
    customers = (spark.read.parquet(f"{folder}/customers").where(within & newly).groupBy("store_prefix")
                 .agg(F.sum("customers").alias("customers")))
    return sales.join(customers, "store_prefix", "left").select(
        "store_prefix", "orders", "sales", F.coalesce("customers", F.lit(0)).alias("customers"))


def rolling_sales(spark: SparkSession, folder: str, widths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """The same figures for the ranges of each width that end on each day, up to the latest day with an order.

    A store has a row for a day if the widest range ending on it holds an order.
    """
    sales, customers = (spark.read.parquet(f"{folder}/{name}") for name in ("sales", "customers"))
    nothing = F.lit(0).cast("bigint")
    parts = None
    for width in widths:
        # Each day's figures count in the ranges that end on it or up to width - 1 days later; its
        # customers only in those that begin after their previous day.
        last = F.date_add("day", width - 1)
        fresh = F.greatest("day", F.date_add("previous_day", width))
        for part in (sales.select("store_prefix", F.explode(F.sequence("day", last)).alias("day"), "orders", "sales",
                                  nothing.alias("customers")),
                     customers.select("store_prefix", F.explode(F.sequence(fresh, last)).alias("day"), nothing.alias("orders"),
                                      F.lit(0).cast(MONEY).alias("sales"), "customers")):
            part = part.withColumn("width", F.lit(width))
            parts = part if parts is None else parts.unionByName(part)
    figures = []
    for width in widths:
        for name, kind in (("orders", "bigint"), ("sales", MONEY), ("customers", "bigint")):
            value = F.sum(F.when(F.col("width") == width, F.col(name)))
            figures.append(F.coalesce(value, F.lit(0)).cast(kind).alias(f"{name}_{width}d"))
    latest = sales.agg(F.max("day")).first()[0]
    return parts.where(F.col("day") <= F.lit(latest)).groupBy("store_prefix", "day").agg(*figures)
