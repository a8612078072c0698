"""How the order backlog and the buyers developed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.operators.orders import ORDER_KEY, is_live, order_day
from loomledger.sources.order_feed import arrival


def backlog_history(counted: DataFrame) -> DataFrame:
    """Live and unfulfilled orders of each store at the end of every sync day, and how many joined and left the backlog.

    An order has its last state of a day until a later fetch changes it, so only
    changes are summed, from one row per order and day it was fetched.
    """
    waiting = F.coalesce(is_live() & (F.col("fulfillment_status") == "unfulfilled"), F.lit(False))
    state = F.struct(is_live().cast("int").alias("live"), waiting.cast("int").alias("waiting"))
    daily = counted.groupBy(*ORDER_KEY, F.to_date("fetched_at").alias("day")).agg(F.max_by(state, arrival()).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*ORDER_KEY).orderBy("day"))
    was = lambda name: F.coalesce(F.col(f"before.{name}"), F.lit(0))
    changes = staged(
        daily.withColumn("before", before).groupBy("store_prefix", "day").agg(
            F.sum(F.col("now.live") - was("live")).alias("live"),
            F.count_if((F.col("now.waiting") == 1) & (was("waiting") == 0)).alias("joined"),
            F.count_if((F.col("now.waiting") == 0) & (was("waiting") == 1)).alias("cleared")), "backlog-changes")
    # From here on there is one row per store and day.
    last = changes.agg(F.max("day")).first()[0]
    days = (changes.groupBy("store_prefix").agg(F.min("day").alias("first"))
            .select("store_prefix", F.explode(F.sequence("first", F.lit(last))).alias("day"))
            .join(changes.select("day").distinct(), "day", "left_semi"))
    filled = days.join(changes, ["store_prefix", "day"], "left").fillna(0, ["live", "joined", "cleared"])
    so_far = Window.partitionBy("store_prefix").orderBy("day")
    return filled.select(
        "store_prefix", "day", F.sum("live").over(so_far).alias("live_orders"),
        F.sum(F.col("joined") - F.col("cleared")).over(so_far).alias("backlog"), "joined", "cleared")


def buyer_retention(orders: DataFrame, groups: DataFrame) -> DataFrame:
    """Returning buyers, their orders and sales for each month after the month of a buyer's first order in any store.

    ``groups`` names the buyer (``group_id``) of each ``customer_id``.
    """
    month = F.trunc(order_day(), "month")
    spent = (orders.where(is_live()).where("customer_id IS NOT NULL AND created_at IS NOT NULL")
             .groupBy("customer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("sales")))
    monthly = (spent.join(groups.select("customer_id", "group_id"), "customer_id")
               .groupBy("group_id", "month").agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales")))
    cohort = F.min("month").over(Window.partitionBy("group_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    rows = (monthly.withColumn("cohort", cohort).groupBy("cohort", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return rows.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "buyers", "orders", "sales", (F.col("buyers") / F.col("cohort_size")).alias("retention"))
