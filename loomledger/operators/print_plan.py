"""What open store orders need from stock, and which of them stock can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.ordering import running
from loomledger.functions.staging import staged
from loomledger.functions.text import strip_or_empty
from loomledger.operators.matching import resolve_pairs

ORDER_KEY = ["store_prefix", "order_id"]


def open_lines(orders: DataFrame, items: DataFrame, *keep: str) -> DataFrame:
    """Lines still to print, with the product and size that name their blank and the line columns ``keep``."""
    waiting = orders.where("fulfillment_status IN ('unfulfilled', 'partial') AND cancelled_at IS NULL "
                           "AND financial_status NOT IN ('voided', 'refunded')").select(ORDER_KEY)
    return (items.where("fulfillment_status IS NULL OR fulfillment_status != 'fulfilled'").join(waiting, ORDER_KEY, "left_semi")
            .select(*ORDER_KEY, *keep, strip_or_empty("title").alias("product"),
                    strip_or_empty(F.substring_index("variant_title", "/", 1)).alias("size"),
                    F.coalesce("quantity", F.lit(0)).alias("quantity")))


def blanks_for_open_orders(orders: DataFrame, items: DataFrame, blanks: DataFrame, mappings: DataFrame,
                           rules: DataFrame) -> DataFrame:
    """Units, orders and shortage per blank; lines without a blank share the row with a NULL id."""
    lines = open_lines(orders, items)
    matched = resolve_pairs(lines, mappings, blanks, rules).select("product", "size", "blank_id")
    needed = lines.join(matched, ["product", "size"], "left").groupBy("blank_id").agg(
        F.sum("quantity").cast("bigint").alias("needed_units"), F.countDistinct(*ORDER_KEY).alias("orders"))
    short = F.greatest(F.col("needed_units") - F.coalesce("current_stock", F.lit(0)), F.lit(0))
    return needed.join(blanks.select("blank_id", "blank_name", "size", "current_stock"), "blank_id", "left").select(
        "blank_id", "blank_name", "size", "needed_units", "orders", "current_stock", short.cast("bigint").alias("shortage"))


def allocate_stock(orders: DataFrame, items: DataFrame, blanks: DataFrame, mappings: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each blank's stock to its open lines, oldest order first; an order is ready if all its open lines are served.

    A line takes what earlier lines left, so running sums of need decide every
    line at once. They are taken by day of order, so a blank that many orders
    need is split over tasks.
    """
    lines = open_lines(orders, items, "line_no", "line_item_id")
    matched = resolve_pairs(lines, mappings, blanks, rules).select("product", "size", "blank_id")
    stock = F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0)).cast("bigint")
    wanted = staged(
        lines.join(matched, ["product", "size"], "left").join(orders.select(*ORDER_KEY, "created_at"), ORDER_KEY)
        .select(*ORDER_KEY, "line_no", "line_item_id", "created_at", "blank_id",
                F.greatest("quantity", F.lit(0)).cast("bigint").alias("needed"),
                F.coalesce(F.unix_date(F.to_date("created_at")), F.lit(2**31 - 1)).alias("order_day")), "open-lines")
    turn = [F.col("created_at").asc_nulls_last(), *ORDER_KEY, "line_no", "line_item_id"]
    queued = running(wanted.where("blank_id IS NOT NULL"), ["blank_id"], ["order_day"], turn, F.col("needed"), "earlier", inclusive=False)
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("earlier"), F.lit(0))
    served = (queued.join(blanks.select("blank_id", stock.alias("stock")), "blank_id", "left")
              .withColumn("allocated", F.least("needed", left)))
    columns = [*ORDER_KEY, "line_item_id", "blank_id", "needed", "allocated"]
    unmatched = wanted.where("blank_id IS NULL").withColumn("allocated", F.lit(0).cast("bigint"))
    ready = F.bool_and(F.col("allocated") == F.col("needed")).over(Window.partitionBy(*ORDER_KEY))
    return served.select(columns).unionByName(unmatched.select(columns)).withColumn("order_ready", ready)
