"""Operator actions on orders and the fulfilment outbox.

Actions apply in arrival order (``seq``). Each order column is written by a
fixed set of actions, so the column's final value is the value of the last
action that writes it. That is a ``max_by`` per column, ordered by ``seq`` over
only the actions that touch the column; wrapping the value in a struct keeps
"set to NULL" (``reopen``) apart from "untouched".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.operators.orders import ORDER_KEY

KNOWN_ACTIONS = ("fulfill", "cancel", "close", "reopen", "update_note", "update_tags")


def _last_write(touches: Column, value: Column, name: str) -> Column:
    return F.max_by(F.struct(value.alias("v")), F.when(touches, F.col("seq"))).alias(name)


def apply_order_actions(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Status fields of each order after its accepted actions, applied in ``seq`` order."""
    act = F.col("action")
    reason = F.when(F.col("cancel_reason").isNull() | (F.col("cancel_reason") == ""), F.lit("other")) \
        .otherwise(F.col("cancel_reason"))
    writes = (actions
              .filter(F.col("accepted") & F.col("action").isin(*KNOWN_ACTIONS))
              .groupBy(*ORDER_KEY)
              .agg(_last_write(act.isin("fulfill", "cancel"),
                               F.when(act == "fulfill", F.lit("fulfilled")).otherwise(F.lit("cancelled")),
                               "w_fulfillment_status"),
                   _last_write(act == "cancel", F.col("acted_at"), "w_cancelled_at"),
                   _last_write(act == "cancel", reason, "w_cancel_reason"),
                   _last_write(act.isin("close", "reopen"),
                               F.when(act == "close", F.col("acted_at")), "w_closed_at"),
                   _last_write(act == "update_note", F.col("note"), "w_note"),
                   _last_write(act == "update_tags", F.col("tags"), "w_tags")))
    joined = orders.join(writes, ORDER_KEY, "left")

    def pick(name: str) -> Column:
        w = F.col(f"w_{name}")
        return F.when(w.isNotNull(), w["v"]).otherwise(F.col(name)).alias(name)

    return joined.select(*ORDER_KEY, *[pick(c) for c in (
        "fulfillment_status", "cancelled_at", "cancel_reason", "closed_at", "note", "tags")])


def applied_fulfillments(orders: DataFrame, actions: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment rows that applied fulfil actions add: ids not yet in the shipment table."""
    fulfils = (actions.filter(F.col("accepted") & (F.col("action") == "fulfill")
                              & F.col("fulfillment_id").isNotNull())
               .join(orders.select(*ORDER_KEY), ORDER_KEY, "left_semi")
               .groupBy(*ORDER_KEY, "fulfillment_id")
               .agg(F.min_by(F.struct("tracking_number", "tracking_company", "tracking_url", "acted_at"),
                             "seq").alias("a")))
    new = fulfils.join(shipments.select(*ORDER_KEY, "fulfillment_id"),
                       [*ORDER_KEY, "fulfillment_id"], "left_anti")
    return new.select(*ORDER_KEY, "fulfillment_id", F.lit("success").alias("status"),
                      "a.tracking_number", "a.tracking_company", "a.tracking_url",
                      F.col("a.acted_at").alias("created_at"))


def fulfillment_requests(actions: DataFrame, fulfillment_orders: DataFrame) -> DataFrame:
    """The outbox: one request line per open line of each accepted fulfil action's order."""
    fulfils = actions.filter(F.col("accepted") & (F.col("action") == "fulfill"))
    has_tracking = F.col("tracking_number").isNotNull() & (F.col("tracking_number") != "")
    open_fo = (fulfillment_orders.filter(F.col("status").isin("open", "in_progress"))
               .select(*ORDER_KEY, "fulfillment_order_id", F.explode("line_items").alias("li")))
    joined = fulfils.join(open_fo, ORDER_KEY)
    return joined.select(
        "seq", *ORDER_KEY, "fulfillment_order_id",
        F.col("li.id").alias("line_id"), F.col("li.line_item_id").alias("line_item_id"),
        F.col("li.quantity").alias("quantity"),
        F.when(has_tracking, F.col("tracking_number")).alias("tracking_number"),
        F.when(has_tracking, F.col("tracking_company")).alias("tracking_company"),
        F.when(has_tracking, F.col("tracking_url")).alias("tracking_url"))
