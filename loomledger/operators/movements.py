"""The one stock ledger: every movement of every kind in one time order.

Form posts count at their own time, uploaded demand files at their upload time
and pulled demand tabs at 09:00 of their day; on equal times in that order. A
count sets a blank's stock, a receipt adds to it, and every demand row matched
to a blank takes one unit. An order id is one unit of demand however many files
and tabs name it: its first row decides, matched or not. A NULL stock stays
NULL until a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import in_global_order
from loomledger.functions.text import strip
from loomledger.operators.catalog_updates import create_blanks
from loomledger.operators.ledger import day_number, stock_timeline

PULL_HOUR = "INTERVAL 9 HOURS"


def _place(at: Column | str, source: int, number: Column | str | None = None, tab: str | None = None,
           row: str | None = None, order: str | None = None) -> Column:
    """Where a movement stands in the common time order; no two movements share a place."""
    col = lambda c, kind: (F.col(c) if isinstance(c, str) else F.lit(None) if c is None else c).cast(kind)
    return F.struct(col(at, "timestamp_ntz").alias("at"), F.lit(source).alias("source"), col(number, "bigint").alias("number"),
                    col(tab, "string").alias("tab"), col(row, "int").alias("row"), col(order, "string").alias("order"))


def _logged(df: DataFrame, kind: str, movement: str, reference: str | None, reference_id: Column, notes: Column) -> DataFrame:
    return df.select("ord", "blank_id", F.lit(kind).alias("kind"), F.col("quantity").cast("bigint").alias("quantity"),
                     F.lit(movement).alias("movement_type"), F.lit(reference).cast("string").alias("reference_type"),
                     reference_id.cast("bigint").alias("reference_id"), notes.alias("notes"))


def _counts(events: DataFrame) -> DataFrame:
    notes = strip(F.col("notes"))
    counts = events.where("event_type = 'stock_count'").withColumn("ord", _place("event_at", 0, "seq"))
    return _logged(counts, "set", "MANUAL_ADJUSTMENT", None, F.lit(None),
                   F.when(notes.isNull() | (notes == ""), F.lit("Manual stock adjustment")).otherwise(notes))


def first_postings(events: DataFrame, blanks: DataFrame) -> DataFrame:
    """``(restock_id, blank_id, ordered, posted)`` of restock orders for known blanks, as first posted."""
    posts = events.where("event_type = 'restock_order' AND restock_id IS NOT NULL").join(blanks, "blank_id", "left_semi")
    first = F.min(F.struct("event_at", "seq", "blank_id", "quantity")).alias("first")
    return posts.groupBy("restock_id").agg(first).select(
        "restock_id", "first.blank_id", F.col("first.quantity").alias("ordered"),
        F.struct("first.event_at", "first.seq").alias("posted"))


def _receipts(events: DataFrame, blanks: DataFrame) -> DataFrame:
    known = (events.where("event_type = 'receipt'").drop("blank_id").join(first_postings(events, blanks), "restock_id")
             .where(F.col("posted") < F.struct("event_at", "seq"))
             .withColumn("quantity", F.coalesce("quantity", "ordered")).withColumn("ord", _place("event_at", 0, "seq")))
    return _logged(known, "add", "RESTOCK", "restock_order", F.col("restock_id"),
                   F.concat(F.lit("Restock received: "), F.col("quantity").cast("string"), F.lit(" units")))


def _deductions(files: DataFrame, tabs: DataFrame) -> DataFrame:
    """The matched first rows of all order ids in demand files and tabs."""
    rows = files.select("order_id", "blank_id", _place("uploaded_at", 1, "upload_id", row="row_no", order="order_id").alias("ord")).unionByName(
        tabs.select("order_id", "blank_id", _place(F.col("pulled_on").cast("timestamp_ntz") + F.expr(PULL_HOUR), 2,
                                                   tab="tab", row="row_no", order="order_id").alias("ord")))
    first = (rows.groupBy("order_id").agg(F.min(F.struct("ord", "blank_id")).alias("first"))
             .select("order_id", "first.*", F.lit(-1).alias("quantity")).where("blank_id IS NOT NULL"))
    return _logged(first, "add", "CSV_DEDUCTION", "import_batch", F.col("ord.number"), F.concat(F.lit("Order "), F.col("order_id")))


def posted_movements(events: DataFrame, blanks: DataFrame, files: DataFrame, tabs: DataFrame) -> DataFrame:
    """Counts, receipts and deductions, each with its place ``ord`` in the time order and no balance yet."""
    return _counts(events).unionByName(_receipts(events, blanks)).unionByName(_deductions(files, tabs))


def first_stock(events: DataFrame, blanks: DataFrame) -> DataFrame:
    """The first stock of new blanks. They have no id yet, so it is logged by name."""
    return create_blanks(events, blanks).where("initial_qty IS NOT NULL").select(
        _place("event_at", 0, "seq").alias("ord"), F.lit(None).cast("bigint").alias("blank_id"), "blank_name", "size",
        F.lit("INITIAL").alias("movement_type"), F.col("initial_qty").cast("bigint").alias("quantity"),
        F.col("initial_qty").cast("bigint").alias("balance_after"), F.lit(None).cast("string").alias("reference_type"),
        F.lit(None).cast("bigint").alias("reference_id"), F.lit("Initial stock entry").alias("notes"),
        F.lit(0).cast("bigint").alias("opening_stock"))


def with_balances(moves: DataFrame, opening: DataFrame) -> DataFrame:
    """:func:`posted_movements` with the stock after each, and counts as differences.

    ``opening`` has ``blank_id, blank_name, size, opening_stock``: the stock
    before the first of ``moves``. Moves of other blanks are left out.
    """
    timeline = stock_timeline(moves.withColumn("chunk", day_number(F.col("ord.at"))), opening)
    change = F.when(F.col("kind") == "set", F.col("quantity") - F.coalesce("stock_before", F.lit(0))).otherwise(F.col("quantity"))
    return timeline.withColumn("quantity", change).withColumnRenamed("stock_after", "balance_after").select(
        "ord", "blank_id", "blank_name", "size", "movement_type", "quantity", "balance_after", "reference_type",
        "reference_id", "notes", "opening_stock")


def timed_movements(events: DataFrame, blanks: DataFrame, files: DataFrame, tabs: DataFrame) -> DataFrame:
    """All movements, numbered from 1 in time order, with their time and the blank's balance after each.

    ``files`` and ``tabs`` are demand rows matched to blanks (``blank_id`` NULL
    if unmatched). Events on unknown blanks or restock orders log nothing.
    """
    opening = blanks.select("blank_id", "blank_name", "size", F.col("current_stock").alias("opening_stock"))
    known = with_balances(posted_movements(events, blanks, files, tabs), opening)
    moves = known.unionByName(first_stock(events, blanks)).drop("opening_stock")
    placed = in_global_order(moves.withColumn("one", F.lit(1)), ["ord"], "one", "movements")
    return placed.select((F.col("position") + 1).alias("movement_id"), *moves.columns[1:], F.col("ord.at").alias("moved_at"))


def stock_movements(events: DataFrame, blanks: DataFrame, files: DataFrame, tabs: DataFrame) -> DataFrame:
    """:func:`timed_movements` with the day of each movement instead of its time."""
    moves = timed_movements(events, blanks, files, tabs)
    return moves.withColumn("moved_at", F.to_date("moved_at")).withColumnRenamed("moved_at", "movement_date")


def stock_after_movements(blanks: DataFrame, movements: DataFrame) -> DataFrame:
    """``blanks`` with the balance after each one's last movement as its stock."""
    last = movements.where("blank_id IS NOT NULL").groupBy("blank_id").agg(
        F.max(F.struct("movement_id", "balance_after")).alias("last"))
    return blanks.join(last, "blank_id", "left").withColumn("current_stock", F.when(
        F.col("last").isNull(), F.col("current_stock")).otherwise(F.col("last.balance_after"))).select(blanks.columns)


def _status_steps(updates: DataFrame, events: DataFrame, posted: DataFrame) -> DataFrame:
    """Receipts and operators' updates of restock orders, whether the order was ``known`` by then and the step ``applied``."""
    receipts = events.where("event_type = 'receipt'").select(
        "restock_id", F.struct(F.col("event_at").alias("at"), F.lit(0).alias("source"), F.col("seq").alias("number")).alias("ord"),
        F.lit("received").alias("status"), F.struct("event_at", "seq").alias("time"))
    changes = updates.select(
        "restock_id", F.struct(F.col("changed_at").alias("at"), F.lit(1).alias("source"), F.col("update_id").alias("number")).alias("ord"),
        "status", F.struct(F.col("changed_at").alias("event_at"), F.lit(2 ** 62).cast("bigint").alias("seq")).alias("time"))
    steps = receipts.unionByName(changes).join(posted, "restock_id", "left")
    known = F.coalesce(F.col("posted") < F.col("time"), F.lit(False))
    applied = known & F.coalesce((F.col("ord.source") == 0) | F.col("status").isin("in_transit", "cancelled"), F.lit(False))
    return steps.withColumn("known", known).withColumn("applied", applied)


def restock_status_changes(updates: DataFrame, events: DataFrame, blanks: DataFrame) -> DataFrame:
    """Each operators' update of a restock order, whether it applied, and the status before and after it.

    An order is in production once posted and received after each receipt.
    Updates to an order not yet posted, or to another status than ``in_transit``
    and ``cancelled``, change nothing.
    """
    judged = _status_steps(updates, events, first_postings(events, blanks).select("restock_id", "posted"))
    earlier = Window.partitionBy("restock_id").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("applied"), F.col("status")), ignorenulls=True).over(earlier)
    old = F.when(F.col("known"), F.coalesce(before, F.lit("in_production")))
    return judged.withColumn("old_status", old).where("ord.source = 1").select(
        F.col("ord.number").alias("update_id"), "restock_id", "status", "applied", "old_status",
        F.when(F.col("applied"), F.col("status")).otherwise(F.col("old_status")).alias("new_status"))


def restock_statuses(updates: DataFrame, events: DataFrame, blanks: DataFrame) -> DataFrame:
    """``(restock_id, status)`` of every posted restock order after all receipts and updates."""
    posted = first_postings(events, blanks).select("restock_id", "posted")
    last = (_status_steps(updates, events, posted).where("applied").groupBy("restock_id")
            .agg(F.max_by("status", "ord").alias("status")))
    return posted.join(last, "restock_id", "left").select("restock_id", F.coalesce("status", F.lit("in_production")).alias("status"))


def rejected_updates(changes: DataFrame) -> DataFrame:
    """Updates among :func:`restock_status_changes` that changed nothing, each with its reason."""
    reason = F.when(F.col("old_status").isNull(), "no such order was posted yet").otherwise("unknown status")
    return changes.where(~F.col("applied")).select("update_id", "restock_id", "status", reason.alias("reason"))
