"""Stock corrections for imported demand.

The import takes one unit per order when it first sees it. Two things can make
that wrong later: the marketplace lists the order as cancelled, so the unit
comes back; or an operator maps a product that had no blank at the time, so its
orders still have to be deducted.

Corrections follow from the whole import, so a rerun gives the same ones and
corrects no order twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.ordering import running_sum
from loomledger.functions.staging import join_small, staged
from loomledger.operators.demand import DemandImport
from loomledger.operators.triage import triage_unmapped


def order_corrections(demand: DataFrame, listing: DataFrame, triaged: DataFrame) -> DataFrame:
    """One row per order to correct, with the place ``listed`` of the last row that named it.

    ``demand`` has each imported order's ``order_id, product, size, blank_id``,
    ``listing`` the last status of every listed order, and ``triaged`` the
    operators' decisions per ``(product, size)``.
    """
    mapped = triaged.where("mapped_rows > 0 AND mapped_blank_id IS NOT NULL").select("product", "size", "mapped_blank_id")
    orders = join_small(demand.select("order_id", "product", "size", "blank_id").join(listing, "order_id"),
                        staged(mapped, "mapped-later"), ["product", "size"], "left")
    cancelled = F.col("status") == "cancelled"
    correction = (F.when(F.col("blank_id").isNotNull() & cancelled, "return")
                  .when(F.col("blank_id").isNull() & ~cancelled & F.col("mapped_blank_id").isNotNull(), "late_deduction"))
    return orders.withColumn("correction", correction).where("correction IS NOT NULL").select(
        "order_id", "correction", F.coalesce("blank_id", "mapped_blank_id").cast("bigint").alias("blank_id"),
        F.when(F.col("correction") == "return", 1).otherwise(-1).cast("bigint").alias("quantity"), "listed")


def triaged_queue(imp: DemandImport, events: DataFrame) -> DataFrame:
    """The import's unmatched queue after operators' map and skip decisions."""
    known = imp.mappings.select("product", "size").unionByName(imp.learned_mappings().select("product", "size"))
    return triage_unmapped(imp.unmapped_rows(), events, known)


def import_corrections(imp: DemandImport, events: DataFrame) -> DataFrame:
    """:func:`order_corrections` of an import, with the decisions among ``events``."""
    return order_corrections(imp.demand(), imp.last_listing(), triaged_queue(imp, events))


def correction_movements(corrections: DataFrame, blanks: DataFrame) -> DataFrame:
    """Each correction as a stock movement, in the order of the listings, with the blank's balance after it.

    ``blanks`` hold the stock that the import left. A late deduction on a blank
    that the catalog lacks has no balance.
    """
    placed = corrections.select("*", "listed.uploaded_at", "listed.upload_id", "listed.row_no")
    moved = running_sum(placed, ["blank_id"], ["uploaded_at", "upload_id"], ["row_no", "order_id"], F.col("quantity"), "moved")
    returned = F.col("correction") == "return"
    return moved.join(blanks.select("blank_id", "current_stock"), "blank_id", "left").select(
        "order_id", "blank_id", F.when(returned, "CSV_RETURN").otherwise("CSV_DEDUCTION").alias("movement_type"), "quantity",
        (F.col("current_stock") + F.col("moved")).cast("bigint").alias("balance_after"),
        F.lit("import_batch").alias("reference_type"), F.col("upload_id").alias("reference_id"),
        F.concat(F.when(returned, "Cancelled order ").otherwise("Mapped later: order "), "order_id").alias("notes"),
        F.to_date("uploaded_at").alias("movement_date"))


def corrected_stock(corrections: DataFrame, blanks: DataFrame) -> DataFrame:
    """``blanks`` with all corrections added to their stock."""
    sums = corrections.groupBy("blank_id").agg(F.sum("quantity").alias("corrected"))
    return (blanks.join(sums, "blank_id", "left")
            .withColumn("current_stock", F.col("current_stock") + F.coalesce("corrected", F.lit(0))).select(blanks.columns))
