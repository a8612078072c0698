"""The packing-list export: filtered orders with one row per line, as CSV text columns.

An order without lines still gives one row. Text is empty for NULL and ''.
The phone is the first non-NULL of the shipping, order and customer phones
(an empty shipping phone therefore hides the others), a quantity of 0 prints
as empty, and the order total repeats on every line of the order. Rows run
newest first (no creation time last), then store, then order id descending,
then line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.text import strip
from loomledger.operators.orders import ORDER_KEY

#: Export columns in file order, with the header each one is written under.
PICK_LIST_HEADERS = [
    "Order", "Order #", "Store", "Created", "Payment", "Fulfillment", "Currency", "Total",
    "Customer Name", "Email", "Phone", "Ship To", "Address 1", "Address 2", "City", "Province", "ZIP", "Country",
    "SKU", "Item", "Variant", "Qty", "Unit Price", "Note", "Tags",
]

#: CSV writer options for standard quoting with empty strings kept empty.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def pick_list(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The export rows of ``orders`` (already filtered), with sort columns ``_o*``."""
    lines = items.select(*ORDER_KEY, "line_no", "sku", F.col("title").alias("item_title"), "variant_title",
                         "quantity", F.col("price").alias("unit_price"))
    joined = orders.join(lines, ORDER_KEY, "left")
    name = strip(F.concat(_text("customer_first_name"), F.lit(" "), _text("customer_last_name")))
    cols = [
        _text("name"), _text("order_number"), _text("store_prefix"),
        F.coalesce(F.date_format("created_at", "yyyy-MM-dd HH:mm"), F.lit("")),
        _text("financial_status"), _text("fulfillment_status"), _text("currency"), _text("total_price"),
        name, _text("email"),
        F.coalesce(F.coalesce("shipping_phone", "phone", "customer_phone"), F.lit("")),
        _text("shipping_name"), _text("shipping_address1"), _text("shipping_address2"), _text("shipping_city"),
        _text("shipping_province"), _text("shipping_zip"), _text("shipping_country"),
        _text("sku"), _text("item_title"), _text("variant_title"),
        F.when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, F.lit("")).otherwise(F.col("quantity").cast("string")),
        _text("unit_price"), _text("note"), _text("tags"),
    ]
    return joined.select(
        *[c.alias(h) for c, h in zip(cols, PICK_LIST_HEADERS)],
        F.col("created_at").alias("_o_created"), F.col("store_prefix").alias("_o_store"),
        F.col("order_id").alias("_o_order"), F.col("line_no").alias("_o_line"))


def export_order(df: DataFrame) -> DataFrame:
    """File order of :func:`pick_list` rows, then without the sort columns."""
    return (df.orderBy(F.col("_o_created").desc_nulls_last(), F.col("_o_store"), F.col("_o_order").desc(),
                       F.col("_o_line").asc_nulls_last())
            .drop("_o_created", "_o_store", "_o_order", "_o_line"))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ordered export rows as CSV parts under ``path``; their names follow the order."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_pick_list(df: DataFrame, path: str) -> None:
    """Write :func:`pick_list` rows as CSV parts in file order under ``path``."""
    write_csv(export_order(df), path)
