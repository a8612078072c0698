"""Uploaded marketplace demand files (CSV text) to typed demand rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.text import strip
from loomledger.sources.csv_files import read_csv_files
from loomledger.sources.csv_text import explode_records, header_position, value_at

#: Demand file headers, matched exactly, and the column each one fills.
DEMAND_HEADERS = {
    "order_id": "Order ID",
    "inventory_id": "Inventory ID",
    "product": "Product",
    "brand": "Brand",
    "size": "Size",
    "status": "Status",
    "order_date": "Created At",
}

ORDER_DATE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def demand_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(F.col("form") == "demand")


def parse_local_time(text):
    """Zone-less time from ``year-month-day hour:minute:second``; NULL when empty or in another form."""
    return F.when(text.rlike(ORDER_DATE), text.try_cast("timestamp_ntz"))


def typed_orders(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Split records (``header``, ``row_no``, ``cells``) as typed demand rows; those without an order id are dropped.

    Values are trimmed and status is lower-cased; an empty product is kept.
    """
    values = {
        col: strip(F.coalesce(value_at(F.col("cells"), header_position(F.col("header"), name)), F.lit("")))
        for col, name in DEMAND_HEADERS.items()
    }
    typed = rows.select(
        *keep, "row_no",
        values["order_id"].alias("order_id"),
        values["inventory_id"].alias("inventory_id"),
        values["product"].alias("product"),
        values["brand"].alias("brand"),
        values["size"].alias("size"),
        F.lower(values["status"]).alias("status"),
        parse_local_time(values["order_date"]).alias("order_date"),
    )
    return typed.filter(F.col("order_id") != "")


def listed_orders(uploads: DataFrame) -> DataFrame:
    """One typed row per data record with an order id of every demand upload, cancelled ones and repeats included."""
    return typed_orders(explode_records(demand_uploads(uploads), "content", ["upload_id"]), ["upload_id"])


def read_demand_files(spark: SparkSession, path: str) -> DataFrame:
    """Demand rows of CSV files on shared storage, each read by many tasks, without rows of status ``cancelled``."""
    return typed_orders(read_csv_files(spark, path), ["file"]).filter(F.col("status") != "cancelled")


def parse_demand_csv(uploads: DataFrame) -> DataFrame:
    """:func:`listed_orders` without rows of status ``cancelled``."""
    return listed_orders(uploads).filter(F.col("status") != "cancelled")
