"""Reading the input tables of a folder.

Every table lives in ``{folder}/{name}.parquet``. Reads go through Spark's
Parquet source, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Inputs the jobs read, by name.
INPUT_TABLES = (
    "store_registry", "keyword_rules", "blanks", "sku_mappings", "order_payloads",
    "fulfillment_orders", "order_actions", "csv_uploads", "demand_sheet_cells",
    "stock_sheet_cells", "inventory_events", "product_pages", "restock_updates",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).blanks``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
