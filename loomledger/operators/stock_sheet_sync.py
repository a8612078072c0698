"""Reconciling the blank catalog to pulled stock-count sheets.

Sheets apply in ``(pulled_at, sheet_id)`` order and cells in ``(row_no, size
order)``. A cell's key is ``("{GARMENT} - {COLOR}", size)``, matched exactly
against ``(blank_name, size)``: a known blank takes the cell's quantity, an
unknown key creates a blank. Only cells of the same key depend on each other,
so each cell is classified against the previous cell of its key (``lag``) or,
for the first, against the catalog snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.sources.stock_sheet import unpivot_stock_sheet

NEW_BLANK_LEAD_TIME = 21


def sheet_cells(cells: DataFrame) -> DataFrame:
    """Unpivoted cells with their blank key and apply order."""
    pulled = cells.groupBy("sheet_id").agg(F.min("pulled_at").alias("pulled_at"))
    return (unpivot_stock_sheet(cells).join(pulled, "sheet_id")
            .withColumn("blank_name", F.concat(F.upper("garment_type"), F.lit(" - "), F.col("color")))
            .withColumn("apply_order", F.struct("pulled_at", "sheet_id", "row_no", "size_order")))


def classified_cells(cells: DataFrame, blanks: DataFrame) -> DataFrame:
    """Each cell as ``created``, ``updated`` or ``unchanged`` against the state before it."""
    staged = sheet_cells(cells)
    key = ["blank_name", "size"]
    by_key = Window.partitionBy(*key).orderBy("apply_order")
    staged = staged.withColumn("prev_qty", F.lag("qty").over(by_key)) \
        .withColumn("first_of_key", F.row_number().over(by_key) == 1)
    known = blanks.select(*key, F.col("current_stock").alias("snapshot_stock"), F.lit(True).alias("known"))
    joined = staged.join(known, key, "left")
    exists_before = ~F.col("first_of_key") | F.coalesce(F.col("known"), F.lit(False))
    before = F.when(F.col("first_of_key"), F.col("snapshot_stock")).otherwise(F.col("prev_qty"))
    outcome = (F.when(~exists_before, F.lit("created"))
               .when(F.coalesce(before, F.lit(0)) == F.col("qty"), F.lit("unchanged"))
               .otherwise(F.lit("updated")))
    return joined.withColumn("outcome", outcome)


def stock_sheet_summary(cells: DataFrame, blanks: DataFrame) -> DataFrame:
    """Per sheet: fetched rows and how many cells created, updated or left blanks unchanged."""
    counted = (classified_cells(cells, blanks).groupBy("sheet_id")
               .agg(F.count(F.lit(1)).alias("cells"),
                    *[F.count_if(F.col("outcome") == o).alias(o) for o in ("created", "updated", "unchanged")]))
    fetched = (cells.select("sheet_id", "row_no").distinct().groupBy("sheet_id")
               .agg(F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).alias("fetched_rows")))
    return (fetched.join(counted, "sheet_id", "left")
            .select("sheet_id", F.col("fetched_rows").cast("bigint"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("cells", "created", "updated", "unchanged")]))


def sync_stock_sheet(cells: DataFrame, blanks: DataFrame) -> DataFrame:
    """The blank catalog after all sheets; new blanks have no id yet."""
    staged = sheet_cells(cells)
    key = ["blank_name", "size"]
    per_key = (staged.groupBy(*key)
               .agg(F.max_by("qty", "apply_order").alias("sheet_qty"),
                    F.min_by(F.struct("garment_type", "color"), "apply_order").alias("first")))
    existing = blanks.select("blank_id", *key, "garment_type", "color", "current_stock",
                             "lead_time_days", "is_active")
    merged = existing.join(per_key, key, "full_outer")
    is_new = F.col("blank_id").isNull()
    return merged.select(
        *key, "blank_id",
        F.when(is_new, F.col("first.garment_type")).otherwise(F.col("garment_type")).alias("garment_type"),
        F.when(is_new, F.col("first.color")).otherwise(F.col("color")).alias("color"),
        F.coalesce("sheet_qty", "current_stock").cast("bigint").alias("current_stock"),
        F.when(is_new, F.lit(NEW_BLANK_LEAD_TIME)).otherwise(F.col("lead_time_days")).cast("int")
        .alias("lead_time_days"),
        F.when(is_new, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"))


def sheet_batches(cells: DataFrame) -> DataFrame:
    """One import batch per sheet with cells, counting its cells."""
    per_sheet = (sheet_cells(cells).groupBy("sheet_id")
                 .agg(F.count(F.lit(1)).cast("int").alias("order_count"), F.min("pulled_at").alias("imported_at")))
    return per_sheet.select(F.concat(F.lit("sheet:"), F.col("sheet_id")).alias("file_name"),
                            "order_count", "imported_at")
