"""Pulled stock-count sheets (wide grids) to one row per garment, colour and size.

The lowest row of a sheet is its header. Standard sizes are found by their
upper-cased header (first occurrence); when none is found they are columns
3 to 8. The garment is written on a group's first row only and is carried
down; a row with fewer than two cells is skipped and carries nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.text import strip

STOCK_SIZES = ("XS", "S", "M", "L", "XL", "XXL")

# A plain decimal number: optional sign, digits, optional fraction and exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_quantity(cell):
    """Truncate a plain decimal number toward zero; anything else (or nothing) is 0."""
    text = strip(F.coalesce(cell, F.lit("")))
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double").try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def unpivot_stock_sheet(cells: DataFrame) -> DataFrame:
    """``(sheet_id, row_no, garment_type, color, size, qty)`` per data row and found size."""
    rows = cells.select("sheet_id", "row_no", "cells").distinct()
    first_row = rows.groupBy("sheet_id").agg(F.min("row_no").alias("header_row"))
    rows = rows.join(first_row, "sheet_id")
    header = (rows.filter(F.col("row_no") == F.col("header_row"))
              .select("sheet_id", F.transform("cells", lambda c: F.upper(strip(c))).alias("h")))
    found = [F.array_position("h", s) for s in STOCK_SIZES]
    any_found = F.greatest(*found) > 0
    positions = header.select(
        "sheet_id",
        F.array(*[F.struct(F.lit(s).alias("size"), F.lit(i).alias("size_order"),
                           F.when(any_found, f).otherwise(F.lit(3 + i)).alias("pos"))
                  for i, (s, f) in enumerate(zip(STOCK_SIZES, found))]).alias("sizes"))
    data = rows.filter((F.col("row_no") > F.col("header_row")) & (F.size("cells") >= 2))
    first = strip(F.coalesce(F.get(F.col("cells"), 0), F.lit("")))
    by_row = Window.partitionBy("sheet_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = data.select(
        "sheet_id", "row_no", "cells",
        F.last(F.nullif(first, F.lit("")), ignorenulls=True).over(by_row).alias("garment_type"),
        F.upper(strip(F.coalesce(F.get(F.col("cells"), 1), F.lit("")))).alias("color"))
    kept = carried.filter(F.col("garment_type").isNotNull() & (F.col("color") != ""))
    cells_out = (kept.join(positions, "sheet_id")
                 .select("sheet_id", "row_no", "garment_type", "color", "cells",
                         F.explode(F.filter("sizes", lambda s: s["pos"] > 0)).alias("s")))
    return cells_out.select(
        "sheet_id", "row_no", "garment_type", "color", F.col("s.size").alias("size"),
        parse_quantity(F.get(F.col("cells"), F.col("s.pos") - 1)).alias("qty"),
        F.col("s.size_order").alias("size_order"))
