"""Pulled stock-count sheets against the stock that the ledger had at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.as_of import last_before
from loomledger.operators.ledger import day_number
from loomledger.operators.stock_sheet_sync import sheet_cells


def stock_count_variance(cells: DataFrame, blanks: DataFrame, movements: DataFrame) -> DataFrame:
    """Counted stock, ledger stock and their difference, per sheet, blank name and size.

    ``movements`` has ``blank_id, movement_id, moved_at, balance_after``. A blank
    not moved before the sheet was pulled counts with its opening stock. Of
    repeated cells the last counts. Cells that name no blank keep their row.
    """
    counted = sheet_cells(cells).groupBy("sheet_id", "blank_name", "size").agg(
        F.max_by("qty", "apply_order").cast("bigint").alias("counted"), F.max("pulled_at").alias("moved_at"))
    known = blanks.groupBy("blank_name", "size").agg(
        F.min("blank_id").alias("blank_id"), F.min_by("current_stock", "blank_id").alias("opening_stock"))
    matched = counted.join(known, ["blank_name", "size"], "left")
    asked = matched.where("blank_id IS NOT NULL")
    stated = last_before(asked, movements.where("blank_id IS NOT NULL"), ["blank_id"], "moved_at", "movement_id", "balance_after",
                         day_number(F.col("moved_at")))
    ledger = F.when(F.col("found"), F.col("balance_after")).otherwise(F.col("opening_stock")).cast("bigint")
    columns = ["sheet_id", "blank_name", "size", "blank_id", "counted"]
    none = F.lit(None).cast("bigint")
    return (stated.select(*columns, ledger.alias("ledger_stock"), (F.col("counted") - F.coalesce(ledger, F.lit(0))).alias("variance"))
            .unionByName(matched.where("blank_id IS NULL").select(*columns, none.alias("ledger_stock"), none.alias("variance"))))
