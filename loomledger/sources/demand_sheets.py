"""Pulled marketplace sheet tabs (ragged cell grids) to demand rows.

A grid is the rows of one ``(tab, pulled_on)``; identical rows count once and
``row_no`` 0 is the header. Each header, trimmed and lower-cased, takes the
first role it matches; when several headers take a role, the rightmost wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.text import strip

GRID = ["tab", "pulled_on"]


def header_role(header: Column) -> Column:
    """The role a header plays: order, product, size, status, or an unused one."""
    h = F.lower(strip(header))
    return (F.when(h.contains("order") & h.contains("id"), F.lit("order"))
            .when(h.contains("sourcex") | h.contains("sx"), F.lit("sx"))
            .when(h.contains("product"), F.lit("product"))
            .when(h.contains("size"), F.lit("size"))
            .when(h.contains("status"), F.lit("status"))
            .when(h.contains("created") | h.contains("date"), F.lit("date")))


def grid_rows(cells: DataFrame) -> DataFrame:
    """Distinct rows of each grid."""
    return cells.select(*GRID, "row_no", "cells").distinct()


def grid_columns(rows: DataFrame) -> DataFrame:
    """Per grid: the 1-based position of the order, product, size and status columns (NULL if none)."""
    headers = rows.filter(F.col("row_no") == 0).select(
        *GRID, F.posexplode("cells").alias("pos", "header"))
    roles = headers.select(*GRID, (F.col("pos") + 1).alias("pos"), header_role(F.col("header")).alias("role"))
    pick = {r: F.max(F.when(F.col("role") == r, F.col("pos"))).alias(f"{r}_col")
            for r in ("order", "product", "size", "status")}
    return roles.groupBy(*GRID).agg(*pick.values())


def _cell(pos_col: str) -> Column:
    return F.when(F.col(pos_col).isNotNull(),
                  strip(F.coalesce(F.get(F.col("cells"), F.col(pos_col) - 1), F.lit(""))))


def sheet_data(cells: DataFrame) -> DataFrame:
    """Every data row of every grid with its typed values and whether it is kept.

    Grids without an order or product column have ``usable`` false.
    """
    rows = grid_rows(cells)
    cols = grid_columns(rows)
    data = rows.filter(F.col("row_no") > 0).join(cols, GRID, "left")
    usable = F.col("order_col").isNotNull() & F.col("product_col").isNotNull()
    status = F.when(F.col("status_col").isNull(), F.lit("paid")).otherwise(F.lower(_cell("status_col")))
    typed = data.select(
        *GRID, "row_no", usable.alias("usable"),
        _cell("order_col").alias("order_id"), _cell("product_col").alias("product"),
        F.coalesce(_cell("size_col"), F.lit("")).alias("size"), status.alias("status"))
    keep = (F.col("usable") & (F.col("order_id") != "") & (F.col("product") != "")
            & (F.col("status") != "cancelled"))
    return typed.withColumn("kept", F.coalesce(keep, F.lit(False)))


def parse_demand_sheets(cells: DataFrame) -> DataFrame:
    """Kept demand rows of every grid."""
    return (sheet_data(cells).filter("kept")
            .select(*GRID, "row_no", "order_id", "product", "size", "status"))
