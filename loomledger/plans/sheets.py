"""Sheet jobs: scheduled demand tabs and stock-count sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomledger.operators import stock_sheet_sync
from loomledger.operators.matching import resolve_pairs
from loomledger.operators.sheet_import import SheetImport
from loomledger.sources import demand_sheets, stock_sheet
from loomledger.tables import Tables


def _import(spark: SparkSession, folder: str) -> SheetImport:
    t = Tables(spark, folder)
    return SheetImport(t.demand_sheet_cells, t.sku_mappings, t.blanks, t.keyword_rules)


def parse_demand_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows of pulled sheet tabs, columns found by header words."""
    return demand_sheets.parse_demand_sheets(Tables(spark, folder).demand_sheet_cells)


def resolve_blanks_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    """Blank matches of sheet demand with tiers 1 to 3."""
    t = Tables(spark, folder)
    return resolve_pairs(demand_sheets.parse_demand_sheets(t.demand_sheet_cells), t.sku_mappings, t.blanks,
                         t.keyword_rules, max_tier=3)


def import_demand_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sheet demand: one row per fresh order id."""
    return _import(spark, folder).demand()


def sheet_import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull and per day: data rows, deducted, unmatched and skipped."""
    return _import(spark, folder).summary()


def unpivot_stock_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One row per garment, colour and size of the stock-count sheets."""
    return stock_sheet.unpivot_stock_sheet(Tables(spark, folder).stock_sheet_cells).drop("size_order")


def sync_stock_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The blank catalog reconciled to the stock-count sheets."""
    t = Tables(spark, folder)
    return stock_sheet_sync.sync_stock_sheet(t.stock_sheet_cells, t.blanks)


def stock_sheet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: cells created, updated and unchanged."""
    t = Tables(spark, folder)
    return stock_sheet_sync.stock_sheet_summary(t.stock_sheet_cells, t.blanks)
