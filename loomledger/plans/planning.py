"""Planning jobs: demand forecasts, stock cover and the learned title classifier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.operators import forecast, ledger, orders, print_plan, title_model
from loomledger.operators.classify import classify_titles
from loomledger.operators.demand import DemandImport
from loomledger.sources import order_feed
from loomledger.sources.demand_csv import parse_demand_csv
from loomledger.tables import Tables


def _import(t: Tables) -> DemandImport:
    return DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)


def demand_forecast(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily demand forecast per blank from matched demand history."""
    return forecast.demand_forecast(_import(Tables(spark, folder)).fresh, as_of)


def days_to_stockout(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Burn rate, days of cover and reorder quantity per active blank.

    Stock is the closing stock after counts, receipts and demand deductions
    applied in time order.
    """
    t = Tables(spark, folder)
    imp = _import(t)
    matched = imp.fresh.filter(F.col("blank_id").isNotNull())
    deductions = matched.select("blank_id", "uploaded_at", "upload_id", "row_no")
    balance = ledger.ledger_balance_check(t.inventory_events, t.blanks, deductions)
    closing = (t.blanks.select("blank_id", F.col("current_stock").alias("snapshot"))
               .join(balance.select("blank_id", "closing_stock"), "blank_id", "left")
               .select("blank_id", F.coalesce("closing_stock", "snapshot").alias("closing_stock")))
    used = matched.select("blank_id", F.to_date("uploaded_at").alias("movement_date"))
    return forecast.days_to_stockout(t.blanks, used, closing, as_of)


def blanks_for_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Blanks that open store orders need, against stock."""
    t = Tables(spark, folder)
    counted = order_feed.counted_payloads(t.order_payloads)
    return print_plan.blanks_for_open_orders(orders.order_snapshot(counted), orders.line_items_snapshot(counted),
                                             t.blanks, t.sku_mappings, t.keyword_rules)


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock for the lines of open store orders, oldest order first, and the orders that can be printed in full."""
    t = Tables(spark, folder)
    counted = order_feed.counted_payloads(t.order_payloads)
    return print_plan.allocate_stock(orders.order_snapshot(counted), orders.line_items_snapshot(counted),
                                     t.blanks, t.sku_mappings, t.keyword_rules)


def title_garment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learned garment for each distinct demand title the keyword rules leave unlabelled."""
    t = Tables(spark, folder)
    model = title_model.fit_title_model(title_model.labelled_titles(t.sku_mappings, t.blanks))
    titles = parse_demand_csv(t.csv_uploads).select("product").distinct()
    missed = classify_titles(titles, t.keyword_rules).filter(F.col("garment_type").isNull()).select("product")
    return title_model.predict_garments(model, missed, "product")
