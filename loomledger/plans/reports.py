"""Cross-area jobs: run history, ledger balance, estimates and buyer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.operators import buyer_groups, ledger, order_history, sketches, stock_sheet_sync
from loomledger.operators import demand as demand_ops
from loomledger.operators import orders as order_ops
from loomledger.operators.movements import PULL_HOUR
from loomledger.operators.order_reports import top_ranked
from loomledger.operators.sheet_import import SheetImport
from loomledger.sources import order_feed
from loomledger.tables import Tables


def _imports(t: Tables) -> DataFrame:
    """Every recorded import: uploaded files, pulled demand tabs (at 09:00 of their day) and stock sheets."""
    uploads = demand_ops.DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules).batches()
    pulls = SheetImport(t.demand_sheet_cells, t.sku_mappings, t.blanks, t.keyword_rules).summary().where("tab != 'ALL'")
    at_nine = F.col("pulled_on").cast("timestamp_ntz") + F.expr(PULL_HOUR)
    columns = lambda kind, batch: [F.lit(kind).alias("kind"), batch.cast("bigint").alias("batch_id"), "file_name",
                                   F.col("order_count").cast("int").alias("order_count"), "imported_at"]
    none = F.lit(None)
    return (uploads.select(*columns(0, F.col("batch_id")))
            .unionByName(pulls.withColumn("imported_at", at_nine).select(*columns(1, none)))
            .unionByName(stock_sheet_sync.sheet_batches(t.stock_sheet_cells).select(*columns(2, none))))


def recent_runs(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """The newest imports of any kind with the latest import time and latest sync run."""
    t = Tables(spark, folder)
    runs = t.order_payloads.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    latest_run = runs.agg(F.max_by("run_id", F.struct("started_at", "run_id"))).scalar()
    order = [F.col("imported_at").desc(), F.col("kind"), F.col("batch_id").desc(), F.col("file_name")]
    top = top_ranked(_imports(t), order, 1, k)
    return top.select("rank", "batch_id", "file_name", "imported_at", "order_count",
                      F.max("imported_at").over(Window.partitionBy()).alias("latest_import"), latest_run.alias("latest_run_id"))


def ledger_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock plus movements against closing stock, per blank."""
    t = Tables(spark, folder)
    imp = demand_ops.DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)
    deductions = imp.fresh.filter(F.col("blank_id").isNotNull()).select("blank_id", "uploaded_at", "upload_id", "row_no")
    return ledger.ledger_balance_check(t.inventory_events, t.blanks, deductions)


def _orders(spark, folder):
    return order_ops.order_snapshot(order_feed.counted_payloads(Tables(spark, folder).order_payloads))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per store and month."""
    return sketches.approx_distinct_buyers(_orders(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Order-value quantiles per store."""
    return sketches.approx_order_value_quantiles(_orders(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding at least one percent of live units."""
    counted = order_feed.counted_payloads(Tables(spark, folder).order_payloads)
    return sketches.heavy_hitter_products(order_ops.order_snapshot(counted), order_ops.line_items_snapshot(counted))


def cross_store_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records linked across stores into buyer groups."""
    return buyer_groups.buyer_groups(_orders(spark, folder))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each month come back to any store in later months."""
    orders = staged(_orders(spark, folder).select("customer_id", "customer_email", "customer_phone", "created_at", "total_price",
                                                  "financial_status", "cancelled_at"), "buyer-orders")
    return order_history.buyer_retention(orders, buyer_groups.buyer_groups(orders))
