"""Jobs that write their tables, and the scheduled nightly run.

Every writer takes an output folder and overwrites its own tables there, so a
rerun on the same input leaves every table unchanged. ``dry_run`` computes the
same results and writes no table. Each returns its tables by name, read back
from where they were written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.operators import catalog as catalog_ops
from loomledger.operators import (catalog_updates, demand_corrections, export, ledger, movements, order_actions, stock_sheet_sync,
                                  sync_log, triage)
from loomledger.operators import order_reports as reports
from loomledger.operators import orders as order_ops
from loomledger.operators.demand import DemandImport
from loomledger.operators.sheet_import import SheetImport
from loomledger.plans import orders, stock
from loomledger.session import checkpoint_root
from loomledger.sources import catalog_csv, order_feed
from loomledger.sources.demand_sheets import parse_demand_sheets
from loomledger.tables import Tables

REPORT_AS_OF = dt.date(2025, 6, 30)


def _write(tables: dict[str, DataFrame], out_dir: str | None, dry_run: bool) -> dict[str, DataFrame]:
    if not out_dir or dry_run:
        return tables
    written = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return written


def run_order_sync(spark: SparkSession, folder: str, out_dir: str | None = None,
                   dry_run: bool = False) -> dict[str, DataFrame]:
    """Orders, lines, shipments, store stamps, sync runs and quarantined fetches.

    Payloads are parsed once, into a table in the shared checkpoint folder that
    all six read.
    """
    t = Tables(spark, folder)
    fetches = staged(order_feed.typed_fetches(t.order_payloads), "order-fetches")
    counted = fetches.filter(F.col("status") == "ok")
    tables = {
        "shop_orders": order_ops.whole_orders(counted),
        "order_items": order_ops.line_items_snapshot(counted),
        "fulfillments": order_ops.fulfillments_snapshot(counted),
        "stores": sync_log.store_sync_state(fetches, t.store_registry),
        "sync_runs": sync_log.sync_run_summary(fetches),
        "fetch_errors": order_feed.quarantined_fetches(fetches),
    }
    return _write(tables, out_dir, dry_run)


def run_order_actions(spark: SparkSession, folder: str, out_dir: str | None = None,
                      dry_run: bool = False) -> dict[str, DataFrame]:
    """Order status after accepted actions, the shipments they add, and the fulfilment outbox."""
    t = Tables(spark, folder)
    counted = order_feed.counted_payloads(t.order_payloads)
    orders = order_ops.order_snapshot(counted)
    shipments = order_ops.fulfillments_snapshot(counted)
    tables = {
        "order_status": order_actions.apply_order_actions(orders, t.order_actions),
        "added_fulfillments": order_actions.applied_fulfillments(orders, t.order_actions, shipments),
        "fulfillment_outbox": order_actions.fulfillment_requests(t.order_actions, t.fulfillment_orders),
    }
    return _write(tables, out_dir, dry_run)


def run_demand_import(spark: SparkSession, folder: str, out_dir: str | None = None,
                      dry_run: bool = False) -> dict[str, DataFrame]:
    """The upload import: demand, movements, batches, queue, learned mappings, new stock."""
    t = Tables(spark, folder)
    imp = DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)
    tables = {
        "demand": imp.demand(),
        "stock_movements": imp.movements().drop("uploaded_at", "upload_id", "row_no"),
        "import_batches": imp.batches(),
        "unmapped_skus": imp.unmapped_rows(),
        "learned_mappings": imp.learned_mappings(),
        "blanks": imp.closing_stock(),
    }
    return _write(tables, out_dir, dry_run)


def run_demand_corrections(spark: SparkSession, folder: str, out_dir: str | None = None,
                           dry_run: bool = False) -> dict[str, DataFrame]:
    """Corrections of the upload import: their movements, and every blank's stock with them."""
    t = Tables(spark, folder)
    imp = DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)
    corrections, blanks = staged(demand_corrections.import_corrections(imp, t.inventory_events), "corrections"), imp.closing_stock()
    tables = {
        "correction_movements": demand_corrections.correction_movements(corrections, blanks),
        "corrected_blanks": demand_corrections.corrected_stock(corrections, blanks),
    }
    return _write(tables, out_dir, dry_run)


def run_sheet_import(spark: SparkSession, folder: str, out_dir: str | None = None,
                     dry_run: bool = False, day: dt.date | None = None) -> dict[str, DataFrame]:
    """The scheduled import of demand tabs, and the stock it leaves.

    With ``day`` only the tabs of the last pull day up to ``day`` are imported;
    orders of earlier tabs count as stored.
    """
    t = Tables(spark, folder)
    cells, seen = t.demand_sheet_cells, None
    if day:
        pulled = cells.filter(F.col("pulled_on") <= F.lit(day)).agg(F.max("pulled_on")).first()[0]
        seen = parse_demand_sheets(cells.filter(F.col("pulled_on") < F.lit(pulled)))
        cells = cells.filter(F.col("pulled_on") == F.lit(pulled))
    imp = SheetImport(cells, t.sku_mappings, t.blanks, t.keyword_rules, seen)
    tables = {
        "sheet_demand": imp.demand(),
        "sheet_movements": imp.movements(),
        "sheet_batches": imp.summary().filter(F.col("tab") != "ALL"),
        "sheet_learned_mappings": imp.learned_mappings(),
        "sheet_unmapped": imp.fresh.filter(F.col("blank_id").isNull()).select(
            "product", "size", "tab", "pulled_on", F.lit("pending").alias("status")),
        "sheet_blanks": imp.closing_stock(),
    }
    return _write(tables, out_dir, dry_run)


def run_stock_sheet_sync(spark: SparkSession, folder: str, out_dir: str | None = None,
                         dry_run: bool = False) -> dict[str, DataFrame]:
    """Reconcile the catalog to the stock-count sheets; no movement is logged for overwrites."""
    t = Tables(spark, folder)
    tables = {
        "blanks_synced": stock_sheet_sync.sync_stock_sheet(t.stock_sheet_cells, t.blanks),
        "stock_sheet_summary": stock_sheet_sync.stock_sheet_summary(t.stock_sheet_cells, t.blanks),
        "stock_sheet_batches": stock_sheet_sync.sheet_batches(t.stock_sheet_cells),
    }
    return _write(tables, out_dir, dry_run)


def run_stock_events(spark: SparkSession, folder: str, out_dir: str | None = None,
                     dry_run: bool = False) -> dict[str, DataFrame]:
    """The stock ledger: movements, restock orders with status, and new blank stock."""
    t = Tables(spark, folder)
    led = ledger.StockLedger(t.inventory_events, t.blanks)
    created = catalog_updates.create_blanks(t.inventory_events, t.blanks)
    tables = {
        "adjustments": led.adjustments(),
        "restock_movements": led.receipts(),
        "restocks": led.restocks(),
        "blank_stock": led.closing(),
        "created_blanks": created.drop("event_at"),
        "initial_movements": catalog_updates.initial_movements(created),
        "edited_blanks": catalog_updates.edit_blanks(t.inventory_events, t.blanks),
    }
    return _write(tables, out_dir, dry_run)


def run_stock_ledger(spark: SparkSession, folder: str, out_dir: str | None = None,
                     dry_run: bool = False) -> dict[str, DataFrame]:
    """The movement table of all kinds, and every blank's stock after its last movement."""
    moves = stock.stock_movements(spark, folder)
    tables = {"stock_ledger": moves, "ledger_blanks": movements.stock_after_movements(Tables(spark, folder).blanks, moves)}
    return _write(tables, out_dir, dry_run)


def run_restock_updates(spark: SparkSession, folder: str, out_dir: str | None = None,
                        dry_run: bool = False) -> dict[str, DataFrame]:
    """Operators' restock updates: every change, each order's resulting status, and rejected updates with a reason."""
    t = Tables(spark, folder)
    changes = movements.restock_status_changes(t.restock_updates, t.inventory_events, t.blanks)
    tables = {
        "restock_changes": changes,
        "restock_status": movements.restock_statuses(t.restock_updates, t.inventory_events, t.blanks),
        "rejected_restock_updates": movements.rejected_updates(changes),
    }
    return _write(tables, out_dir, dry_run)


def run_pick_list(spark: SparkSession, folder: str, out_dir: str, **filters) -> str:
    """Write the packing list as CSV files in order of their names; returns their folder. ``filters`` are the order list's."""
    path = f"{out_dir.rstrip('/')}/pick_list"
    export.write_csv(orders.export_pick_list(spark, folder, **filters), path)
    return path


def run_catalog_import(spark: SparkSession, folder: str, out_dir: str | None = None,
                       dry_run: bool = False) -> dict[str, DataFrame]:
    """Bulk catalog files: the new catalog, the mapping table and every rejected row."""
    t = Tables(spark, folder)
    parsed = catalog_csv.parse_catalog_csv(t.csv_uploads)
    tables = {
        "catalog_blanks": catalog_updates.upsert_blanks(t.blanks, parsed).drop("inserted_by"),
        "catalog_mappings": catalog_updates.import_mappings(t.sku_mappings, t.blanks, parsed),
        "catalog_rejects": catalog_updates.catalog_rejects(parsed, t.blanks),
        "catalog_import_counts": catalog_updates.bulk_catalog_import(t.csv_uploads, t.blanks, parsed),
    }
    return _write(tables, out_dir, dry_run)


def run_triage(spark: SparkSession, folder: str, out_dir: str | None = None,
               dry_run: bool = False) -> dict[str, DataFrame]:
    """Map and skip decisions: inserted mappings, rejected duplicates, queue counts."""
    t = Tables(spark, folder)
    imp = DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)
    known = t.sku_mappings.select("product", "size").unionByName(imp.learned_mappings().select("product", "size"))
    decided = triage.decisions(t.inventory_events, known)
    tables = {
        "inserted_mappings": triage.inserted_mappings(decided),
        "rejected_mappings": triage.rejected_mappings(decided),
        "queue_status": triage.triage_unmapped(imp.unmapped_rows(), t.inventory_events, known),
    }
    return _write(tables, out_dir, dry_run)


def refresh_reports(orders: DataFrame, blanks: DataFrame, mappings: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Dashboard, sales and stock reports from the current order and blank tables."""
    scope = reports.sales_scope(orders, as_of - dt.timedelta(days=29), as_of)
    return {
        "dashboard_kpis": reports.dashboard_kpis(orders, as_of),
        "store_backlog": reports.store_backlog(orders),
        "daily_order_series": reports.daily_order_series(orders, as_of),
        "sales_by_store": reports.sales_by_store(scope),
        "inventory_summary": catalog_ops.inventory_summary(blanks),
        "stock_matrix": catalog_ops.stock_matrix(blanks, mappings),
    }


def nightly_refresh(spark: SparkSession, folder: str, out_dir: str | None = None,
                    as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The scheduled run: sync orders, import the day's demand tabs, refresh the reports.

    The steps run in this order and each reads what the one before it wrote, so
    the reports show the orders just synced and the stock left by the import.
    Tables go to ``out_dir``, or to a new folder beside the checkpoints.
    Returns one row per table with its row count, as a log of the run.
    """
    out = out_dir or f"{checkpoint_root(spark)}/nightly-{uuid.uuid4().hex}"
    tables = run_order_sync(spark, folder, out)
    tables |= run_sheet_import(spark, folder, out, day=as_of)
    tables |= _write(refresh_reports(tables["shop_orders"], tables["sheet_blanks"], Tables(spark, folder).sku_mappings,
                                     as_of), out, False)
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    log = counts[0]
    for c in counts[1:]:
        log = log.unionByName(c)
    return log
