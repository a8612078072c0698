"""Order-feed jobs: the order snapshot and every order and sales report on it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from loomledger.operators import export, order_history, sales_summaries
from loomledger.operators import order_actions as actions_ops
from loomledger.operators import order_reports as reports
from loomledger.operators import orders as order_ops
from loomledger.operators import sync_log
from loomledger.session import checkpoint_root
from loomledger.sources import order_feed
from loomledger.tables import Tables

#: Standard report settings: the reporting day and the sales page's day range.
REPORT_AS_OF = dt.date(2025, 6, 30)
SALES_FROM = dt.date(2025, 1, 1)
SALES_TO = dt.date(2025, 6, 30)


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return order_feed.counted_payloads(Tables(spark, folder).order_payloads)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_ops.order_snapshot(_counted(spark, folder))


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_ops.line_items_snapshot(_counted(spark, folder))


# ------------------------------------------------------------ feed and snapshots

def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed fetch tagged ``ok``, ``bad_payload`` or ``fetch_failed``."""
    return order_feed.read_order_feed(Tables(spark, folder).order_payloads)


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One wide order row per counted fetch, before deduplication, with its unit count."""
    fetches = order_feed.parse_fetches(Tables(spark, folder).order_payloads)
    return order_ops.normalize_orders(order_feed.typed_counted(fetches))


def sync_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current order table: one row per order from its last-arriving fetch."""
    return current_orders(spark, folder)


def order_items_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines; lines are never deleted and keep their first product ids."""
    return current_lines(spark, folder)


def fulfillments_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipments with their latest tracking details."""
    return order_ops.fulfillments_snapshot(_counted(spark, folder))


def store_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's last successful sync time."""
    t = Tables(spark, folder)
    return sync_log.store_sync_state(order_feed.parse_fetches(t.order_payloads), t.store_registry)


def sync_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders fetched, new and updated per store-run and per run."""
    return sync_log.sync_run_summary(order_feed.parse_fetches(Tables(spark, folder).order_payloads))


def store_health(spark: SparkSession, folder: str) -> DataFrame:
    """Connection state, last sync and order count of each configured store."""
    t = Tables(spark, folder)
    fetches = order_feed.parse_fetches(t.order_payloads)
    orders = order_ops.order_snapshot(order_feed.counted_payloads(t.order_payloads))
    return sync_log.store_health(t.store_registry, fetches, orders)


# ------------------------------------------------------------ order list

def filter_orders(spark: SparkSession, folder: str, as_of: dt.date = REPORT_AS_OF,
                  preset: str | None = "30d", store: str | None = None,
                  payment: str | None = None, fulfillment: str | None = "unfulfilled",
                  date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Live orders of the order-list filters (default: unfulfilled, last 30 days)."""
    rows = reports.filter_orders(current_orders(spark, folder), as_of, preset, store, payment,
                                 fulfillment, date_from, date_to)
    return rows.select("store_prefix", "order_id", "created_at", "financial_status",
                       "fulfillment_status", "total_price")


def search_orders(spark: SparkSession, folder: str, q: str = "vo") -> DataFrame:
    """Live orders matching a search text in names, email or phones."""
    return reports.search_orders(current_orders(spark, folder), q).select(
        "store_prefix", "order_id", "name", "email", "customer_first_name", "customer_last_name")


def order_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One trimmed tag per row for every order with tags."""
    return reports.order_tags(current_orders(spark, folder))


def order_action_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Which actions each order allows."""
    return reports.order_action_flags(current_orders(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its ordered lines and shipments."""
    counted = _counted(spark, folder)
    return reports.order_details(order_ops.order_snapshot(counted),
                                 order_ops.line_items_snapshot(counted),
                                 order_ops.fulfillments_snapshot(counted))


def page_orders(spark: SparkSession, folder: str, page: int = 3, per_page: int = 50) -> DataFrame:
    """One page of the live order list, newest first."""
    counted = _counted(spark, folder)
    return reports.page_orders(order_ops.order_snapshot(counted),
                               order_ops.line_items_snapshot(counted), page, per_page)


def recent_unfulfilled(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The newest live unfulfilled orders."""
    counted = _counted(spark, folder)
    return reports.recent_unfulfilled(order_ops.order_snapshot(counted),
                                      order_ops.line_items_snapshot(counted), k)


# ------------------------------------------------------------ dashboard

def dashboard_kpis(spark: SparkSession, folder: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Headline dashboard counts."""
    return reports.dashboard_kpis(current_orders(spark, folder), as_of)


def order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and revenue over live orders."""
    return reports.order_stats(current_orders(spark, folder))


def store_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by live unfulfilled backlog."""
    return reports.store_backlog(current_orders(spark, folder))


def daily_order_series(spark: SparkSession, folder: str, as_of: dt.date = REPORT_AS_OF,
                       days: int = 14) -> DataFrame:
    """Live orders and revenue for each recent day, empty days included."""
    return reports.daily_order_series(current_orders(spark, folder), as_of, days)


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Full-history daily live sales per store."""
    return reports.store_daily_sales(current_orders(spark, folder))


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's unfulfilled backlog at the end of every sync day."""
    return order_history.backlog_history(order_feed.typed_counted(order_feed.parse_fetches(Tables(spark, folder).order_payloads)))


def rolling_sales(spark: SparkSession, folder: str, summary_dir: str | None = None) -> DataFrame:
    """7- and 30-day orders, sales and customers for each day, from daily summaries.

    The summaries are written to ``summary_dir``, or to a new folder beside the
    checkpoints, and answer any other range of days too.
    """
    target = summary_dir or f"{checkpoint_root(spark)}/sales-summaries-{uuid.uuid4().hex}"
    sales_summaries.write_summaries(current_orders(spark, folder), target)
    return sales_summaries.rolling_sales(spark, target)


# ------------------------------------------------------------ sales page

def _scope(spark, folder, date_from, date_to, store):
    counted = _counted(spark, folder)
    scope = reports.sales_scope(order_ops.order_snapshot(counted), date_from, date_to, store)
    return scope, counted


def sales_totals(spark: SparkSession, folder: str, date_from: dt.date = SALES_FROM,
                 date_to: dt.date = SALES_TO, store: str | None = None) -> DataFrame:
    """Headline live sales over a day range."""
    return reports.sales_totals(_scope(spark, folder, date_from, date_to, store)[0])


def sales_by_store(spark: SparkSession, folder: str, date_from: dt.date = SALES_FROM,
                   date_to: dt.date = SALES_TO, store: str | None = None) -> DataFrame:
    """Per-store live sales with run rate and share."""
    return reports.sales_by_store(_scope(spark, folder, date_from, date_to, store)[0])


def store_product_counts(spark: SparkSession, folder: str, date_from: dt.date = SALES_FROM,
                         date_to: dt.date = SALES_TO, store: str | None = None) -> DataFrame:
    """Distinct product titles per selling store over every order in range."""
    scope, counted = _scope(spark, folder, date_from, date_to, store)
    return reports.store_product_counts(scope, order_ops.line_items_snapshot(counted))


def daily_sales_trend(spark: SparkSession, folder: str, date_from: dt.date = SALES_FROM,
                      date_to: dt.date = SALES_TO, store: str | None = None) -> DataFrame:
    """Live sales per day with the percent of the peak day."""
    return reports.daily_sales_trend(_scope(spark, folder, date_from, date_to, store)[0])


def top_products(spark: SparkSession, folder: str, date_from: dt.date = SALES_FROM,
                 date_to: dt.date = SALES_TO, store: str | None = None, k: int = 20) -> DataFrame:
    """The best-selling (title, store) groups by line revenue."""
    scope, counted = _scope(spark, folder, date_from, date_to, store)
    return reports.top_products(scope, order_ops.line_items_snapshot(counted), k)


# ------------------------------------------------------------ actions

def apply_order_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Order status fields after the accepted operator actions."""
    t = Tables(spark, folder)
    return actions_ops.apply_order_actions(current_orders(spark, folder), t.order_actions)


def fulfillment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The fulfilment outbox for accepted fulfil actions."""
    t = Tables(spark, folder)
    return actions_ops.fulfillment_requests(t.order_actions, t.fulfillment_orders)


def export_pick_list(spark: SparkSession, folder: str, as_of: dt.date = REPORT_AS_OF,
                     preset: str | None = None, store: str | None = None, payment: str | None = None,
                     fulfillment: str | None = None, q: str | None = None) -> DataFrame:
    """Packing-list rows of the live orders passing the list filters (default: all live orders)."""
    counted = _counted(spark, folder)
    orders = reports.filter_orders(order_ops.order_snapshot(counted), as_of, preset, store, payment, fulfillment)
    if q:
        orders = reports.search_orders(orders, q)
    return export.export_order(export.pick_list(orders, order_ops.line_items_snapshot(counted)))
