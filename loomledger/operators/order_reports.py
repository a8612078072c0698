"""Order list, dashboard and sales reports over the order snapshot.

Inputs are the order snapshot (``orders``) and the line snapshot (``items``)
from :mod:`loomledger.operators.orders`. *Live* orders have a payment status
that is present and neither voided nor refunded, and no cancellation time; an
order's *day* is the date of its creation time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.text import contains_ignore_case, strip
from loomledger.operators.orders import ORDER_KEY, is_live, order_day

PRESETS = ("today", "yesterday", "7d", "30d", "this_month", "last_month", "all")


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def preset_range(preset: str | None, as_of: dt.date,
                 date_from: dt.date | None = None,
                 date_to: dt.date | None = None) -> tuple[dt.date | None, dt.date | None]:
    """The inclusive day range a preset stands for; explicit dates when there is none."""
    if not preset:
        return date_from, date_to
    if preset == "today":
        return as_of, as_of
    if preset == "yesterday":
        day = as_of - dt.timedelta(days=1)
        return day, day
    if preset == "7d":
        return as_of - dt.timedelta(days=6), as_of
    if preset == "30d":
        return as_of - dt.timedelta(days=29), as_of
    if preset == "this_month":
        return _month_start(as_of), as_of
    if preset == "last_month":
        end = _month_start(as_of) - dt.timedelta(days=1)
        return _month_start(end), end
    if preset == "all":
        return None, None
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def in_day_range(date_from: dt.date | None, date_to: dt.date | None) -> Column:
    """An inclusive day range as a half-open range on the raw creation time."""
    cond = F.lit(True)
    # Zone-less bounds from text, so neither the driver's nor the session's
    # time zone can shift them.
    if date_from is not None:
        start = F.lit(f"{date_from.isoformat()} 00:00:00").cast("timestamp_ntz")
        cond = cond & (F.col("created_at") >= start)
    if date_to is not None:
        end = F.lit(f"{(date_to + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        cond = cond & (F.col("created_at") < end)
    return cond


def filter_orders(orders: DataFrame, as_of: dt.date, preset: str | None = None,
                  store: str | None = None, payment: str | None = None,
                  fulfillment: str | None = None, date_from: dt.date | None = None,
                  date_to: dt.date | None = None) -> DataFrame:
    """Live orders passing the list filters: exact equalities and a day range or preset."""
    start, end = preset_range(preset, as_of, date_from, date_to)
    cond = is_live() & in_day_range(start, end)
    if store:
        cond = cond & (F.col("store_prefix") == store)
    if payment:
        cond = cond & (F.col("financial_status") == payment)
    if fulfillment:
        cond = cond & (F.col("fulfillment_status") == fulfillment)
    return orders.filter(cond)


SEARCH_COLUMNS = ("name", "email", "customer_first_name", "customer_last_name",
                  "shipping_phone", "phone")


def search_orders(orders: DataFrame, q: str) -> DataFrame:
    """Live orders whose name, email, customer names or phones contain ``q``, ignoring case."""
    hit = F.lit(False)
    for c in SEARCH_COLUMNS:
        hit = hit | F.coalesce(contains_ignore_case(c, q), F.lit(False))
    return orders.filter(is_live() & hit)


def order_tags(orders: DataFrame) -> DataFrame:
    """One trimmed tag per row, with its 1-based position; empty pieces kept."""
    return (orders
            .filter(F.col("tags").isNotNull() & (F.col("tags") != ""))
            .select(*ORDER_KEY, F.posexplode(F.split("tags", ",", -1)).alias("pos", "piece"))
            .select(*ORDER_KEY, (F.col("pos") + 1).cast("int").alias("position"),
                    strip("piece").alias("tag")))


def order_action_flags(orders: DataFrame) -> DataFrame:
    """Which operator actions each order allows; advisory only."""
    open_ = F.col("cancelled_at").isNull() & F.col("closed_at").isNull()
    return orders.select(
        *ORDER_KEY,
        F.coalesce(F.col("fulfillment_status").isin("unfulfilled", "partial"), F.lit(False)).alias("can_fulfill"),
        open_.alias("can_cancel"),
        open_.alias("can_close"),
        (F.col("closed_at").isNotNull() & F.col("cancelled_at").isNull()).alias("can_reopen"),
    )


def order_details(orders: DataFrame, items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each order with its lines by ``line_no`` and its shipments by creation time."""
    line = F.struct("line_no", "line_item_id", "title", "variant_title", "sku", "quantity", "price")
    lines = (items.groupBy(*ORDER_KEY)
             .agg(F.sort_array(F.collect_list(line)).alias("lines")))
    ship_sort = F.struct(F.col("created_at").isNull().alias("k0"), F.col("created_at").alias("k1"),
                         F.col("fulfillment_id").alias("k2"),
                         F.struct("fulfillment_id", "status", "tracking_number", "tracking_company",
                                  "tracking_url", "created_at").alias("v"))
    ships = (shipments.groupBy(*ORDER_KEY)
             .agg(F.transform(F.sort_array(F.collect_list(ship_sort)), lambda s: s["v"]).alias("shipments")))
    empty_lines = F.array().cast(lines.schema["lines"].dataType)
    empty_ships = F.array().cast(ships.schema["shipments"].dataType)
    joined = (orders.select(*ORDER_KEY)
              .join(lines, ORDER_KEY, "left")
              .join(ships, ORDER_KEY, "left"))
    return joined.select(
        *ORDER_KEY,
        F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("lines", empty_lines).alias("lines"),
        F.coalesce("shipments", empty_ships).alias("shipments"),
    )


def newest_first() -> list[Column]:
    """List order: newest first (NULL times last), then store, then order id descending."""
    return [F.col("created_at").desc_nulls_last(), F.col("store_prefix").asc(),
            F.col("order_id").desc()]


def _line_counts(page: DataFrame, items: DataFrame) -> DataFrame:
    """Line counts of a bounded set of orders (a page), joined to it."""
    counts = (items.join(F.broadcast(page.select(*ORDER_KEY)), ORDER_KEY, "left_semi")
              .groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("item_count")))
    return (page.join(counts, ORDER_KEY, "left")
            .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("bigint")))


def top_ranked(df: DataFrame, order: list[Column], first: int, count: int) -> DataFrame:
    """Ranks ``first`` to ``first + count - 1`` of ``df`` under ``order``.

    A bounded top-k: each partition keeps its best rows before the final
    merge, so nothing close to the full table reaches one task.
    """
    top = df.orderBy(*order).limit(first - 1 + count)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("rank") >= first)


def page_orders(orders: DataFrame, items: DataFrame, page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of the live order list, with line counts and page totals."""
    live = orders.filter(is_live())
    rows = top_ranked(live, newest_first(), (page - 1) * per_page + 1, per_page)
    rows = _line_counts(rows.select("rank", *ORDER_KEY, "created_at", "total_price"), items)
    # The count of live orders runs as a scalar subquery beside the page.
    total = live.agg(F.count(F.lit(1))).scalar()
    return rows.select(
        "rank", *ORDER_KEY, "created_at", "total_price", "item_count",
        total.cast("bigint").alias("total_count"),
        F.greatest(F.lit(1), F.ceil(total / F.lit(per_page))).cast("bigint").alias("total_pages"))


def recent_unfulfilled(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest live unfulfilled orders, with line counts."""
    live = orders.filter(is_live() & (F.col("fulfillment_status") == "unfulfilled"))
    rows = top_ranked(live, newest_first(), 1, k).select(
        "rank", *ORDER_KEY, "name", "created_at", "total_price", "currency", "shipping_city")
    return _line_counts(rows, items).select(
        "rank", *ORDER_KEY, "name", "created_at", "total_price", "currency", "shipping_city", "item_count")


def dashboard_kpis(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Headline counts for the dashboard, in one pass over the orders."""
    live = is_live()
    day = order_day()
    yesterday = as_of - dt.timedelta(days=1)
    paid_like = F.col("financial_status").isNotNull() & ~F.col("financial_status").isin("voided", "refunded")
    agg = orders.agg(
        F.count_if(live).alias("total_orders"),
        F.count_if(live & (F.col("fulfillment_status") == "unfulfilled")).alias("unfulfilled_orders"),
        F.count_if(F.col("fulfillment_status") == "fulfilled").alias("fulfilled_orders"),
        F.count_if(F.col("fulfillment_status") == "partial").alias("partial_orders"),
        F.count_distinct(F.when(paid_like, F.col("store_prefix"))).alias("store_count"),
        F.count_if(live & (day == F.lit(as_of))).alias("today_orders"),
        F.count_if(live & (day == F.lit(yesterday))).alias("yesterday_orders"),
    )
    change = F.when(F.col("yesterday_orders") == 0, F.lit(0.0)).otherwise(
        (F.col("today_orders") - F.col("yesterday_orders")).cast("double") * 100.0
        / F.col("yesterday_orders").cast("double"))
    return agg.select(*[F.col(c).cast("bigint") for c in agg.columns], change.alias("change_pct"))


def order_stats(orders: DataFrame) -> DataFrame:
    """Counts and revenue over live orders for the order list header."""
    fs = F.col("fulfillment_status")
    pay = F.col("financial_status")
    agg = orders.filter(is_live()).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(fs == "unfulfilled").alias("unfulfilled"),
        F.count_if(fs == "fulfilled").alias("fulfilled"),
        F.count_if(fs == "partial").alias("partial"),
        F.count_if(pay == "paid").alias("paid"),
        F.count_if(pay == "pending").alias("pending_payment"),
        F.count_distinct("store_prefix").alias("store_count"),
        F.sum("total_price").alias("total_revenue"),
    )
    counts = [F.col(c).cast("bigint") for c in agg.columns if c != "total_revenue"]
    return agg.select(*counts, F.coalesce("total_revenue", F.lit(0).cast("decimal(22,2)"))
                      .cast("decimal(22,2)").alias("total_revenue"))


def store_backlog(orders: DataFrame) -> DataFrame:
    """Stores ranked by live unfulfilled backlog, then by live orders."""
    per_store = (orders.filter(is_live()).groupBy("store_prefix")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count_if(F.col("fulfillment_status") == "unfulfilled").alias("unfulfilled")))
    # One row per store: the ranking window sees only the aggregated stores.
    w = Window.orderBy(F.col("unfulfilled").desc(), F.col("orders").desc(), F.col("store_prefix"))
    return per_store.select("store_prefix", F.row_number().over(w).cast("bigint").alias("rank"),
                            F.col("orders").cast("bigint"), F.col("unfulfilled").cast("bigint"))


def daily_order_series(orders: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Live orders and revenue for each of the ``days`` days up to ``as_of``; empty days are zero."""
    start = as_of - dt.timedelta(days=days - 1)
    spark = orders.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("day"))
    daily = (orders.filter(is_live() & in_day_range(start, as_of))
             .groupBy(order_day().alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")))
    return (spine.join(daily, "day", "left")
            .select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def store_daily_sales(orders: DataFrame) -> DataFrame:
    """Full-history live orders, sales and distinct customers per store and day."""
    return (orders.filter(is_live())
            .groupBy("store_prefix", order_day().alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("total_price").cast("decimal(22,2)").alias("sales"),
                 F.count_distinct("customer_id").cast("bigint").alias("customers")))


# ---------------------------------------------------------------- sales page

def sales_scope(orders: DataFrame, date_from: dt.date | None, date_to: dt.date | None,
                store: str | None = None) -> DataFrame:
    """All orders (live or not) of the sales filter: a day range and an optional store."""
    cond = in_day_range(date_from, date_to)
    if store:
        cond = cond & (F.col("store_prefix") == store)
    return orders.filter(cond)


def _as_double(c: Column) -> Column:
    return c.cast("double")


def sales_totals(scope: DataFrame) -> DataFrame:
    """Live orders, sales, average order value, stores and active days of the scope."""
    agg = scope.filter(is_live()).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_price").alias("total_sales"),
        F.count_distinct("store_prefix").alias("brands_with_sales"),
        F.count_distinct(order_day()).alias("active_days"))
    sales = F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)")
    return agg.select(
        F.col("total_orders").cast("bigint"),
        sales.alias("total_sales"),
        F.when(F.col("total_orders") > 0, _as_double(sales) / F.col("total_orders")).otherwise(F.lit(0.0))
        .alias("avg_order_value"),
        F.col("brands_with_sales").cast("bigint"),
        F.col("active_days").cast("bigint"))


def sales_by_store(scope: DataFrame) -> DataFrame:
    """Per-store live sales with run rate and share of the total, ranked by sales."""
    day = order_day()
    per_store = (scope.filter(is_live()).groupBy("store_prefix")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("total_price").cast("decimal(22,2)").alias("total_sales"),
                      F.min(day).alias("first_order"), F.max(day).alias("last_order"),
                      F.count_distinct(day).alias("active_days")))
    # The windows below run over one row per store.
    everything = Window.partitionBy()
    grand = F.sum("total_sales").over(everything)
    rank = Window.orderBy(F.col("total_sales").desc(), F.col("store_prefix"))
    return per_store.select(
        "store_prefix", F.row_number().over(rank).cast("bigint").alias("rank"),
        F.col("orders").cast("bigint"), "total_sales",
        (_as_double(F.col("total_sales")) / F.col("orders")).alias("avg_order_value"),
        "first_order", "last_order", F.col("active_days").cast("bigint"),
        F.try_divide(_as_double(F.col("total_sales")), F.col("active_days")).alias("daily_run_rate"),
        F.when(grand > 0, _as_double(F.col("total_sales")) * 100.0 / _as_double(grand))
        .otherwise(F.lit(0.0)).alias("share_pct"))


def store_product_counts(scope: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct line titles per selling store over every order of the scope."""
    selling = scope.filter(is_live()).select("store_prefix").distinct()
    titles = (items.join(scope.select(*ORDER_KEY), ORDER_KEY, "left_semi")
              .groupBy("store_prefix").agg(F.count_distinct("title").alias("unique_products")))
    return (selling.join(titles, "store_prefix", "left")
            .select("store_prefix", F.coalesce("unique_products", F.lit(0)).cast("bigint").alias("unique_products")))


def daily_sales_trend(scope: DataFrame) -> DataFrame:
    """Live orders and sales per day with orders, with each day's percent of the peak day."""
    daily = (scope.filter(is_live()).groupBy(order_day().alias("day"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                  F.sum("total_price").cast("decimal(22,2)").alias("sales")))
    # One row per day: the peak window is over the aggregated days only.
    peak = F.max("sales").over(Window.partitionBy())
    return daily.select("day", "orders", "sales",
                        F.when(peak > 0, _as_double(F.col("sales")) * 100.0 / _as_double(peak))
                        .otherwise(F.lit(0.0)).alias("pct_of_peak"))


def top_products(scope: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best (title, store) groups by line revenue over every order of the scope."""
    lines = items.join(scope.select(*ORDER_KEY), ORDER_KEY, "left_semi")
    groups = (lines.groupBy("title", "store_prefix")
              .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                   F.count_distinct("order_id").cast("bigint").alias("orders"),
                   F.sum(F.col("quantity") * F.col("price")).cast("decimal(22,2)").alias("revenue"),
                   F.avg(F.col("price").cast("double")).alias("avg_price")))
    order = [F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last(), F.col("store_prefix")]
    return top_ranked(groups, order, 1, k).select(
        "rank", "title", "store_prefix", "units_sold", "orders", "revenue", "avg_price")
