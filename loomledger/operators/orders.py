"""Order documents to order, line and shipment tables.

The order table is a snapshot: one row per order key ``(store_prefix,
order_id)`` taken from the last-arriving counted fetch of that order, even when
the fetch carries an older ``updated_at``. Lines and shipments are never
deleted: each keeps its latest values across all fetches, while a few columns
(product and variant ids, shipment creation time) keep their first values.

Defaults follow ``dict.get(key, default)``: a default applies only when a key is
absent, and an explicit JSON ``null`` stays NULL. A few columns fall back to
another field when empty (``x or y``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.json_fields import absent, field, field_or, local_time
from loomledger.sources.order_feed import arrival

MONEY = "decimal(12,2)"
ORDER_KEY = ["store_prefix", "order_id"]

ADDRESS_FIELDS = ["name", "address1", "address2", "city", "province", "zip", "country"]


def _or(value: Column, fallback: Column) -> Column:
    """Python's ``value or fallback`` for text: NULL and '' fall through."""
    return F.when(value.isNull() | (value == ""), fallback).otherwise(value)


def order_columns(doc: Column) -> list[Column]:
    """The wide order row of one order document, in table order."""
    d = doc

    def text(path: str) -> Column:
        return field_or(d, path, "string", "")

    def money(path: str) -> Column:
        return field_or(d, path, MONEY, "0.00")

    raw_phone = text("$.phone")
    raw_email = text("$.email")
    name = text("$.name")
    customer_phone = text("$.customer.phone")
    customer_email = field(d, "$.customer.email", "string")
    cols = [
        _or(field(d, "$.order_number", "string"), name).alias("order_number"),
        name.alias("name"),
        raw_email.alias("email"),
        _or(field(d, "$.phone", "string"), customer_phone).alias("phone"),
        text("$.financial_status").alias("financial_status"),
        _or(field(d, "$.fulfillment_status", "string"), F.lit("unfulfilled")).alias("fulfillment_status"),
        money("$.total_price").alias("total_price"),
        money("$.subtotal_price").alias("subtotal_price"),
        money("$.total_tax").alias("total_tax"),
        money("$.total_discounts").alias("total_discounts"),
        field_or(d, "$.currency", "string", "INR").alias("currency"),
        text("$.tags").alias("tags"),
        text("$.note").alias("note"),
        field(d, "$.cancel_reason", "string").alias("cancel_reason"),
        local_time(d, "$.cancelled_at").alias("cancelled_at"),
        local_time(d, "$.closed_at").alias("closed_at"),
        field(d, "$.customer.id", "bigint").alias("customer_id"),
        text("$.customer.first_name").alias("customer_first_name"),
        text("$.customer.last_name").alias("customer_last_name"),
        _or(customer_email, raw_email).alias("customer_email"),
        _or(field(d, "$.customer.phone", "string"), raw_phone).alias("customer_phone"),
        field_or(d, "$.customer.orders_count", "int", 0).alias("customer_orders_count"),
        money("$.customer.total_spent").alias("customer_total_spent"),
    ]
    cols += [text(f"$.shipping_address.{f}").alias(f"shipping_{f}") for f in ADDRESS_FIELDS]
    cols.append(text("$.shipping_address.phone").alias("shipping_phone"))
    cols += [text(f"$.billing_address.{f}").alias(f"billing_{f}") for f in ADDRESS_FIELDS]
    cols += [
        local_time(d, "$.created_at").alias("created_at"),
        local_time(d, "$.updated_at").alias("source_updated_at"),
        local_time(d, "$.processed_at").alias("processed_at"),
    ]
    return cols


def unit_count(doc: Column) -> Column:
    """Sum of line quantities: an absent quantity counts 0, a null one is skipped."""
    lines = F.coalesce(field(doc, "$.line_items", "array<variant>"), F.array())
    return F.aggregate(
        lines, F.lit(0).cast("bigint"),
        lambda acc, li: acc + F.coalesce(field_or(li, "$.quantity", "bigint", 0), F.lit(0)))


def _line_entry(li: Column, pos: Column) -> Column:
    def text(path: str) -> Column:
        return field_or(li, path, "string", "")
    return F.struct(
        field(li, "$.id", "bigint").alias("line_item_id"),
        pos.alias("pos"),
        F.struct(
            text("$.title").alias("title"),
            text("$.variant_title").alias("variant_title"),
            text("$.sku").alias("sku"),
            field_or(li, "$.quantity", "int", 0).alias("quantity"),
            field_or(li, "$.price", MONEY, "0.00").alias("price"),
            field_or(li, "$.total_discount", MONEY, "0.00").alias("total_discount"),
            field(li, "$.fulfillment_status", "string").alias("fulfillment_status"),
        ).alias("latest"),
        F.struct(
            field(li, "$.product_id", "bigint").alias("product_id"),
            field(li, "$.variant_id", "bigint").alias("variant_id"),
        ).alias("first"))


def _ship_entry(f: Column) -> Column:
    urls = field(f, "$.tracking_urls", "array<string>")
    url = F.when(F.size(urls) > 0, F.get(urls, 0)).otherwise(field_or(f, "$.tracking_url", "string", ""))
    return F.struct(
        field(f, "$.id", "bigint").alias("fulfillment_id"),
        F.struct(
            field_or(f, "$.status", "string", "").alias("status"),
            field_or(f, "$.tracking_number", "string", "").alias("tracking_number"),
            field_or(f, "$.tracking_company", "string", "").alias("tracking_company"),
            url.alias("tracking_url"),
        ).alias("latest"),
        local_time(f, "$.created_at").alias("created_at"))


ORDER_FIELDS = (
    "order_number", "name", "email", "phone", "financial_status", "fulfillment_status", "total_price",
    "subtotal_price", "total_tax", "total_discounts", "currency", "tags", "note", "cancel_reason", "cancelled_at",
    "closed_at", "customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_phone",
    "customer_orders_count", "customer_total_spent",
    *[f"shipping_{f}" for f in ADDRESS_FIELDS], "shipping_phone", *[f"billing_{f}" for f in ADDRESS_FIELDS],
    "created_at", "source_updated_at", "processed_at",
)


def typed_fetch_columns(doc: Column) -> list[Column]:
    """The order columns, ``unit_count``, ``lines`` and ``ships`` of one order document.

    Flat columns, so a job that reads only a few order fields never extracts
    or shuffles the rest.
    """
    lines = F.coalesce(field(doc, "$.line_items", "array<variant>"), F.array())
    ships = F.coalesce(field(doc, "$.fulfillments", "array<variant>"), F.array())
    return [
        *order_columns(doc), unit_count(doc).alias("unit_count"),
        F.transform(lines, lambda li, i: _line_entry(li, i)).alias("lines"),
        F.transform(ships, _ship_entry).alias("ships"),
    ]


def normalize_orders(counted: DataFrame) -> DataFrame:
    """One wide order row per counted fetch, duplicates kept, with its unit count."""
    return counted.select(*ORDER_KEY, *ORDER_FIELDS, F.col("fetched_at").alias("synced_at"), "unit_count")


def order_snapshot(counted: DataFrame) -> DataFrame:
    """The current order table: one row per order key from its last-arriving fetch.

    One ``max_by`` per column over the arrival key (all pick the same fetch;
    fetches with equal arrival are equal), so columns a job never reads are
    pruned away. A job that reads most columns is faster with :func:`whole_orders`.
    """
    order = arrival()
    return (counted.groupBy(*ORDER_KEY)
            .agg(*[F.max_by(c, order).alias(c) for c in ORDER_FIELDS],
                 F.max_by("fetched_at", order).alias("synced_at")))


def latest_fetches(counted: DataFrame, order_fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """The last-arriving fetch of each order, with its ``order_fields`` and arrival fields.

    Those of disjoint sets of fetches, taken together, serve as fetches again.
    """
    fields = [*order_fields, "page_no", "position", "fetched_at"]
    return (counted.groupBy(*ORDER_KEY).agg(F.max_by(F.struct(*fields), arrival()).alias("f"))
            .select(*ORDER_KEY, "f.*"))


def whole_orders(counted: DataFrame, order_fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """The order table of :func:`order_snapshot`, or some of its fields, compared once per fetch instead of once per column."""
    return latest_fetches(counted, order_fields).select(*ORDER_KEY, *order_fields, F.col("fetched_at").alias("synced_at"))


def line_partials(counted: DataFrame) -> DataFrame:
    """Per order line: latest values with their arrival, first ids and when first seen.

    Partials of disjoint sets of fetches merge with :func:`merge_line_partials`
    to the partials of their union, so a stream can keep one set per batch.
    """
    rows = (counted.select(*ORDER_KEY, arrival().alias("latest_arrival"), F.explode("lines").alias("l"))
            .filter(F.col("l.line_item_id").isNotNull())
            .select(*ORDER_KEY, F.col("l.line_item_id").alias("line_item_id"), "latest_arrival",
                    F.col("l.latest").alias("latest"), F.col("l.first").alias("first"),
                    F.struct(F.col("latest_arrival").alias("arrival"), F.col("l.pos").alias("pos")).alias("first_seen")))
    return merge_line_partials(rows)


def merge_line_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*ORDER_KEY, "line_item_id")
            .agg(F.max_by("latest", "latest_arrival").alias("latest"),
                 F.max("latest_arrival").alias("latest_arrival"),
                 F.min_by("first", "first_seen").alias("first"),
                 F.min("first_seen").alias("first_seen")))


def finish_lines(parts: DataFrame) -> DataFrame:
    """The line table from merged partials: ``line_no`` ranks lines by when first seen."""
    by_first_seen = Window.partitionBy(*ORDER_KEY).orderBy("first_seen", "line_item_id")
    return parts.select(
        *ORDER_KEY, "line_item_id",
        F.row_number().over(by_first_seen).cast("int").alias("line_no"),
        "latest.title", "latest.variant_title", "latest.sku", "latest.quantity",
        "latest.price", "latest.total_discount", "latest.fulfillment_status",
        "first.product_id", "first.variant_id")


def line_items_snapshot(counted: DataFrame) -> DataFrame:
    """One row per order line ever fetched.

    Descriptive fields come from the last-arriving fetch containing the line;
    ``product_id`` and ``variant_id`` from the first. ``line_no`` ranks lines
    within the order by the arrival of their first fetch, then by position in
    that fetch's line list.
    """
    return finish_lines(line_partials(counted))


def shipment_partials(counted: DataFrame) -> DataFrame:
    """Per shipment: latest status and tracking with arrival, first creation time."""
    rows = (counted.select(*ORDER_KEY, arrival().alias("latest_arrival"), F.explode("ships").alias("f"))
            .filter(F.col("f.fulfillment_id").isNotNull())
            .select(*ORDER_KEY, F.col("f.fulfillment_id").alias("fulfillment_id"), "latest_arrival",
                    F.col("latest_arrival").alias("first_seen"), F.col("f.latest").alias("latest"),
                    F.col("f.created_at").alias("created_at")))
    return merge_shipment_partials(rows)


def merge_shipment_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*ORDER_KEY, "fulfillment_id")
            .agg(F.max_by("latest", "latest_arrival").alias("latest"),
                 F.max("latest_arrival").alias("latest_arrival"),
                 F.min_by("created_at", "first_seen").alias("created_at"),
                 F.min("first_seen").alias("first_seen")))


def finish_shipments(parts: DataFrame) -> DataFrame:
    return parts.select(*ORDER_KEY, "fulfillment_id", "latest.status", "latest.tracking_number",
                        "latest.tracking_company", "latest.tracking_url", "created_at")


def fulfillments_snapshot(counted: DataFrame) -> DataFrame:
    """One row per shipment ever fetched, with its latest status and tracking.

    ``created_at`` keeps its first value. The tracking URL is the first element
    of ``tracking_urls`` when that list is non-empty, otherwise ``tracking_url``.
    """
    return finish_shipments(shipment_partials(counted))


def is_live(orders: DataFrame | None = None) -> Column:
    """Live orders: payment not voided or refunded (NULL is not live) and not cancelled."""
    return (F.col("financial_status").isNotNull()
            & ~F.col("financial_status").isin("voided", "refunded")
            & F.col("cancelled_at").isNull())


def order_day() -> Column:
    return F.to_date("created_at")
