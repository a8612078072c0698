"""Reference SQL (DuckDB dialect) for the order jobs, used to test them.

Each constant is one query over the raw input tables registered as views under
their own names. The SQL is written independently of the DataFrame code: it
parses payloads with DuckDB's JSON functions and picks the latest fetch with a
window instead of an aggregate.
"""

from __future__ import annotations


def _raw(path: str, doc: str = "j") -> str:
    return f"json_extract_string({doc}, '{path}')"


def _absent(path: str, doc: str = "j") -> str:
    return f"json_extract({doc}, '{path}') IS NULL"


def _text(path: str, doc: str = "j") -> str:
    return f"(CASE WHEN {_absent(path, doc)} THEN '' ELSE {_raw(path, doc)} END)"


def _or(value: str, fallback: str) -> str:
    return f"(CASE WHEN {value} IS NULL OR {value} = '' THEN {fallback} ELSE {value} END)"


def _money(path: str, doc: str = "j") -> str:
    return (f"(CASE WHEN {_absent(path, doc)} THEN CAST(0 AS DECIMAL(12,2)) "
            f"ELSE TRY_CAST({_raw(path, doc)} AS DECIMAL(12,2)) END)")


def _time(path: str, doc: str = "j") -> str:
    return f"TRY_CAST(replace(substr({_raw(path, doc)}, 1, 19), 'T', ' ') AS TIMESTAMP)"


_ADDRESS = ["name", "address1", "address2", "city", "province", "zip", "country"]

_ORDER_COLUMNS = ",\n    ".join([
    f"{_or(_raw('$.order_number'), _text('$.name'))} AS order_number",
    f"{_text('$.name')} AS name",
    f"{_text('$.email')} AS email",
    f"{_or(_raw('$.phone'), _text('$.customer.phone'))} AS phone",
    f"{_text('$.financial_status')} AS financial_status",
    f"{_or(_raw('$.fulfillment_status'), repr('unfulfilled'))} AS fulfillment_status",
    f"{_money('$.total_price')} AS total_price",
    f"{_money('$.subtotal_price')} AS subtotal_price",
    f"{_money('$.total_tax')} AS total_tax",
    f"{_money('$.total_discounts')} AS total_discounts",
    f"(CASE WHEN {_absent('$.currency')} THEN 'INR' ELSE {_raw('$.currency')} END) AS currency",
    f"{_text('$.tags')} AS tags",
    f"{_text('$.note')} AS note",
    f"{_raw('$.cancel_reason')} AS cancel_reason",
    f"{_time('$.cancelled_at')} AS cancelled_at",
    f"{_time('$.closed_at')} AS closed_at",
    f"TRY_CAST({_raw('$.customer.id')} AS BIGINT) AS customer_id",
    f"{_text('$.customer.first_name')} AS customer_first_name",
    f"{_text('$.customer.last_name')} AS customer_last_name",
    f"{_or(_raw('$.customer.email'), _text('$.email'))} AS customer_email",
    f"{_or(_raw('$.customer.phone'), _text('$.phone'))} AS customer_phone",
    f"(CASE WHEN {_absent('$.customer.orders_count')} THEN 0 "
    f"ELSE TRY_CAST({_raw('$.customer.orders_count')} AS INTEGER) END) AS customer_orders_count",
    f"{_money('$.customer.total_spent')} AS customer_total_spent",
    *[f"{_text('$.shipping_address.' + f)} AS shipping_{f}" for f in _ADDRESS],
    f"{_text('$.shipping_address.phone')} AS shipping_phone",
    *[f"{_text('$.billing_address.' + f)} AS billing_{f}" for f in _ADDRESS],
    f"{_time('$.created_at')} AS created_at",
    f"{_time('$.updated_at')} AS source_updated_at",
    f"{_time('$.processed_at')} AS processed_at",
])

#: Common table expressions: counted fetches, the order snapshot and line snapshot.
ORDER_SNAPSHOT_CTES = f"""
counted AS (
  SELECT store_prefix, CAST({_raw('$.id', 'payload')} AS BIGINT) AS order_id, run_id, page_no,
         position, fetched_at, CAST(payload AS JSON) AS j
  FROM order_payloads
  WHERE http_status = 200 AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_prefix, order_id
                                 ORDER BY fetched_at DESC, page_no DESC, position DESC) AS rn
    FROM counted) WHERE rn = 1
),
snapshot AS (
  SELECT store_prefix, order_id,
    {_ORDER_COLUMNS},
    fetched_at AS synced_at
  FROM latest
),
line_rows AS (
  SELECT store_prefix, order_id, fetched_at, page_no, position,
         unnest(json_extract(j, '$.line_items[*]')) AS l,
         generate_subscripts(json_extract(j, '$.line_items[*]'), 1) AS pos
  FROM counted
),
line_fields AS (
  SELECT store_prefix, order_id, fetched_at, page_no, position, pos,
         TRY_CAST({_raw('$.id', 'l')} AS BIGINT) AS line_item_id,
         {_text('$.title', 'l')} AS title,
         {_text('$.variant_title', 'l')} AS variant_title,
         {_text('$.sku', 'l')} AS sku,
         (CASE WHEN {_absent('$.quantity', 'l')} THEN 0 ELSE TRY_CAST({_raw('$.quantity', 'l')} AS INTEGER) END) AS quantity,
         {_money('$.price', 'l')} AS price,
         {_money('$.total_discount', 'l')} AS total_discount,
         {_raw('$.fulfillment_status', 'l')} AS fulfillment_status,
         TRY_CAST({_raw('$.product_id', 'l')} AS BIGINT) AS product_id,
         TRY_CAST({_raw('$.variant_id', 'l')} AS BIGINT) AS variant_id
  FROM line_rows
),
line_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_prefix, order_id, line_item_id
                                 ORDER BY fetched_at DESC, page_no DESC, position DESC) AS rn
    FROM line_fields WHERE line_item_id IS NOT NULL) WHERE rn = 1
),
line_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_prefix, order_id, line_item_id
                                 ORDER BY fetched_at, page_no, position, pos) AS rn
    FROM line_fields WHERE line_item_id IS NOT NULL) WHERE rn = 1
),
items AS (
  SELECT a.store_prefix, a.order_id, a.line_item_id,
         CAST(row_number() OVER (PARTITION BY a.store_prefix, a.order_id
              ORDER BY b.fetched_at, b.page_no, b.position, b.pos, a.line_item_id) AS INTEGER) AS line_no,
         a.title, a.variant_title, a.sku, a.quantity, a.price, a.total_discount, a.fulfillment_status,
         b.product_id, b.variant_id
  FROM line_last a JOIN line_first b USING (store_prefix, order_id, line_item_id)
),
live AS (
  SELECT * FROM snapshot
  WHERE financial_status IS NOT NULL AND financial_status NOT IN ('voided', 'refunded')
    AND cancelled_at IS NULL
)"""

SYNC_ORDERS_SQL = f"WITH {ORDER_SNAPSHOT_CTES}\nSELECT * FROM snapshot"

ORDER_ITEMS_SNAPSHOT_SQL = f"WITH {ORDER_SNAPSHOT_CTES}\nSELECT * FROM items"

NORMALIZE_ORDERS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT store_prefix, order_id,
    {_ORDER_COLUMNS},
    fetched_at AS synced_at,
    CAST(coalesce(list_sum(list_transform(json_extract(j, '$.line_items[*]'),
        lambda x: CASE WHEN json_extract(x, '$.quantity') IS NULL THEN 0
                       ELSE TRY_CAST(json_extract_string(x, '$.quantity') AS BIGINT) END)), 0) AS BIGINT)
      AS unit_count
FROM counted"""

READ_ORDER_FEED_SQL = """
SELECT store_prefix, run_id, page_no, position, fetched_at, http_status,
       CASE WHEN http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract_string(payload, '$.id') AS BIGINT) END AS order_id,
       CASE WHEN http_status <> 200 THEN 'fetch_failed'
            WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN 'ok'
            ELSE 'bad_payload' END AS status
FROM order_payloads"""

DASHBOARD_KPIS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
k AS (
  SELECT
    (SELECT count(*) FROM live) AS total_orders,
    (SELECT count(*) FROM live WHERE fulfillment_status = 'unfulfilled') AS unfulfilled_orders,
    (SELECT count(*) FROM snapshot WHERE fulfillment_status = 'fulfilled') AS fulfilled_orders,
    (SELECT count(*) FROM snapshot WHERE fulfillment_status = 'partial') AS partial_orders,
    (SELECT count(DISTINCT store_prefix) FROM snapshot
      WHERE financial_status IS NOT NULL AND financial_status NOT IN ('voided', 'refunded')) AS store_count,
    (SELECT count(*) FROM live WHERE CAST(created_at AS DATE) = DATE '2025-06-30') AS today_orders,
    (SELECT count(*) FROM live WHERE CAST(created_at AS DATE) = DATE '2025-06-29') AS yesterday_orders
)
SELECT *, CASE WHEN yesterday_orders = 0 THEN 0.0
               ELSE (today_orders - yesterday_orders) * 100.0 / yesterday_orders END AS change_pct
FROM k"""

ORDER_STATS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE fulfillment_status = 'unfulfilled') AS unfulfilled,
       count(*) FILTER (WHERE fulfillment_status = 'fulfilled') AS fulfilled,
       count(*) FILTER (WHERE fulfillment_status = 'partial') AS partial,
       count(*) FILTER (WHERE financial_status = 'paid') AS paid,
       count(*) FILTER (WHERE financial_status = 'pending') AS pending_payment,
       count(DISTINCT store_prefix) AS store_count,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS total_revenue
FROM live"""

STORE_BACKLOG_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
s AS (SELECT store_prefix, count(*) AS orders,
             count(*) FILTER (WHERE fulfillment_status = 'unfulfilled') AS unfulfilled
      FROM live GROUP BY store_prefix)
SELECT store_prefix, row_number() OVER (ORDER BY unfulfilled DESC, orders DESC, store_prefix) AS rank,
       orders, unfulfilled
FROM s"""

DAILY_ORDER_SERIES_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-17', DATE '2025-07-01', INTERVAL 1 DAY) t(d))
SELECT days.day, count(live.order_id) AS orders,
       CAST(coalesce(sum(live.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM days LEFT JOIN live ON CAST(live.created_at AS DATE) = days.day
GROUP BY days.day"""

STORE_DAILY_SALES_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT store_prefix, CAST(created_at AS DATE) AS day, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS sales, count(DISTINCT customer_id) AS customers
FROM live GROUP BY ALL"""

_SALES_RANGE = "CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"

SALES_TOTALS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT count(*) AS total_orders, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(total_price), 0) AS DOUBLE) / count(*) END
         AS avg_order_value,
       count(DISTINCT store_prefix) AS brands_with_sales,
       count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM live WHERE {_SALES_RANGE}"""

SALES_BY_STORE_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
s AS (
  SELECT store_prefix, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales,
         min(CAST(created_at AS DATE)) AS first_order, max(CAST(created_at AS DATE)) AS last_order,
         count(DISTINCT CAST(created_at AS DATE)) AS active_days
  FROM live WHERE {_SALES_RANGE} GROUP BY store_prefix
)
SELECT store_prefix, row_number() OVER (ORDER BY total_sales DESC, store_prefix) AS rank,
       orders, total_sales, CAST(total_sales AS DOUBLE) / orders AS avg_order_value,
       first_order, last_order, active_days,
       CAST(total_sales AS DOUBLE) / active_days AS daily_run_rate,
       CASE WHEN sum(total_sales) OVER () > 0
            THEN CAST(total_sales AS DOUBLE) * 100.0 / CAST(sum(total_sales) OVER () AS DOUBLE)
            ELSE 0.0 END AS share_pct
FROM s"""

STORE_PRODUCT_COUNTS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
selling AS (SELECT DISTINCT store_prefix FROM live WHERE {_SALES_RANGE}),
scope AS (SELECT store_prefix, order_id FROM snapshot WHERE {_SALES_RANGE}),
t AS (SELECT i.store_prefix, count(DISTINCT i.title) AS n
      FROM items i JOIN scope s USING (store_prefix, order_id) GROUP BY i.store_prefix)
SELECT selling.store_prefix, coalesce(t.n, 0) AS unique_products
FROM selling LEFT JOIN t USING (store_prefix)"""

DAILY_SALES_TREND_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS orders,
             CAST(sum(total_price) AS DECIMAL(22,2)) AS sales
      FROM live WHERE {_SALES_RANGE} GROUP BY 1)
SELECT day, orders, sales,
       CASE WHEN max(sales) OVER () > 0
            THEN CAST(sales AS DOUBLE) * 100.0 / CAST(max(sales) OVER () AS DOUBLE) ELSE 0.0 END AS pct_of_peak
FROM d"""

TOP_PRODUCTS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
scope AS (SELECT store_prefix, order_id FROM snapshot WHERE {_SALES_RANGE}),
g AS (
  SELECT i.title, i.store_prefix, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
         count(DISTINCT i.order_id) AS orders,
         CAST(sum(i.quantity * i.price) AS DECIMAL(22,2)) AS revenue,
         avg(CAST(i.price AS DOUBLE)) AS avg_price
  FROM items i JOIN scope USING (store_prefix, order_id)
  GROUP BY i.title, i.store_prefix
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, title ASC NULLS LAST, store_prefix) AS rank, *
  FROM g) WHERE rank <= 20"""

FILTER_ORDERS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT store_prefix, order_id, created_at, financial_status, fulfillment_status, total_price
FROM live
WHERE fulfillment_status = 'unfulfilled'
  AND CAST(created_at AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'"""

SEARCH_ORDERS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT store_prefix, order_id, name, email, customer_first_name, customer_last_name
FROM live
WHERE name ILIKE '%vo%' OR email ILIKE '%vo%' OR customer_first_name ILIKE '%vo%'
   OR customer_last_name ILIKE '%vo%' OR shipping_phone ILIKE '%vo%' OR phone ILIKE '%vo%'"""

ORDER_ACTION_FLAGS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT store_prefix, order_id,
       coalesce(fulfillment_status IN ('unfulfilled', 'partial'), false) AS can_fulfill,
       cancelled_at IS NULL AND closed_at IS NULL AS can_cancel,
       cancelled_at IS NULL AND closed_at IS NULL AS can_close,
       closed_at IS NOT NULL AND cancelled_at IS NULL AS can_reopen
FROM snapshot"""

PAGE_ORDERS_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
r AS (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, store_prefix, order_id DESC) AS rank, *
      FROM live),
n AS (SELECT store_prefix, order_id, count(*) AS c FROM items GROUP BY ALL)
SELECT r.rank, r.store_prefix, r.order_id, r.created_at, r.total_price, coalesce(n.c, 0) AS item_count,
       (SELECT count(*) FROM live) AS total_count,
       greatest(1, CAST(ceil((SELECT count(*) FROM live) / 50.0) AS BIGINT)) AS total_pages
FROM r LEFT JOIN n USING (store_prefix, order_id)
WHERE r.rank BETWEEN 101 AND 150"""

RECENT_UNFULFILLED_SQL = f"""WITH {ORDER_SNAPSHOT_CTES},
r AS (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, store_prefix, order_id DESC) AS rank, *
      FROM live WHERE fulfillment_status = 'unfulfilled'),
n AS (SELECT store_prefix, order_id, count(*) AS c FROM items GROUP BY ALL)
SELECT r.rank, r.store_prefix, r.order_id, r.name, r.created_at, r.total_price, r.currency, r.shipping_city,
       coalesce(n.c, 0) AS item_count
FROM r LEFT JOIN n USING (store_prefix, order_id)
WHERE r.rank <= 10"""
