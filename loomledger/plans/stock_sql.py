"""Reference SQL (DuckDB dialect) for the stock ledger jobs, used to test them.

Written as plain per-blank windows (last count carried forward with
``IGNORE NULLS``), independent of the two-level running totals of the
DataFrame code.
"""

from __future__ import annotations

LEDGER_CTES = """
orders AS (
  SELECT restock_id, blank_id, quantity AS qty_ordered, CAST(event_at AS DATE) AS date_triggered,
         event_date AS expected_delivery, notes
  FROM inventory_events
  WHERE event_type = 'restock_order' AND blank_id IN (SELECT blank_id FROM blanks)
),
mv AS (
  SELECT seq, event_at, blank_id, quantity, notes, 'c' AS kind, CAST(NULL AS BIGINT) AS restock_id,
         CAST(NULL AS DATE) AS event_date
  FROM inventory_events WHERE event_type = 'stock_count'
  UNION ALL
  SELECT e.seq, e.event_at, o.blank_id, coalesce(e.quantity, o.qty_ordered), e.notes, 'r', e.restock_id,
         e.event_date
  FROM inventory_events e JOIN orders o USING (restock_id) WHERE e.event_type = 'receipt'
),
mv1 AS (
  SELECT mv.*, b.current_stock AS opening,
         sum(CASE WHEN kind = 'r' THEN quantity ELSE 0 END) OVER (PARTITION BY blank_id ORDER BY seq) AS rcum
  FROM mv JOIN blanks b USING (blank_id)
),
mv2 AS (
  SELECT *,
    count(CASE WHEN kind = 'c' THEN 1 END) OVER w_incl AS n_incl,
    last_value(CASE WHEN kind = 'c' THEN quantity END IGNORE NULLS) OVER w_incl AS q_incl,
    last_value(CASE WHEN kind = 'c' THEN rcum END IGNORE NULLS) OVER w_incl AS r_incl,
    count(CASE WHEN kind = 'c' THEN 1 END) OVER w_excl AS n_excl,
    last_value(CASE WHEN kind = 'c' THEN quantity END IGNORE NULLS) OVER w_excl AS q_excl,
    last_value(CASE WHEN kind = 'c' THEN rcum END IGNORE NULLS) OVER w_excl AS r_excl
  FROM mv1
  WINDOW w_incl AS (PARTITION BY blank_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_excl AS (PARTITION BY blank_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
moves AS (
  SELECT *,
    CASE WHEN n_incl = 0 THEN opening + rcum ELSE q_incl + rcum - r_incl END AS stock_after,
    CASE WHEN coalesce(n_excl, 0) = 0 THEN opening + rcum ELSE q_excl + rcum - r_excl END AS stock_before
  FROM mv2
)"""

APPLY_STOCK_EVENTS_SQL = f"""WITH {LEDGER_CTES},
last AS (SELECT blank_id, arg_max(stock_after, seq) AS closing, count(*) AS n FROM moves GROUP BY blank_id)
SELECT b.blank_id, b.current_stock AS opening_stock,
       CASE WHEN last.n IS NULL THEN b.current_stock ELSE last.closing END AS closing_stock,
       coalesce(last.n, 0) AS movement_count
FROM blanks b LEFT JOIN last USING (blank_id)"""

ADJUST_STOCK_SQL = f"""WITH {LEDGER_CTES}
SELECT seq, blank_id, 'MANUAL_ADJUSTMENT' AS movement_type, quantity - coalesce(stock_before, 0) AS quantity,
       quantity AS balance_after,
       CASE WHEN notes IS NULL OR trim(notes) = '' THEN 'Manual stock adjustment' ELSE trim(notes) END AS notes,
       CAST(event_at AS DATE) AS movement_date
FROM moves WHERE kind = 'c'"""

RECEIVE_RESTOCKS_SQL = f"""WITH {LEDGER_CTES}
SELECT seq, restock_id, blank_id, 'RESTOCK' AS movement_type, quantity, stock_after AS balance_after,
       'restock_order' AS reference_type, restock_id AS reference_id,
       'Restock received: ' || quantity || ' units' AS notes, CAST(event_at AS DATE) AS movement_date
FROM moves WHERE kind = 'r'"""

CREATE_RESTOCKS_SQL = f"""WITH {LEDGER_CTES}
SELECT restock_id, blank_id, qty_ordered, date_triggered, expected_delivery, 'in_production' AS status, notes
FROM orders"""

RESTOCK_QUEUE_SQL = f"""WITH {LEDGER_CTES},
last AS (SELECT blank_id, arg_max(stock_after, seq) AS closing, count(*) AS n FROM moves GROUP BY blank_id),
closing AS (SELECT b.blank_id, CASE WHEN last.n IS NULL THEN b.current_stock ELSE last.closing END AS stock
            FROM blanks b LEFT JOIN last USING (blank_id)),
rec AS (SELECT restock_id, arg_max(coalesce(event_date, CAST(event_at AS DATE)), seq) AS received_on
        FROM moves WHERE kind = 'r' GROUP BY restock_id),
r AS (SELECT o.*, CASE WHEN rec.received_on IS NOT NULL THEN 'received' ELSE 'in_production' END AS status,
             rec.received_on AS actual_delivery
      FROM orders o LEFT JOIN rec USING (restock_id))
SELECT r.restock_id,
       row_number() OVER (ORDER BY CASE r.status WHEN 'in_production' THEN 0 WHEN 'in_transit' THEN 1
                                   WHEN 'received' THEN 2 WHEN 'cancelled' THEN 3 ELSE 4 END,
                          r.expected_delivery NULLS LAST, r.restock_id) AS rank,
       r.blank_id, b.blank_name, b.size, c.stock AS current_stock, r.qty_ordered, r.status,
       r.expected_delivery, r.actual_delivery, r.status IN ('in_production', 'in_transit') AS can_receive
FROM r LEFT JOIN blanks b USING (blank_id) LEFT JOIN closing c USING (blank_id)"""
