"""Reference SQL (DuckDB dialect) for the catalog jobs, used to test them."""

from __future__ import annotations

from loomledger.plans.orders_sql import ORDER_SNAPSHOT_CTES

_SIZE_RANK = ("CASE size WHEN 'XS' THEN 0 WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 "
              "WHEN 'XL' THEN 4 WHEN 'XXL' THEN 5 ELSE 6 END")

FILTER_BLANKS_SQL = """
SELECT blank_id, row_number() OVER (ORDER BY blank_name COLLATE "C", size COLLATE "C", blank_id) AS rank,
       blank_name, garment_type, color, size, current_stock
FROM blanks WHERE is_active AND garment_type = 'Hoodie'"""

BLANK_CATALOG_SQL = f"""
WITH c AS (SELECT blank_id, count(*) AS n FROM sku_mappings GROUP BY blank_id)
SELECT b.blank_id,
       row_number() OVER (ORDER BY b.garment_type COLLATE "C" NULLS LAST, b.color COLLATE "C" NULLS LAST,
                          {_SIZE_RANK.replace('size', 'b.size')}, b.blank_id) AS rank,
       b.blank_name, b.garment_type, b.color, b.size, b.current_stock, coalesce(c.n, 0) AS sku_count,
       CASE WHEN b.current_stock > 10 THEN 'high' WHEN b.current_stock > 0 THEN 'low' ELSE 'none' END AS band
FROM blanks b LEFT JOIN c USING (blank_id)
WHERE b.is_active"""

INVENTORY_SUMMARY_SQL = """
SELECT count(*) AS total_skus, count(DISTINCT garment_type) AS total_types, count(DISTINCT color) AS total_colors,
       CAST(sum(current_stock) AS BIGINT) AS total_stock,
       count(*) FILTER (WHERE current_stock > 0) AS in_stock_skus,
       count(*) FILTER (WHERE current_stock = 0) AS out_of_stock_skus,
       count(DISTINCT garment_type) FILTER (WHERE current_stock > 0) AS types_in_stock
FROM blanks WHERE is_active"""

STOCK_BY_TYPE_SQL = """
WITH t AS (SELECT garment_type, CAST(sum(current_stock) AS BIGINT) AS total_stock,
                  count(DISTINCT color) AS colors, count(*) AS skus
           FROM blanks WHERE is_active GROUP BY garment_type)
SELECT *, CASE WHEN max(total_stock) OVER () > 0 AND total_stock IS NOT NULL
               THEN total_stock * 100.0 / max(total_stock) OVER () ELSE 0.0 END AS pct_of_max
FROM t"""

STOCK_MATRIX_SQL = """
WITH c AS (SELECT blank_id, count(*) AS n FROM sku_mappings GROUP BY blank_id),
r AS (
  SELECT CASE WHEN garment_type IS NULL OR garment_type = '' THEN 'Uncategorized' ELSE garment_type END AS gt,
         CASE WHEN color IS NULL OR color = '' THEN 'Unknown' ELSE color END AS co,
         size, blank_id, CAST(coalesce(current_stock, 0) AS BIGINT) AS stock, coalesce(c.n, 0) AS sku_count
  FROM blanks LEFT JOIN c USING (blank_id) WHERE is_active
),
cell AS (
  SELECT gt, co, size, stock, blank_id, sku_count,
         row_number() OVER (PARTITION BY gt, co, size ORDER BY blank_id DESC) AS rn
  FROM r
),
g AS (SELECT gt, co, CAST(sum(stock) AS BIGINT) AS color_total FROM r GROUP BY gt, co),
t AS (SELECT gt, CAST(sum(stock) AS BIGINT) AS type_total_stock, count(*) AS type_total_skus FROM r GROUP BY gt)
SELECT g.gt AS garment_type, g.co AS color,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'XS' AND rn = 1) AS xs,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'S' AND rn = 1) AS s,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'M' AND rn = 1) AS m,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'L' AND rn = 1) AS l,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'XL' AND rn = 1) AS xl,
  (SELECT {'stock': stock, 'blank_id': blank_id, 'sku_count': sku_count} FROM cell
     WHERE cell.gt = g.gt AND cell.co = g.co AND size = 'XXL' AND rn = 1) AS xxl,
  g.color_total, t.type_total_stock, t.type_total_skus
FROM g JOIN t USING (gt)
WHERE g.color_total > 0"""

SEARCH_MAPPINGS_SQL = """
SELECT m.product, m.brand, m.size, m.blank_id, b.blank_name, b.size AS blank_size, b.garment_type, b.color
FROM sku_mappings m JOIN blanks b ON b.blank_id = m.blank_id
WHERE m.product ILIKE '%hoodie%' OR b.blank_name ILIKE '%hoodie%' OR b.garment_type ILIKE '%hoodie%'"""

MAPPING_STATS_SQL = """
SELECT count(*) AS total, count(DISTINCT m.product) AS unique_products, count(DISTINCT b.garment_type) AS mapped_types
FROM sku_mappings m JOIN blanks b ON b.blank_id = m.blank_id"""

FACET_VALUES_SQL = f"""WITH {ORDER_SNAPSHOT_CTES}
SELECT DISTINCT * FROM (
  SELECT 'store' AS facet, store_prefix AS value FROM snapshot
  UNION ALL SELECT 'garment_type', garment_type FROM blanks WHERE is_active
  UNION ALL SELECT 'color', color FROM blanks WHERE is_active
  UNION ALL SELECT 'mapped_type', b.garment_type FROM blanks b
    WHERE b.blank_id IN (SELECT blank_id FROM sku_mappings)
) WHERE value IS NOT NULL"""
