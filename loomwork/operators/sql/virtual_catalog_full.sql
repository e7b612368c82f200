-- Whole sellable item master for the virtual store at retail price.
WITH sellable AS (
  SELECT * FROM ({{enriched_items}}) i
  WHERE trim(web_active, ' ') = 'True' AND retail IS NOT NULL AND retail > 0
), per_upc AS (
  SELECT * EXCLUDE (rn, has_levels) FROM (
    SELECT *, row_number() OVER (PARTITION BY upc_code ORDER BY retail, color_code, size_code, item_number,
                     style_code NULLS FIRST, color NULLS FIRST, stock NULLS FIRST,
                     active NULLS FIRST, brand NULLS FIRST, category NULLS FIRST, cost NULLS FIRST, has_levels,
                     base NULLS FIRST, corp1 NULLS FIRST, corp2 NULLS FIRST, corp3 NULLS FIRST,
                     wholesale NULLS FIRST, employee NULLS FIRST, msrp NULLS FIRST) AS rn
    FROM sellable) x WHERE rn = 1
)
SELECT 'S_009999' AS fdm4_store, 'S_009999_main' AS catalog_id, a.style_code AS sku, 'parent' AS kind,
       a.style_code, CAST(NULL AS VARCHAR) AS color_code, CAST(NULL AS VARCHAR) AS size_code,
       CAST(NULL AS DECIMAL(12,4)) AS price, CAST(NULL AS DECIMAL(24,6)) AS stock,
       CAST(NULL AS VARCHAR) AS item_number, CAST(NULL AS VARCHAR) AS color, a.name, a.status,
       CAST(NULL AS VARCHAR) AS active, a.brand, a.category, CAST(NULL AS DECIMAL(12,2)) AS cost,
       CAST(NULL AS DECIMAL(12,4)) AS base, CAST(NULL AS DECIMAL(12,2)) AS corp1, CAST(NULL AS DECIMAL(12,2)) AS corp2,
       CAST(NULL AS DECIMAL(12,2)) AS corp3, CAST(NULL AS DECIMAL(12,2)) AS wholesale,
       CAST(NULL AS DECIMAL(12,2)) AS employee, CAST(NULL AS DECIMAL(12,2)) AS msrp,
       CAST(NULL AS VARCHAR) AS price_source
FROM ({{style_attrs}}) a WHERE a.style_code IN (SELECT style_code FROM sellable)
UNION ALL
SELECT 'S_009999', 'S_009999_main', upc_code, 'variation', style_code, color_code, size_code,
       retail, CAST(stock AS DECIMAL(24,6)), item_number, color, NULL, NULL, active, brand, category, cost,
       base, corp1, corp2, corp3, wholesale, employee, msrp, 'retail'
FROM per_upc
