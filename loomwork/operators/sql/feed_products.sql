WITH s AS (SELECT h.*, r.row_version, r.is_active, r.changed_at FROM ({{hashed_desired}}) h
           JOIN ({{catalog_refresh}}) r USING (fdm4_store, catalog_id, sku)),
p AS (SELECT * FROM s WHERE row_version > 0 ORDER BY row_version LIMIT 1000)
SELECT fdm4_store, catalog_id, sku, kind, style_code, row_version, is_active, changed_at, price, stock,
       CASE WHEN (SELECT count(*) FROM p) = 1000 THEN (SELECT max(row_version) FROM p) END AS next_since_version
FROM p
