-- One parent per (store, catalog, style): smallest detail value, style must exist.
SELECT w.fdm4_store, w.catalog_id, w.sku, 'parent' AS kind, a.style_code, a.name, a.status,
       a.brand, a.category,
       CASE WHEN regexp_full_match(trim(json_extract_string(w.dv, '$.product[0].customPrice'), ' '), '[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(json_extract_string(w.dv, '$.product[0].customPrice'), ' ') AS DECIMAL(12,4)) END AS price
FROM (SELECT site_id AS fdm4_store, catalog_id, product_id AS sku, min(detail_value) AS dv
      FROM ({{storefront_details}}) s GROUP BY site_id, catalog_id, product_id) w
JOIN ({{style_attrs}}) a ON a.style_code = w.sku
