WITH d AS (SELECT * FROM ({{desired_set}}) x),
stores AS (SELECT fdm4_store FROM d UNION SELECT fdm4_store FROM store_tier UNION SELECT fdm4_store FROM logo_assignment),
cat AS (SELECT fdm4_store, count(DISTINCT catalog_id) AS catalogs, count(*) FILTER (WHERE kind = 'parent') AS parents,
               count(*) FILTER (WHERE kind = 'variation') AS variations FROM d GROUP BY fdm4_store),
ov AS (SELECT fdm4_store, count(DISTINCT product_style) AS overlay_styles, count(*) AS overlay_rows
       FROM logo_assignment WHERE active GROUP BY fdm4_store),
sg AS (SELECT fdm4_store, min(catalog_id) AS suggested_catalog FROM ({{store_catalog_summary}}) y WHERE suggested GROUP BY fdm4_store)
SELECT s.fdm4_store, coalesce(cat.catalogs, 0) AS catalogs, coalesce(cat.parents, 0) AS parents,
       coalesce(cat.variations, 0) AS variations, coalesce(ov.overlay_styles, 0) AS overlay_styles,
       coalesce(ov.overlay_rows, 0) AS overlay_rows, t.tier_name, sg.suggested_catalog
FROM stores s LEFT JOIN cat ON cat.fdm4_store = s.fdm4_store LEFT JOIN ov ON ov.fdm4_store = s.fdm4_store
LEFT JOIN store_tier t ON t.fdm4_store = s.fdm4_store LEFT JOIN sg ON sg.fdm4_store = s.fdm4_store
