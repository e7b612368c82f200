WITH d AS (SELECT * FROM ({{desired_set}}) x),
p AS (SELECT fdm4_store, sku AS style_code, min(name) AS name FROM d WHERE kind = 'parent' GROUP BY fdm4_store, sku),
v AS (SELECT fdm4_store, style_code, count(DISTINCT color_code) AS colors, count(*) AS variations
      FROM d WHERE kind = 'variation' GROUP BY fdm4_store, style_code),
a AS (SELECT fdm4_store, product_style AS style_code, count(*) AS slots, count(*) FILTER (WHERE active) AS active_slots
      FROM logo_assignment GROUP BY fdm4_store, product_style),
k AS (SELECT fdm4_store, style_code FROM p UNION SELECT fdm4_store, style_code FROM a)
SELECT k.fdm4_store, k.style_code, p.name, coalesce(v.colors, 0) AS colors, coalesce(v.variations, 0) AS variations,
       coalesce(a.slots, 0) AS slots, coalesce(a.active_slots, 0) AS active_slots,
       CASE WHEN coalesce(a.slots, 0) > 0 THEN a.slots = a.active_slots END AS all_active
FROM k LEFT JOIN p ON p.fdm4_store = k.fdm4_store AND p.style_code = k.style_code
LEFT JOIN v ON v.fdm4_store = k.fdm4_store AND v.style_code = k.style_code
LEFT JOIN a ON a.fdm4_store = k.fdm4_store AND a.style_code = k.style_code
