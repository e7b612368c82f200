-- Per-style attributes shared by parent and variation rows.
SELECT s.style_code, s.description AS name, s.item_status AS status, s.mill_code, b.brand,
       s.product_code AS category,
       nullif(trim(s.vend_number, ' '), '') AS vendor_number,
       CASE WHEN nullif(trim(s.deco_design_id, ' '), '') <> '0' THEN trim(s.deco_design_id, ' ') END AS design_id,
       nullif(trim(s.street_date, ' '), '') AS street_date
FROM (SELECT style_code, min(description) AS description, min(item_status) AS item_status,
             min(mill_code) AS mill_code, min(product_code) AS product_code,
             min(vend_number) AS vend_number, min(deco_design_id) AS deco_design_id,
             min(street_date) AS street_date
      FROM erp_style GROUP BY style_code) s
LEFT JOIN ({{brand_lookup}}) b ON b.mill_code = trim(s.mill_code, ' ')
