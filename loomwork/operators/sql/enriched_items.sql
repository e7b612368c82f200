-- Item master with barcode, colour name, brand, price levels and stock.
SELECT i.item_number, i.upc_code, i.style_code, i.color_code, i.size_code, sc.description AS color,
       b.brand, i.product_category AS category, i.active, i.web_active,
       CASE WHEN regexp_full_match(trim(i.retail_price, ' '), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i.retail_price, ' ') AS DECIMAL(12,4)) END AS retail,
       CASE WHEN regexp_full_match(trim(i.sale_price, ' '), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i.sale_price, ' ') AS DECIMAL(12,4)) END AS sale,
       CASE WHEN regexp_full_match(trim(i.def_cost, ' '), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i.def_cost, ' ') AS DECIMAL(12,2)) END AS cost,
       pl.base, pl.corp1, pl.corp2, pl.corp3, pl.wholesale, pl.employee, pl.msrp,
       pl.item_number IS NOT NULL AS has_levels, st.stock
FROM erp_item i
LEFT JOIN erp_style_color sc ON sc.style_code = i.style_code AND sc.color_code = i.color_code
LEFT JOIN ({{brand_lookup}}) b ON b.mill_code = trim(i.mill_code, ' ')
LEFT JOIN ({{price_levels}}) pl ON pl.item_number = i.item_number
LEFT JOIN ({{stock_available}}) st ON st.item_number = i.item_number
WHERE i.upc_code IS NOT NULL AND i.upc_code <> ''
