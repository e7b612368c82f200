WITH p AS (SELECT DISTINCT coalesce(upc_code, '') AS upc_code, item_number, style_code FROM erp_item)
SELECT upc_code, count(DISTINCT item_number) AS items, list(DISTINCT item_number ORDER BY item_number) AS item_numbers,
       count(DISTINCT style_code) AS styles
FROM p GROUP BY upc_code HAVING upc_code = '' OR count(DISTINCT item_number) >= 2
