-- The stock rule that decides each style, and its live variations.
WITH r AS (SELECT * FROM (SELECT unnest(stock_rule) FROM config_record WHERE stock_rule IS NOT NULL) x WHERE active),
s AS (SELECT style_code, min(nullif(trim(mill_code, ' '), '')) AS mill FROM erp_style GROUP BY style_code),
live AS (SELECT style_code, count(*) AS products FROM ({{desired_set}}) d WHERE kind = 'variation' GROUP BY style_code),
m AS (SELECT s.style_code,
        (SELECT mode FROM r WHERE level = 'style' AND upper(trim(code, ' ')) = upper(trim(s.style_code, ' ')) ORDER BY rule_id LIMIT 1) AS own,
        (SELECT mode FROM r WHERE level = 'brand' AND trim(code, ' ') = s.mill ORDER BY rule_id LIMIT 1) AS brand FROM s)
SELECT m.style_code, CASE WHEN own IS NOT NULL THEN 'style' WHEN brand IS NOT NULL THEN 'brand' ELSE 'auto' END AS decided_by,
       coalesce(own, brand) AS mode, coalesce(products, 0) AS products
FROM m LEFT JOIN live ON live.style_code = m.style_code
