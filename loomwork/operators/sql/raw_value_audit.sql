-- Blank, valid and malformed amounts per audited raw column.
SELECT 'erp_item' AS table_name, 'sale_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "sale_price" IS NULL OR trim("sale_price", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("sale_price", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("sale_price" IS NULL OR trim("sale_price", ' ') = '') AND NOT regexp_full_match(trim("sale_price", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("sale_price") FILTER (WHERE NOT ("sale_price" IS NULL OR trim("sale_price", ' ') = '') AND NOT regexp_full_match(trim("sale_price", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'retail_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "retail_price" IS NULL OR trim("retail_price", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("retail_price", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("retail_price" IS NULL OR trim("retail_price", ' ') = '') AND NOT regexp_full_match(trim("retail_price", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("retail_price") FILTER (WHERE NOT ("retail_price" IS NULL OR trim("retail_price", ' ') = '') AND NOT regexp_full_match(trim("retail_price", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'def_cost' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "def_cost" IS NULL OR trim("def_cost", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("def_cost", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("def_cost" IS NULL OR trim("def_cost", ' ') = '') AND NOT regexp_full_match(trim("def_cost", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("def_cost") FILTER (WHERE NOT ("def_cost" IS NULL OR trim("def_cost", ' ') = '') AND NOT regexp_full_match(trim("def_cost", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'weight' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "weight" IS NULL OR trim("weight", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("weight", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("weight" IS NULL OR trim("weight", ' ') = '') AND NOT regexp_full_match(trim("weight", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("weight") FILTER (WHERE NOT ("weight" IS NULL OR trim("weight", ' ') = '') AND NOT regexp_full_match(trim("weight", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item
UNION ALL
SELECT 'erp_price_list' AS table_name, 'base_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "base_price" IS NULL OR trim("base_price", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("base_price", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("base_price" IS NULL OR trim("base_price", ' ') = '') AND NOT regexp_full_match(trim("base_price", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("base_price") FILTER (WHERE NOT ("base_price" IS NULL OR trim("base_price", ' ') = '') AND NOT regexp_full_match(trim("base_price", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_price_list
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'inv_bal' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "inv_bal" IS NULL OR trim("inv_bal", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("inv_bal", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("inv_bal" IS NULL OR trim("inv_bal", ' ') = '') AND NOT regexp_full_match(trim("inv_bal", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("inv_bal") FILTER (WHERE NOT ("inv_bal" IS NULL OR trim("inv_bal", ' ') = '') AND NOT regexp_full_match(trim("inv_bal", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item_balance
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'committed' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "committed" IS NULL OR trim("committed", ' ') = '') AS blank,
       count(*) FILTER (WHERE regexp_full_match(trim("committed", ' '), '[0-9]+(\.[0-9]+)?')) AS valid,
       count(*) FILTER (WHERE NOT ("committed" IS NULL OR trim("committed", ' ') = '') AND NOT regexp_full_match(trim("committed", ' '), '[0-9]+(\.[0-9]+)?')) AS invalid,
       min("committed") FILTER (WHERE NOT ("committed" IS NULL OR trim("committed", ' ') = '') AND NOT regexp_full_match(trim("committed", ' '), '[0-9]+(\.[0-9]+)?')) AS example
FROM erp_item_balance
