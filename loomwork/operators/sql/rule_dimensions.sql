WITH d AS ({{catalog_dims}})
SELECT 'brand' AS dimension, brand AS value, count(*) AS rows, count(DISTINCT fdm4_store) AS stores
FROM d WHERE brand IS NOT NULL AND trim(brand, ' ') <> '' GROUP BY brand
UNION ALL
SELECT 'category', category, count(*), count(DISTINCT fdm4_store)
FROM d WHERE category IS NOT NULL AND trim(category, ' ') <> '' GROUP BY category
UNION ALL
SELECT 'tier', t.tier_name, count(d.fdm4_store), count(DISTINCT d.fdm4_store)
FROM store_tier t LEFT JOIN d ON d.fdm4_store = t.fdm4_store GROUP BY t.tier_name
