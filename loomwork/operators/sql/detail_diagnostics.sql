WITH k AS (
  SELECT site_id, detail_type, catalog_id, product_id, count(*) AS n, count(DISTINCT detail_value) AS vals,
         count(*) FILTER (WHERE NOT json_valid(detail_value) OR detail_value IS NULL) AS invalid,
         max(length(detail_value)) AS max_length
  FROM catalog_detail GROUP BY site_id, detail_type, catalog_id, product_id)
SELECT site_id, detail_type, sum(n) AS rows, sum(invalid) AS invalid_json,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys, count(*) FILTER (WHERE vals > 1) AS conflicting_keys,
       CAST(max(max_length) AS INTEGER) AS max_length, count(DISTINCT catalog_id) AS catalogs,
       regexp_matches(site_id, '^S_') AND detail_type = 'storeData' AS storefront
FROM k GROUP BY site_id, detail_type
