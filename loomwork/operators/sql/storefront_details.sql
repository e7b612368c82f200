-- storeData rows of real storefront sites (not virtual) whose JSON parses.
SELECT site_id, catalog_id, product_id, detail_value
FROM catalog_detail
WHERE detail_type = 'storeData' AND regexp_matches(site_id, '^S_')
  AND json_valid(detail_value) AND site_id NOT IN ('S_009999')
