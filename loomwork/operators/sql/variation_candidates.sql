-- Every (storefront colour entry, matching item) pair with its resolved price.
SELECT *,
       CASE WHEN sale IS NOT NULL AND sale > 0 AND pre_price IS NOT NULL AND sale < pre_price THEN sale ELSE pre_price END AS price,
       CASE WHEN sale IS NOT NULL AND sale > 0 AND pre_price IS NOT NULL AND sale < pre_price THEN 'sale'
            WHEN c0 > 0 THEN 'catalog' WHEN lvl IS NOT NULL THEN 'tier'
            WHEN retail IS NOT NULL THEN 'retail' ELSE 'none' END AS price_source
FROM (
  SELECT *, CAST(CASE WHEN c0 > 0 THEN c0 ELSE coalesce(lvl, retail) END AS DECIMAL(12,4)) AS pre_price
  FROM (
    SELECT cl.fdm4_store, cl.catalog_id, it.upc_code AS sku, it.item_number, it.style_code, it.color_code,
           it.color, it.size_code, it.stock, it.active, it.brand, it.category, it.cost, it.retail, it.sale,
           it.base, it.corp1, it.corp2, it.corp3, it.wholesale, it.employee, it.msrp, it.has_levels,
           coalesce(cl.cp, cl.pp, 0) AS c0,
           CAST(CASE t.level_key WHEN 'corp1' THEN it.corp1 WHEN 'corp2' THEN it.corp2 WHEN 'corp3' THEN it.corp3
                WHEN 'wholesale' THEN it.wholesale WHEN 'employee' THEN it.employee END AS DECIMAL(12,4)) AS lvl
    FROM (
      SELECT fdm4_store, catalog_id, product_id, pp, json_extract_string(c, '$.colorCode') AS color_key,
             CASE WHEN regexp_full_match(trim(json_extract_string(c, '$.customPrice'), ' '), '[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(trim(json_extract_string(c, '$.customPrice'), ' ') AS DECIMAL(12,4)) END AS cp
      FROM (
        SELECT site_id AS fdm4_store, catalog_id, product_id,
               CASE WHEN regexp_full_match(trim(json_extract_string(detail_value, '$.product[0].customPrice'), ' '), '[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(json_extract_string(detail_value, '$.product[0].customPrice'), ' ') AS DECIMAL(12,4)) END AS pp,
               unnest(CAST(json_extract(detail_value, '$.product[0].color') AS JSON[])) AS c
        FROM ({{storefront_details}}) s
      ) e
    ) cl
    JOIN ({{enriched_items}}) it ON it.style_code = cl.product_id AND it.color_code = cl.color_key
    LEFT JOIN ({{store_tier_keys}}) t ON t.fdm4_store = cl.fdm4_store
  ) j
) p
