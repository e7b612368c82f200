WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fdm4_store, sku ORDER BY blog_id) AS rn
                 FROM ({{content_state_latest}}) l WHERE fdm4_store IS NOT NULL) x WHERE rn = 1)
SELECT p.fdm4_store, p.catalog_id, p.sku, c.blog_id, nullif(c.name, '') AS content_name,
       nullif(c.description, '') AS content_description, nullif(c.short_description, '') AS content_short_description,
       c.images, c.payload_md5
FROM ({{desired_set}}) p
LEFT JOIN c ON c.fdm4_store = p.fdm4_store AND c.sku = upper(trim(p.sku, ' '))
WHERE p.kind = 'parent'
