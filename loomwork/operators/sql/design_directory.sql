-- Owner, use, logo references and picture of each design and colour scheme.
WITH f AS (
  SELECT design_id, nullif(trim(customer, ' '), '') AS customer, upper(trim(coalesce(art.color_scheme_id, ''), ' ')) AS color_scheme,
         art.file_name AS file, upper(trim(art.resource_type, ' ')) AS kind,
         upper(regexp_extract(regexp_extract(coalesce(art.file_name, ''), '([^/]*)$', 1), '^([A-Za-z0-9]*)', 1)) AS ref
  FROM (SELECT design_id, customer, unnest(CASE WHEN len(art_files) > 0 THEN art_files ELSE [NULL] END) AS art FROM design_master) d),
a AS (SELECT *, trim(design_id, ' ') AS design, upper(trim(coalesce(color_scheme_id, ''), ' ')) AS scheme FROM logo_assignment)
SELECT design_id, color_scheme, min(customer) AS customer,
  (SELECT count(*) FROM a WHERE active AND design = trim(f.design_id, ' ') AND scheme = f.color_scheme) AS uses,
  (SELECT count(DISTINCT fdm4_store) FROM a WHERE active AND design = trim(f.design_id, ' ') AND scheme = f.color_scheme) AS stores,
  coalesce(list(DISTINCT ref ORDER BY ref) FILTER (ref <> ''), []) AS logo_refs,
  coalesce((SELECT image_url FROM a WHERE design = trim(f.design_id, ' ') AND scheme = f.color_scheme AND trim(coalesce(image_url, ''), ' ') <> ''
            ORDER BY updated_at DESC, image_url LIMIT 1),
           min_by(file, (kind, file)) FILTER (kind IN ('PREVIEW', 'THUMB') AND trim(coalesce(file, ''), ' ') <> '')) AS preview
FROM f WHERE color_scheme <> '' OR NOT EXISTS (SELECT 1 FROM f g WHERE g.design_id = f.design_id AND g.color_scheme <> '')
GROUP BY design_id, color_scheme
