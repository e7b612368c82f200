-- First failing reason of each staged save.
WITH c AS (SELECT * FROM (SELECT unnest(change_command) FROM admin_record WHERE change_command IS NOT NULL) x WHERE verb = 'save'),
live AS MATERIALIZED (SELECT DISTINCT fdm4_store, kind, style_code, color_code FROM ({{desired_set}}) d),
f AS MATERIALIZED (SELECT * FROM ({{art_files}}) a),
own AS (SELECT c.*, upper(regexp_extract(regexp_extract(coalesce(logo_code, ''), '([^/]*)$', 1), '^([A-Za-z0-9]*)', 1)) AS code_ref,
        EXISTS (SELECT 1 FROM logo_assignment a WHERE a.fdm4_store = c.fdm4_store AND a.product_style = c.product_style
                AND a.garment_color_code = c.garment_color_code AND a.option_row = c.option_row AND a.position = c.position) AS known FROM c)
SELECT command_id, known, CASE
  WHEN NOT EXISTS (SELECT 1 FROM live l WHERE l.fdm4_store = own.fdm4_store) THEN 'no_store'
  WHEN NOT known AND NOT EXISTS (SELECT 1 FROM live l WHERE l.kind = 'variation' AND l.fdm4_store = own.fdm4_store
                                 AND l.style_code = own.product_style) THEN 'no_style'
  WHEN NOT known AND NOT EXISTS (SELECT 1 FROM live l WHERE l.kind = 'variation' AND l.fdm4_store = own.fdm4_store
                                 AND l.style_code = own.product_style AND l.color_code = own.garment_color_code) THEN 'no_color_code'
  WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.design = trim(own.design_id, ' ')) THEN 'no_design'
  WHEN active AND position > 1 AND NOT EXISTS (
    SELECT 1 FROM logo_assignment a WHERE a.fdm4_store = own.fdm4_store AND a.product_style = own.product_style AND a.position = 1
    AND a.garment_color_code = own.garment_color_code AND a.option_row = own.option_row AND a.active) THEN 'orphaned_companion'
  WHEN trim(coalesce(image_url, ''), ' ') <> '' THEN NULL
  WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.design = trim(own.design_id, ' ') AND (f.owner IS NULL OR 'S_' || f.owner = own.fdm4_store)
                   AND f.has_art AND f.scheme = upper(trim(coalesce(own.color_scheme_id, ''), ' '))) THEN 'no_art'
  WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.design = trim(own.design_id, ' ') AND (f.owner IS NULL OR 'S_' || f.owner = own.fdm4_store)
                   AND f.has_art AND f.scheme = upper(trim(coalesce(own.color_scheme_id, ''), ' ')) AND starts_with(f.ref, own.code_ref)) THEN 'no_design'
  END AS reason
FROM own
