-- Each store's most worn logo against every colour it sells.
WITH logos AS (
  SELECT fdm4_store, logo_code, color_scheme_id, upper(regexp_extract(regexp_extract(logo_code, '([^/]*)$', 1), '^([A-Za-z0-9]*)', 1)) AS ref
  FROM (SELECT *, row_number() OVER (PARTITION BY fdm4_store ORDER BY n DESC, logo_code, color_scheme_id) AS r
        FROM (SELECT fdm4_store, logo_code, color_scheme_id, count(*) AS n FROM logo_assignment WHERE active AND position = 1 GROUP BY ALL) u) v
  WHERE r = 1),
levels AS (
  SELECT l.fdm4_store, f.design, CASE WHEN owner IS NULL THEN 3 ELSE 1 END
         + CASE WHEN f.scheme = upper(trim(l.color_scheme_id, ' ')) THEN 0 ELSE 1 END AS level
  FROM logos l JOIN ({{art_files}}) f ON f.ref = l.ref AND f.ref <> '' AND (f.owner IS NULL OR 'S_' || f.owner = l.fdm4_store)),
fits AS (SELECT fdm4_store, CASE WHEN count(DISTINCT design) = 1 THEN min(design) END AS design_id
         FROM levels x WHERE level = (SELECT min(level) FROM levels y WHERE y.fdm4_store = x.fdm4_store) GROUP BY fdm4_store),
classes AS (SELECT unnest(color_class) FROM config_record WHERE color_class IS NOT NULL),
sold AS (SELECT fdm4_store, style_code, color_code, min(color) AS color FROM ({{desired_set}}) d
         WHERE kind = 'variation' AND trim(coalesce(color_code, ''), ' ') <> '' GROUP BY ALL),
classed AS (
  SELECT s.*, coalesce(
    (SELECT light_dark FROM classes k WHERE lower(trim(k.color_name, ' ')) = lower(trim(s.color, ' ')) ORDER BY source <> 'manual', color_code LIMIT 1),
    (SELECT light_dark FROM classes k WHERE k.color_code = s.color_code ORDER BY source <> 'manual' LIMIT 1)) AS color_class FROM sold s)
SELECT c.fdm4_store, c.style_code, c.color_code, color_class, coalesce(color_class IN ('dark', 'both'), false) AS targeted,
       a.logo_code AS was_logo_code, upper(l.logo_code) AS new_logo_code, f.design_id
FROM classed c JOIN logos l ON l.fdm4_store = c.fdm4_store LEFT JOIN fits f ON f.fdm4_store = c.fdm4_store
LEFT JOIN logo_assignment a ON a.fdm4_store = c.fdm4_store AND a.product_style = c.style_code AND a.garment_color_code = c.color_code
  AND a.option_row = 1 AND a.position = 1 AND a.active
