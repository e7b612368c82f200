-- Art files of every design, in the form in which they are compared.
SELECT design, owner, art IS NOT NULL AS has_art, upper(trim(coalesce(art.color_scheme_id, ''), ' ')) AS scheme,
       upper(regexp_extract(regexp_extract(coalesce(art.file_name, ''), '([^/]*)$', 1), '^([A-Za-z0-9]*)', 1)) AS ref
FROM (SELECT trim(design_id, ' ') AS design, nullif(trim(customer, ' '), '') AS owner,
             unnest(CASE WHEN len(art_files) > 0 THEN art_files ELSE [NULL] END) AS art FROM design_master) d
