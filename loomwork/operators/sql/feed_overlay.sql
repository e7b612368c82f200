SELECT fdm4_store, product_style AS style_code, nullif(garment_color_code, '') AS color_code, option_row,
       CAST(position AS SMALLINT) AS position, row_version, active AS is_active,
       coalesce(nullif(name_override, ''), nullif(logo_code, ''), design_id) AS logo_name,
       nullif(location, '') AS placement, cost_override AS price, nullif(image_url, '') AS image_url
FROM (SELECT *, row_number() OVER (ORDER BY fdm4_store, product_style, garment_color_code, option_row, position) AS row_version
      FROM logo_assignment) a
WHERE row_version > 0 ORDER BY row_version LIMIT 1000
