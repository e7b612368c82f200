-- Overlay rows as escaped text cells.
SELECT CASE WHEN starts_with(coalesce(CAST(fdm4_store AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(fdm4_store AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(fdm4_store AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(fdm4_store AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(fdm4_store AS VARCHAR), '') ELSE coalesce(CAST(fdm4_store AS VARCHAR), '') END AS fdm4_store,
       CASE WHEN starts_with(coalesce(CAST(product_style AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(product_style AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(product_style AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(product_style AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(product_style AS VARCHAR), '') ELSE coalesce(CAST(product_style AS VARCHAR), '') END AS product_style,
       CASE WHEN starts_with(coalesce(CAST(garment_color_code AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(garment_color_code AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(garment_color_code AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(garment_color_code AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(garment_color_code AS VARCHAR), '') ELSE coalesce(CAST(garment_color_code AS VARCHAR), '') END AS garment_color_code,
       CASE WHEN starts_with(coalesce(CAST(option_row AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(option_row AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(option_row AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(option_row AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(option_row AS VARCHAR), '') ELSE coalesce(CAST(option_row AS VARCHAR), '') END AS option_row,
       CASE WHEN starts_with(coalesce(CAST(position AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(position AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(position AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(position AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(position AS VARCHAR), '') ELSE coalesce(CAST(position AS VARCHAR), '') END AS position,
       CASE WHEN starts_with(coalesce(CAST(design_id AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(design_id AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(design_id AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(design_id AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(design_id AS VARCHAR), '') ELSE coalesce(CAST(design_id AS VARCHAR), '') END AS design_id,
       CASE WHEN starts_with(coalesce(CAST(location AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(location AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(location AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(location AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(location AS VARCHAR), '') ELSE coalesce(CAST(location AS VARCHAR), '') END AS location,
       CASE WHEN starts_with(coalesce(CAST(image_url AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(image_url AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(image_url AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(image_url AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(image_url AS VARCHAR), '') ELSE coalesce(CAST(image_url AS VARCHAR), '') END AS image_url,
       CASE WHEN starts_with(CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END, '''') THEN '''' || CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END WHEN regexp_matches(CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END, '^[\t\r\n]') OR regexp_matches(CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END, '^[ \t\r\n]*[=+\-@]') THEN '''' || CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END ELSE CASE WHEN active IS NULL THEN '' WHEN active THEN 'true' ELSE 'false' END END AS active,
       CASE WHEN starts_with(coalesce(CAST(name_override AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(name_override AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(name_override AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(name_override AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(name_override AS VARCHAR), '') ELSE coalesce(CAST(name_override AS VARCHAR), '') END AS name_override,
       CASE WHEN starts_with(coalesce(CAST(cost_override AS VARCHAR), ''), '''') THEN '''' || coalesce(CAST(cost_override AS VARCHAR), '') WHEN regexp_matches(coalesce(CAST(cost_override AS VARCHAR), ''), '^[\t\r\n]') OR regexp_matches(coalesce(CAST(cost_override AS VARCHAR), ''), '^[ \t\r\n]*[=+\-@]') THEN '''' || coalesce(CAST(cost_override AS VARCHAR), '') ELSE coalesce(CAST(cost_override AS VARCHAR), '') END AS cost_override
FROM logo_assignment
