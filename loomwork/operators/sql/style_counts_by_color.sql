SELECT lower(trim(color, ' ')) AS color_key, count(DISTINCT style_code) AS styles,
       count(DISTINCT fdm4_store) AS stores, count(*) AS variations,
       list(DISTINCT color ORDER BY color) AS spellings
FROM ({{desired_set}}) d
WHERE kind = 'variation' AND color IS NOT NULL AND trim(color, ' ') <> ''
GROUP BY lower(trim(color, ' '))
