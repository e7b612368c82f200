-- Styles and colours that the catalog offers each active product-mix store.
SELECT fdm4_store, upper(trim(style_code, ' ')) AS style_code,
       list_sort(list(DISTINCT upper(trim(color_code, ' '))) FILTER (trim(color_code, ' ') <> '')) AS colors
FROM ({{desired_set}}) d
WHERE trim(style_code, ' ') <> ''
  AND fdm4_store IN (SELECT s.fdm4_store FROM (SELECT unnest(mix_store) FROM config_record WHERE mix_store IS NOT NULL) s WHERE active)
GROUP BY ALL
