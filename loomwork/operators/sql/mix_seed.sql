-- Product lists of the stores that switch from following the catalog.
WITH st AS (SELECT DISTINCT fdm4_store FROM (SELECT unnest(mix_store) FROM config_record WHERE mix_store IS NOT NULL) x WHERE active AND mode = 'all'),
i AS (SELECT *, upper(trim(style_code, ' ')) AS style FROM (SELECT unnest(mix_item) FROM admin_record WHERE mix_item IS NOT NULL) y),
held AS (SELECT fdm4_store, style, colors FROM i WHERE fdm4_store IN (SELECT fdm4_store FROM st)
         QUALIFY row_number() OVER (PARTITION BY fdm4_store, style ORDER BY mix_item_id) = 1),
offered AS (SELECT fdm4_store, upper(trim(style_code, ' ')) AS style,
                   list_sort(list(DISTINCT upper(trim(color_code, ' '))) FILTER (trim(color_code, ' ') <> '')) AS colors
            FROM ({{desired_set}}) d WHERE trim(style_code, ' ') <> '' AND fdm4_store IN (SELECT fdm4_store FROM st) GROUP BY ALL)
SELECT fdm4_store, style AS style_code, false AS seeded, colors FROM held
UNION ALL
SELECT fdm4_store, style, true, colors FROM offered o
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.fdm4_store = o.fdm4_store AND h.style = o.style)
