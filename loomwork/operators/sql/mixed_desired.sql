-- Desired rows without those that a store's own list leaves out.
WITH i AS (SELECT fdm4_store, upper(trim(style_code, ' ')) AS style, list_transform(colors, lambda c: upper(trim(c, ' '))) AS colors, size_excludes
           FROM (SELECT unnest(mix_item) FROM admin_record WHERE mix_item IS NOT NULL) x),
own AS (SELECT fdm4_store FROM (SELECT unnest(mix_store) FROM config_record WHERE mix_store IS NOT NULL) y
        WHERE active AND mode = 'list' AND fdm4_store IN (SELECT fdm4_store FROM i)),
d AS (SELECT *, upper(trim(color_code, ' ')) AS color_key, upper(trim(size_code, ' ')) AS size_key FROM ({{desired_set}}) z)
SELECT d.* EXCLUDE (color_key, size_key) FROM d
WHERE fdm4_store NOT IN (SELECT fdm4_store FROM own)
   OR EXISTS (SELECT 1 FROM i WHERE i.fdm4_store = d.fdm4_store AND i.style = upper(trim(d.style_code, ' '))
              AND (d.kind = 'parent' OR ((i.colors IS NULL OR list_contains(i.colors, d.color_key))
                   AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(i.size_excludes) AS e) u
                                   WHERE upper(trim(e.color_code, ' ')) = d.color_key
                                     AND list_contains(list_transform(e.sizes, lambda z: upper(trim(z, ' '))), d.size_key)))))
