WITH l AS (SELECT * FROM ({{content_latest_full}}) x),
u AS (
  SELECT sku, unnest(list_concat(
           coalesce(list_transform(CAST(json_extract(payload, '$.parent.images') AS JSON[]), lambda x: json_extract_string(x, '$.src')), []),
           coalesce(list_transform(CAST(json_extract(payload, '$.variations') AS JSON[]), lambda x: json_extract_string(x, '$.image.src')), []))) AS url
  FROM l),
o AS (SELECT url, min(sku) AS sku FROM u WHERE url IS NOT NULL AND trim(url, ' ') <> '' AND starts_with(url, 'http') GROUP BY url),
k AS (SELECT url, sku,
             CASE WHEN f = '' THEN 'image' ELSE f END AS filename
      FROM (SELECT url, sku, left(regexp_replace(regexp_extract(regexp_replace(url, '[?#](.|\n)*$', ''), '([^/]*)$', 1),
                                                 '[^A-Za-z0-9._-]', '_', 'g'), 120) AS f FROM o) y)
SELECT url, sku, filename, 'products/' || sku || '/' || filename AS object_key,
       count(*) OVER (PARTITION BY 'products/' || sku || '/' || filename) > 1 AS key_collision
FROM k
